"""Waybill turns a messy feed of shipment reports into reporting tables, reports and models on Spark."""

__version__ = "0.1.0"
