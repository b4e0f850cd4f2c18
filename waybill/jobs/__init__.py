"""Batch jobs that maintain the medallion layers and their derived tables."""
