"""Structured Streaming jobs that process raw files as they arrive in landing directories.

Per-shipment state is kept in lake tables rather than in Spark's state store. A stateful operator
would send all reports for a shipment to a single task. With tables, each micro-batch can use the
batch operators, which split skewed shipment keys, and commit its state atomically with its output.
"""
