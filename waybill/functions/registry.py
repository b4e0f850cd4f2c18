"""Expose the cleaning rules as SQL UDFs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from waybill.functions.carriers import canonical_carrier_sql
from waybill.functions.dates import safe_date_sql
from waybill.functions.statuses import canonical_status_sql

SQL_FUNCTIONS = {
    "safe_date": ("DATE", safe_date_sql),
    "canonical_carrier": ("STRING", canonical_carrier_sql),
    "canonical_status": ("STRING", canonical_status_sql),
}


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named functions (all by default) for this session.

    They use the same expressions as the load jobs and are SQL UDFs, so Spark inlines them.
    """
    for name in names or SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function_definition(name)}")


def function_definition(name: str) -> str:
    """Return the signature and body for a CREATE FUNCTION statement."""
    return_type, build_body = SQL_FUNCTIONS[name]
    return f"{name}(raw_text STRING) RETURNS {return_type} DETERMINISTIC RETURN {build_body('raw_text')}"
