"""Data profiling for free-form string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_text_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null, blank and exact distinct counts, max length and most frequent value per string column.

    All statistics are derived from a single scan that counts each (column, value) pair.
    """
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value, n = F.col("value"), F.col("n")
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    value_counts = unpivoted.groupBy("position", "value").agg(F.count("*").alias("n"))
    # Add a zero count per column so that every column is profiled even when the table is empty.
    zero_counts = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    stats = (
        value_counts.union(zero_counts)
        .groupBy("position")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(value.isNull(), n)).alias("n_null"),
            F.sum(F.when(F.trim(value) == "", n).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), F.struct((-n).alias("rarity"), value)))[
                "value"
            ].alias("top_value"),
            F.max(F.when(value.isNotNull(), n)).alias("top_count"),
        )
    )
    column_name = F.get(F.lit(columns), "position").alias("column_name")
    return stats.select(F.lit(table_name).alias("table_name"), column_name, "*").drop(
        "position"
    )
