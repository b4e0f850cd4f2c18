from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from waybill.llm import queries
from waybill.llm.corpus import standard_mix
from waybill.llm.mixing import explode_copies, plan_mix, compute_source_targets

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def collect_targets(spark, sizes, weights, volume, max_rate):
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    targets_df = compute_source_targets(
        sizes_df,
        spark.createDataFrame(list(weights.items()), WEIGHTS_SCHEMA),
        volume,
        max_rate,
    )
    return {row.source: row.target for row in targets_df.collect()}


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 300, None: 690, "empty": 0}
    weights = {"a": 5.0, "b": 2.0, None: 1.0, "empty": 5.0}
    assert collect_targets(spark, sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 600,
        None: 880,
        "empty": 0,
    }


def test_sources_without_valid_weight_get_zero_target_and_caps_apply(spark):
    sizes = dict.fromkeys("abcde", 10)
    weights = {"a": 1.0, "b": None, "c": -1.0, "d": float("nan"), "other": 9.0}
    assert collect_targets(spark, sizes, weights, 1.0, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_sampling_meets_targets_regardless_of_partitioning(spark):
    source = F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 4))
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), source.alias("source"), F.lit("a b").alias("text")
    )
    plan = standard_mix(docs)
    copy_counts = Counter(
        row.doc_id
        for row in explode_copies(standard_mix(docs.repartition(5))).collect()
    )
    assert copy_counts == {
        row.doc_id: row.copies for row in plan.collect() if row.copies
    }
    assert plan.where("copies NOT IN (floor(rate), ceil(rate)) OR copies > 2").isEmpty()
    for row in (
        plan.groupBy("source", "target")
        .agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
        .collect()
    ):
        assert row.taken == pytest.approx(row.target, rel=0.04)


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 + id % 2 * 9 AS n_tokens"
    )
    plan = plan_mix(
        docs,
        spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA),
        volume=2.3,
        size=F.col("n_tokens"),
    )
    assert [row[1] for row in plan.groupBy("size").avg("copies").collect()] == [
        pytest.approx(2.3, abs=0.012)
    ] * 2


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (1, "a", "x y z\x0b\n"),
        (1, "a", "x y z\x0b\n"),
        (None, "a", None),
        (2, None, ""),
        (3, "a", " "),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "9 AS Size", "8 AS draw", "7 AS `a.b`", "6 AS row"
    )
    plan = plan_mix(
        docs, spark.createDataFrame([("a", 1.0), (None, 1.0)], WEIGHTS_SCHEMA), volume=2
    )
    assert plan.columns[3:] == [
        "draw",
        "a.b",
        "row",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    ]
    assert sorted((row.size, row.copies, row.draw) for row in plan.collect()) == [
        (0, 0, 8),
        *[(0, 2, 8)] * 2,
        *[(2, 2, 8)] * 2,
    ]


def test_query_targets_match_reference_sql(spark, medium_feed):
    mixed = queries.source_mix(spark, medium_feed)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_feed}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.MIX_TARGETS_SQL).fetchall()
    assert_rows_equal(mixed.select("doc_id", "size", "source_size", "target"), expected)
    for _, target, sampled_size in (
        mixed.groupBy("source_size", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)
