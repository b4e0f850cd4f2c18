"""Tests for the DataFrame operators against hand-written cases and brute-force references."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise
from statistics import median_low
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.brute_force import components, edit_distance
from tests.comparing import assert_rows_equal
from tests.feeds import day, make_df
from waybill.operators import keyed, similarity
from waybill.operators.components import connected_components
from waybill.operators.lookup import lookup
from waybill.operators.ordering import with_running_total
from waybill.operators.quantiles import lower_medians
from waybill.operators.sizes import estimate_size_bytes
from waybill.operators.timelines import Timelines


def table(spark, **values):
    return make_df(spark, "k string, v bigint", values.items())


def test_merge_strategies_resolve_key_conflicts(spark):
    target_df = table(spark, a=1, b=None, c=3, e=5)
    source_df = table(spark, a=10, b=20, c=None, d=40)
    assert_rows_equal(
        keyed.upsert(target_df, source_df, key="k"),
        table(spark, a=10, b=20, c=None, d=40, e=5),
    )
    assert_rows_equal(
        keyed.insert_new(target_df, source_df, key="k"),
        table(spark, a=1, b=None, c=3, d=40, e=5),
    )
    assert_rows_equal(
        keyed.fill_nulls(target_df, source_df, key="k", column="v"),
        table(spark, a=1, b=20, c=3, d=40, e=5),
    )


def test_upsert_gives_precedence_to_last_batch(spark):
    merged_df = keyed.upsert(
        table(spark, a=1, b=1), table(spark, b=2, c=2), table(spark, c=None), key="k"
    )
    assert_rows_equal(merged_df, table(spark, a=1, b=2, c=None))


def test_get_changed_keys_treats_missing_row_as_null(spark):
    before_df = table(spark, a=1, b=2, c=None)
    after_df = table(spark, a=1, b=None, d=4, e=None)
    assert_rows_equal(
        keyed.get_changed_keys(before_df, after_df, key="k", column="v"),
        [("b",), ("d",)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_plain_join(spark, monkeypatch, how):
    df = make_df(
        spark,
        "id bigint, k string",
        enumerate(["hot"] * 3_000 + ["a", "unknown", None]),
    )
    lookup_df = table(spark, hot=1, a=None, unused=3)
    monkeypatch.setattr("waybill.operators.lookup.MAX_BROADCAST_BYTES", 0)
    assert estimate_size_bytes(lookup_df) > 0
    assert_rows_equal(
        lookup(df, lookup_df, "k", spread_by="id", how=how),
        df.join(lookup_df, "k", how),
    )


def test_non_broadcast_lookup_distributes_skewed_key_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("waybill.operators.lookup.MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = make_df(spark, "id bigint, k string", enumerate(["hot"] * 3_000))
    joined_df = lookup(df, table(spark, hot=1), "k", spread_by="id")
    assert (
        max(Counter(joined_df.select(F.spark_partition_id()).collect()).values())
        < 1_000
    )


def test_running_total_accumulates_across_blocks(spark):
    df = spark.range(-20, 80)
    totals_df = with_running_total(
        df, "total", df.id * df.id, order="id", block=F.floor(df.id / 7)
    )
    assert_rows_equal(
        totals_df, zip(range(-20, 80), accumulate(n * n for n in range(-20, 80)))
    )


@pytest.mark.parametrize(("min_slice_rows", "is_sliced"), [(10, True), (10_000, False)])
def test_timeline_window_results_match_with_and_without_slicing(
    spark, min_slice_rows, is_sliced
):
    rng = random.Random(1)
    keys = ["hot"] * 40 + ["\U0001f69a"] * 20 + ["\uffee"] * 20 + [None] * 5
    rows = [
        (
            rng.choice([rng.choice(keys), f"k{rng.randrange(200)}"]),
            day(rng.randrange(4)),
            arrival_no,
            rng.choice([None, 1, 2]),
        )
        for arrival_no in rng.sample(range(10**15), 1_000)
    ]
    duplicates = [rows[0]] * 500 + rows[:100]
    reports_df = make_df(
        spark,
        "k string, landed_at timestamp_ntz, arrival_no bigint, v bigint",
        rows + duplicates,
    )

    timelines = Timelines.of(reports_df, "k", min_slice_rows)
    changes = timelines.with_previous("before", F.col("v")).where(
        F.expr("NOT before <=> v")
    )
    result_df = changes.with_number("no").with_next("after", F.col("v")).rows()

    expected = []
    for _, history in groupby(
        sorted(row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        changed_rows = [
            (row[2], row[3], prev_row[3])
            for prev_row, row in pairwise([(None,) * 4, *history])
            if prev_row[3] != row[3]
        ]
        expected += [
            (*row, row_no, next_row[1])
            for row_no, (row, next_row) in enumerate(
                pairwise([*changed_rows, (None, None)]), 1
            )
        ]
    assert_rows_equal(
        result_df.select("arrival_no", "v", "before", "no", "after"), expected
    )
    assert (timelines.sliced is not None) == is_sliced
    if is_sliced:
        assert timelines.short.where("k = 'hot'").isEmpty()
        assert (
            timelines.sliced.groupBy("k", "_slice")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 100
        )


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        f"k{size}": [rng.lognormvariate(3, 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 4_000)
    }
    groups["ties"] = [1.0] * 50 + [2.0] * 50
    df = make_df(
        spark,
        "k string, v double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    medians_df = lower_medians(
        df.repartition(5), "k", "v", spread_by="v", accuracy=accuracy
    )
    assert dict(medians_df.collect()) == {
        key: median_low(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("edges_in_memory", [3, 1_000])
def test_components_match_brute_force(spark, edges_in_memory):
    rng = random.Random(3)
    chain = list(pairwise(f"chain{n:03}" for n in range(80)))
    star = [("hub", f"leaf{n}") for n in range(60)]
    random_edges = [
        (f"n{rng.randrange(100)}", f"n{rng.randrange(100)}") for _ in range(60)
    ]
    corner_cases = [
        ("", "\U0001f69a"),
        ("\uffee", "\U0001f69a"),
        ("a\0b", "a\0c"),
        ("a\0d", "a\0d"),
        *chain[:5],
    ]
    edges = chain + star + random_edges + corner_cases
    rng.shuffle(edges)
    result_df = connected_components(
        make_df(spark, "a string, b string", edges), edges_in_memory
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(group), len(group))
            for group in components(edges)
            for node in group
        ],
    )


def assert_finds_all_close_pairs(spark, left, right, max_edits, **options):
    input_dfs = (
        make_df(spark, "text string", zip([*texts, None])) for texts in (left, right)
    )
    expected = {
        (a, b, distance)
        for a in left
        for b in right
        if (distance := edit_distance(a, b)) <= max_edits
    }
    assert_rows_equal(
        similarity.edit_distance_join(*input_dfs, max_edits, **options), expected
    )


@pytest.mark.parametrize("max_edits", [0, 2, 4])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("abc\U0001f69a", k=rng.randrange(9)))
        + rng.choice(["", " cargo"])
        for _ in range(240)
    ]
    assert_finds_all_close_pairs(spark, texts[:150], texts[100:], max_edits)


def test_edit_distance_join_finds_all_pairs_when_splitting_oversized_blocks(
    spark, monkeypatch
):
    rng = random.Random(5)

    def add_typo(text):
        pos = rng.randrange(len(text))
        return text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randrange(2) :]

    texts = [
        add_typo(f"north{''.join(rng.choices('abcd', k=3))}cargo") for _ in range(150)
    ]
    pieces_spy = Mock(wraps=similarity._pieces)
    monkeypatch.setattr(similarity, "_pieces", pieces_spy)
    assert_finds_all_close_pairs(spark, texts, texts, 2, max_block=8)
    assert pieces_spy.call_count >= 3
