"""Tests for physical plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest
from waybill.estimates import queries as estimates
from waybill.operators.keyed import prune_by_keys
from waybill.plans.gold import build_gold_shipments
from waybill.plans.selection import FilterSelection
from waybill.quality import queries as quality
from waybill.reports import queries as reports
from waybill.reports.dashboard import panel_tallies
from waybill.sources.feed import Feed
from waybill.sources.lake import SORTED_PAGE_ROWS
from waybill.tables import BRONZE_SHIPMENTS, GOLD_SHIPMENTS, SHIPMENT_VALUES_SCHEMA

JIT_METHOD_LIMIT = 8_000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def gold(spark, small_feed):
    feed = Feed(spark, small_feed)
    return build_gold_shipments(feed.shipments(), feed.carriers(), feed.warehouses())


def test_gold_plan_has_one_shuffle_with_map_side_limit_and_no_python_udfs(plan, gold):
    plan_text = plan(gold)
    assert plan_text.count("Exchange hashpartitioning(shipment_id") == 1
    assert re.search(
        r"Exchange hashpartitioning\(shipment_id.*\n.*WindowGroupLimit.*Partial",
        plan_text,
    )
    assert plan_text.count("BroadcastHashJoin") == 2
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    ("query", "values"),
    [
        (reports.carrier_performance, {"carrier_id", "ship_date", "delivery_date"}),
        (reports.filter_options, {"warehouse_id", "ship_date", "status"}),
        (estimates.approx_weight_quantiles, {"carrier_id", "weight"}),
    ],
)
def test_report_prunes_unused_columns(spark, plan, small_feed, query, values):
    schemas = "".join(
        re.findall("ReadSchema: .*", plan(query(spark, small_feed), "formatted"))
    )
    assert {column for column in SHIPMENT_VALUES_SCHEMA if column in schemas} == values


def test_search_filters_before_shuffle(spark, plan, small_feed):
    plan_text = plan(reports.search_shipments(spark, small_feed))
    assert plan_text.index("Exchange hashpartitioning(shipment_id") < plan_text.index(
        "RLIKE(shipment_id"
    )


def test_selection_filters_are_pushed_down_to_gold_scan(plan, lake, gold):
    lake.store(GOLD_SHIPMENTS, gold)
    selection = FilterSelection(
        "Saltmere", "Pending", date(2026, 3, 1), date(2026, 3, 31)
    )
    aggregates_df = panel_tallies(lake.browse(GOLD_SHIPMENTS), selection)
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan(aggregates_df, "formatted")
    )
    assert all(
        f in pushed_filters
        for f in ("EqualTo(region,", "EqualTo(status,", "GreaterThanOrEqual(ship_date,")
    )


def test_prune_by_keys_reads_at_most_one_page_per_key_in_each_matching_bucket(
    spark, lake
):
    shipments_df = spark.range(60_000).selectExpr("md5(string(id)) AS shipment_id")
    stored_df = lake.store(
        BRONZE_SHIPMENTS, BRONZE_SHIPMENTS.empty(spark).unionByName(shipments_df, True)
    )
    (part,) = lake.snapshot().parts[BRONZE_SHIPMENTS.name]
    for n_keys in (1, 15):
        pruned_df = prune_by_keys(
            stored_df, shipments_df.limit(n_keys), key="shipment_id"
        )
        assert len(pruned_df.collect()) == n_keys
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        n_pages = n_keys * min(n_keys, part.buckets)
        assert (
            0
            < scan.metrics().apply("numOutputRows").value()
            <= n_pages * SORTED_PAGE_ROWS
        )


@pytest.mark.parametrize(
    "query",
    [reports.search_shipments, reports.in_transit_daily, quality.cleaning_audit],
)
def test_codegen_method_size_is_below_jit_limit(
    spark, plan, configure, small_feed, query
):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(query(spark, small_feed), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT
