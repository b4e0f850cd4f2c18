"""Tests for the models: held-out accuracy, exact solutions, and handling of edge cases and missing data."""

import random
from datetime import date, timedelta
from math import isfinite
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import components
from tests.comparing import assert_rows_equal, query_layers
from tests.feeds import make_df
from waybill.models import queries
from waybill.models.adjustment import adjusted_transit
from waybill.models.forecast import forecast_volume
from waybill.models.outcomes import _FIT_PARAMS, predict_failure, predict_transit
from waybill.models.segments import FEATURES, assign_segments
from waybill.plans.gold import build_gold_shipments
from waybill.sources.feed import Feed

on_all_feeds = pytest.mark.parametrize(
    "feed", ["medium", "odd", "empty"], indirect=True
)

TRANSIT_SQL = "if(status = 'Delivered' AND NOT repaired, transit, NULL)"
FAILURE_SQL = "if(status = 'Pending', NULL, status <> 'Delivered')"


def split_outcomes(feed, outcome_sql):
    """Return the training labels and the (shipment_id, label) pairs of all other shipments with a ship date."""
    rows = query_layers(
        feed,
        f"""SELECT shipment_id, {outcome_sql} AS outcome, outcome IS NOT NULL AND ship_date < '{queries.TRAINING_CUTOFF}'
        FROM gold WHERE ship_date IS NOT NULL""",
    )
    return [row[1] for row in rows if row[2]], [row[:2] for row in rows if not row[2]]


@on_all_feeds
def test_transit_model(spark, feed, medium_feed):
    train_labels, held_out = split_outcomes(feed, TRANSIT_SQL)
    predictions = queries.transit_days_model(spark, feed).collect()
    assert_rows_equal([row[:2] for row in predictions], held_out)
    assert all(
        isfinite(row.predicted_days) and row.predicted_days >= 0 for row in predictions
    )
    if feed == medium_feed:
        labeled_rows = [row for row in predictions if row.actual_days is not None]
        baseline = median(train_labels)
        mae = mean(abs(row.actual_days - row.predicted_days) for row in labeled_rows)
        assert mae <= 0.6 * mean(
            abs(row.actual_days - baseline) for row in labeled_rows
        )


@on_all_feeds
def test_failure_model(spark, feed, medium_feed):
    scores = queries.failure_risk_model(spark, feed).collect()
    assert_rows_equal([row[:2] for row in scores], split_outcomes(feed, FAILURE_SQL)[1])
    assert all(0 <= row.risk <= 1 for row in scores)
    if feed == medium_feed:
        failed, delivered = (
            np.array([row.risk for row in scores if row.failed is label])
            for label in (True, False)
        )
        roc_auc = (failed[:, None] > delivered).mean()
        assert roc_auc >= 0.65
        assert mean([*failed, *delivered]) == pytest.approx(
            len(failed) / (len(failed) + len(delivered)), abs=0.02
        )


@pytest.mark.parametrize(
    "query", [queries.transit_days_model, queries.failure_risk_model]
)
def test_fit_raises_when_not_converged(spark, small_feed, monkeypatch, query):
    monkeypatch.setitem(_FIT_PARAMS, "maxIter", 3)
    with pytest.raises(ArithmeticError, match="tolerance"):
        query(spark, small_feed)


def test_models_fall_back_to_defaults_without_training_data(spark, odd_feed):
    feed = Feed(spark, odd_feed)
    gold_df = build_gold_shipments(
        feed.shipments(), feed.carriers(), feed.warehouses()
    ).where("status = 'Pending'")
    assert predict_transit(gold_df, queries.TRAINING_CUTOFF).select(
        "predicted_days"
    ).distinct().collect() == [(2.0,)]
    assert predict_failure(gold_df, queries.TRAINING_CUTOFF).select(
        "risk"
    ).distinct().collect() == [(0.5,)]


@pytest.mark.parametrize("feed", ["large", "odd", "empty"], indirect=True)
def test_volume_forecast(spark, feed, large_feed):
    daily_volume_sql = """SELECT region, ship_date, count(*)
        FROM gold WHERE region IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL"""
    volume = {
        (region, day): n for region, day, n in query_layers(feed, daily_volume_sql)
    }
    start = queries.FORECAST_START
    regions = {region for region, day in volume if day < start}
    days = [start + timedelta(days=n) for n in range(14)]

    forecast = queries.region_volume_forecast(spark, feed).collect()
    actual = [
        (region, day, volume.get((region, day), 0))
        for region in regions
        for day in days
    ]
    assert_rows_equal([row[:3] for row in forecast], actual)
    assert all(
        isfinite(row.forecast_shipments) and row.forecast_shipments >= 0
        for row in forecast
    )
    if feed == large_feed:
        baseline = {
            r: mean(volume.get((r, start - timedelta(days=n)), 0) for n in range(1, 29))
            for r in regions
        }
        error = sum(
            abs(row.actual_shipments - row.forecast_shipments) for row in forecast
        )
        assert error <= 0.35 * sum(
            abs(row.actual_shipments - baseline[row.region]) for row in forecast
        )


def test_forecast_follows_linear_trend_despite_outlier(spark):
    start = queries.FORECAST_START
    volume_by_week = {week: 200 + 10 * week for week in range(-16, 2)} | {-6: 900}
    rows = [
        ("North", start + timedelta(weeks=week))
        for week, n in volume_by_week.items()
        for _ in range(n)
    ]
    for row in forecast_volume(
        make_df(spark, "region string, ship_date date", rows), start
    ).collect():
        assert row.forecast_shipments == pytest.approx(row.actual_shipments)


def test_forecast_includes_region_without_recent_shipments(spark):
    start = queries.FORECAST_START
    rows = [("North", start - timedelta(days=n)) for n in range(1, 200)] + [
        ("South", start - timedelta(weeks=20))
    ]
    forecast = forecast_volume(
        make_df(spark, "region string, ship_date date", rows), start
    ).collect()
    assert all(
        0 < row.forecast_shipments < 0.01 for row in forecast if row.region == "South"
    )
    assert sum(row.forecast_shipments for row in forecast) == pytest.approx(14)


@on_all_feeds
def test_warehouses_are_assigned_to_nearest_centroid(spark, feed):
    features = query_layers(
        feed,
        """SELECT warehouse_id, avg(transit), avg((status IN ('Failed', 'NA'))::INTEGER), avg(ln(weight))
        FROM gold SEMI JOIN warehouses USING (warehouse_id) GROUP BY 1 HAVING count(transit) * count(weight) > 0""",
    )
    rows = queries.warehouse_segments(spark, feed).collect()
    assert_rows_equal([row[:4] for row in rows], features)
    if features:
        points, segments = np.array([row[1:4] for row in rows]), np.array(
            [row.segment for row in rows]
        )
        assert set(segments) == {1, 2, 3, 4}
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
        )
        assert (
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
            == segments
        ).all()


@pytest.mark.parametrize("days", [[3.0, 3.0], [1.0, 1.0, 2.0, 5.0, 5.0]])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, days):
    features_df = make_df(
        spark,
        ", ".join(f"{name} double" for name in FEATURES),
        [(value, 0.1, 0.7) for value in days],
    )
    expected = [(value, sorted(set(days)).index(value) + 1) for value in days]
    assert_rows_equal(
        assign_segments(features_df).select("avg_days", "segment"), expected
    )


def least_squares_terms(trips):
    """Return dense least-squares carrier effects, with warehouse effects centered at zero per connected component."""
    lanes = pd.DataFrame(
        [(f"c:{carrier}", f"w:{warehouse}") for carrier, warehouse, _ in trips],
        columns=["c", "w"],
    )
    design_matrix = pd.get_dummies(lanes, prefix="", prefix_sep="", dtype=float)
    effects = dict(
        zip(
            design_matrix.columns,
            np.linalg.lstsq(design_matrix, [days for *_, days in trips], rcond=1e-10)[
                0
            ],
        )
    )
    adjusted = {}
    for component in components(set(zip(lanes.c, lanes.w))):
        shift = mean(
            effects[warehouse] for warehouse in lanes.w if warehouse in component
        )
        adjusted |= {
            name[2:]: effects[name] + shift
            for name in component
            if name.startswith("c:")
        }
    return adjusted


@pytest.mark.parametrize("feed", ["small", "odd", "empty"], indirect=True)
def test_adjusted_transit_matches_least_squares_solution(spark, feed):
    source_sql = "FROM gold WHERE status = 'Delivered' AND COLUMNS('^(carrier_name|warehouse_id|transit)$') IS NOT NULL"
    trips = query_layers(
        feed, f"SELECT carrier_name, warehouse_id, transit {source_sql}"
    )
    rows = queries.adjusted_carrier_transit(spark, feed).collect()
    unadjusted = query_layers(
        feed, f"SELECT carrier_name, count(*), avg(transit) {source_sql} GROUP BY 1"
    )
    assert_rows_equal([row[:3] for row in rows], unadjusted)
    if trips:
        effects = {row.carrier_name: row.adjusted_days for row in rows}
        assert effects == pytest.approx(least_squares_terms(trips), rel=1e-8)


@pytest.mark.parametrize("chain_length", [5, 60])
def test_adjustment_handles_chains_and_disconnected_carriers(spark, chain_length):
    rng = random.Random(8)
    lanes = [
        (f"C{n}", f"W{n + step}") for n in range(chain_length) for step in (0, 1)
    ] + [("alone", "far"), ("", "")]
    trips = [
        (*lane, rng.randrange(12)) for lane in lanes for _ in range(rng.randrange(1, 6))
    ]
    ship_date = date(2026, 1, 1)
    gold_df = make_df(
        spark,
        "carrier_name string, warehouse_id string, status string, ship_date date, delivery_date date",
        [
            (carrier, warehouse, "Delivered", ship_date, ship_date + timedelta(days))
            for carrier, warehouse, days in trips
        ],
    )
    effects_df = adjusted_transit(gold_df).select("carrier_name", "adjusted_days")
    assert dict(effects_df.collect()) == pytest.approx(
        least_squares_terms(trips), abs=1e-7
    )
