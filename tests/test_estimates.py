"""Check that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from tests.comparing import assert_rows_equal, query_layers
from tests.feeds import day, make_df, make_report
from waybill.estimates import queries
from waybill.estimates.distinct import estimate_active_shipments, update_daily_sketches
from waybill.estimates.shares import estimate_status_counts
from waybill.functions.statuses import STATUSES
from waybill.sources.feed import Feed
from waybill.tables import RAW_SHIPMENTS

on_all_feeds = pytest.mark.parametrize("feed", ["large", "odd", "empty"], indirect=True)


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=3 if true_count else 0)


@on_all_feeds
def test_distinct_orders(spark, feed):
    exact = query_layers(
        feed,
        """SELECT region, date_trunc('month', ship_date)::DATE AS ship_month, count(*), count(DISTINCT order_id)
        FROM gold WHERE ship_date IS NOT NULL GROUP BY region, ROLLUP (ship_month)""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_orders(spark, feed).collect()
    }
    assert estimated == {
        (region, month): (n, approx_count(n_orders))
        for region, month, n, n_orders in exact
    }


@on_all_feeds
def test_active_shipments(spark, feed):
    daily_ids_sql = "SELECT landed_at::DATE, list(shipment_id) FROM raw_shipments WHERE shipment_id IS NOT NULL GROUP BY 1"
    ids_by_date = dict(query_layers(feed, daily_ids_sql))

    def approx_active(end_date, window_days):
        return approx_count(
            len(
                set().union(
                    *(
                        ids_by_date[date]
                        for date in ids_by_date
                        if 0 <= (end_date - date).days < window_days
                    )
                )
            )
        )

    estimated = {
        row[0]: row[1:]
        for row in queries.approx_active_shipments(spark, feed).collect()
    }
    assert estimated == {
        date: (
            len(ids_by_date[date]),
            approx_active(date, 1),
            approx_active(date, 7),
            approx_active(date, 28),
        )
        for date in ids_by_date
    }


def test_sketch_updates_merge_same_day_batches_and_are_idempotent(spark, lake):
    first_batch = [make_report(1, 1, "S1"), make_report(2, 8, "")]
    second_batch = [make_report(3, 8.5, ""), make_report(4, 8.5, "S2")]
    update_daily_sketches(lake, make_df(spark, RAW_SHIPMENTS, first_batch))
    for batch in (second_batch, second_batch, first_batch + second_batch):
        sketches = update_daily_sketches(lake, make_df(spark, RAW_SHIPMENTS, batch))
        assert_rows_equal(
            estimate_active_shipments(sketches),
            [(day(1).date(), 1, 1, 1, 1), (day(8).date(), 3, 2, 2, 3)],
        )


@on_all_feeds
def test_weight_quantiles(spark, feed):
    sorted_weights_sql = "SELECT carrier_name, list(weight ORDER BY weight) FROM gold WHERE weight > 0 GROUP BY 1"
    exact = dict(query_layers(feed, sorted_weights_sql))
    estimated = queries.approx_weight_quantiles(spark, feed).collect()
    assert_rows_equal(
        [row[:2] for row in estimated],
        [(carrier, len(weights)) for carrier, weights in exact.items()],
    )
    for carrier, n, *quantiles in estimated:
        for probability, weight in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(exact[carrier], weight)
            upper_rank = bisect_right(exact[carrier], weight)
            assert (
                lower_rank < upper_rank
                and lower_rank / n <= probability + 0.005
                and upper_rank / n >= probability - 0.005
            )


@on_all_feeds
def test_sampled_statuses(spark, feed):
    exact = dict.fromkeys(STATUSES, 0) | dict(
        query_layers(feed, "SELECT status, count(*) FROM gold GROUP BY 1")
    )
    estimated = queries.sampled_status_counts(spark, feed).collect()
    assert sorted(row.status for row in estimated) == sorted(STATUSES)
    for status, n_sampled, estimate in estimated:
        assert (
            estimate
            == 10 * n_sampled
            == pytest.approx(exact[status], abs=30 + 15 * sqrt(exact[status]))
        )
    assert_rows_equal(
        estimate_status_counts(Feed(spark, feed).shipments().repartition(3, "status")),
        estimated,
    )
