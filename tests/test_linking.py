"""Tests for fuzzy name matching against a brute-force pairwise comparison."""

import re
from itertools import combinations_with_replacement

import pytest

from tests.brute_force import components, edit_distance, is_within_edit_distance
from tests.comparing import assert_rows_equal, query_layers
from waybill.linking import queries

on_all_feeds = pytest.mark.parametrize("feed", ["small", "odd", "empty"], indirect=True)


def shipments_per_name(feed):
    counts_sql = """SELECT carrier_name, count(shipment_id) FROM carriers LEFT JOIN shipments USING (carrier_id)
        WHERE carrier_name IS NOT NULL GROUP BY 1"""
    return dict(query_layers(feed, counts_sql))


@on_all_feeds
def test_name_suggestions_match_brute_force(spark, feed):
    names = query_layers(
        feed,
        "SELECT DISTINCT carrier_name, trim(folded, ' '), rule_no, canonical_name FROM carriers",
    )
    mapped = [
        (normalized, name, canonical)
        for name, normalized, rule_no, canonical in names
        if rule_no
    ]
    shipment_counts = shipments_per_name(feed)

    def build_suggestion(name, normalized):
        candidates = [
            (edit_distance(normalized, other), *rest)
            for other, *rest in mapped
            if is_within_edit_distance(normalized, other, 4)
        ]
        distance, nearest, suggested = min(candidates, default=(None, None, None))
        return name, nearest, distance, suggested, shipment_counts[name]

    expected = [
        build_suggestion(name, normalized)
        for name, normalized, rule_no, _ in names
        if name is not None and not rule_no
    ]
    assert_rows_equal(queries.carrier_name_suggestions(spark, feed), expected)


@on_all_feeds
def test_alias_clusters_match_brute_force(spark, feed):
    normalized = {
        name: re.sub("[^a-z0-9]", "", folded)
        for name, folded in query_layers(feed, "FROM spellings")
    }
    shipment_counts = shipments_per_name(feed)

    def are_linked(a, b):
        return a == b or (
            min(len(normalized[a]), len(normalized[b])) >= 6
            and is_within_edit_distance(normalized[a], normalized[b], 2)
        )

    clusters = components(
        pair
        for pair in combinations_with_replacement(normalized, 2)
        if are_linked(*pair)
    )
    expected = [
        (
            name,
            min(cluster),
            len(cluster),
            sum(shipment_counts.get(member, 0) for member in cluster),
        )
        for cluster in clusters
        for name in cluster
    ]
    assert_rows_equal(queries.carrier_alias_clusters(spark, feed), expected)
