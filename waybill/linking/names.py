"""Fuzzy matching of carrier names that differ only by typos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.carriers import canonical_carrier, matching_rules
from waybill.functions.text import ascii_lower_sql
from waybill.operators.components import label_components
from waybill.operators.lookup import lookup
from waybill.operators.similarity import edit_distance_join
from waybill.plans.bronze import with_shipment_counts
from waybill.sources.scratch import materialize


def shipments_per_name(carriers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count current shipments for each distinct raw name among the current carriers."""
    carrier_counts = with_shipment_counts(
        carriers.where("carrier_name IS NOT NULL"), shipments
    )
    return carrier_counts.groupBy("carrier_name").agg(
        F.sum("n_shipments").alias("n_shipments")
    )


def suggest_canonical_names(name_counts: DataFrame, max_edits: int = 4) -> DataFrame:
    """For each name that matches no naming rule, return the nearest name that does and its canonical form.

    ``name_counts`` is the output of ``shipments_per_name``. Edit distance ignores ASCII case and
    leading or trailing spaces.
    """
    normalised_name = F.expr(ascii_lower_sql("trim(carrier_name)"))
    is_mapped = F.size(matching_rules("carrier_name")) > 0
    name_counts = materialize(
        name_counts.withColumns({"form": normalised_name, "is_mapped": is_mapped}),
        "names",
    )
    unmapped = name_counts.where("NOT is_mapped")
    mapped = (
        name_counts.where("is_mapped")
        .groupBy("form")
        .agg(F.min("carrier_name"))
        .toDF("right_text", "nearest_name")
    )
    pairs = edit_distance_join(
        unmapped.select("form"), mapped.select("right_text"), max_edits
    )
    best_matches = (
        lookup(pairs, mapped, "right_text", spread_by="left_text")
        .groupBy(F.col("left_text").alias("form"))
        .agg(F.min(F.struct("distance", "nearest_name")).alias("closest"))
        .select("form", "closest.*")
    )
    suggested_name = canonical_carrier("nearest_name").alias("suggested_name")
    return unmapped.join(best_matches, "form", "left").select(
        "carrier_name", "nearest_name", "distance", suggested_name, "n_shipments"
    )


def cluster_aliases(
    spellings: DataFrame,
    name_counts: DataFrame,
    max_edits: int = 2,
    min_length: int = 6,
) -> DataFrame:
    """Cluster ``spellings`` transitively by edit distance and sum the shipments in ``name_counts`` per cluster.

    Matching is case-insensitive and uses only ASCII letters and digits. Names with fewer than
    ``min_length`` such characters remain singletons, as they are too short to distinguish a typo from
    a different company.
    """
    normalised_name = F.expr(
        ascii_lower_sql("regexp_replace(carrier_name, '[^A-Za-z0-9]', '')")
    )
    spellings = materialize(
        spellings.select("carrier_name")
        .dropna()
        .distinct()
        .withColumn("form", normalised_name),
        "spellings",
    )
    edges = _build_similarity_edges(
        spellings.where(F.length("form") >= min_length), max_edits
    )
    clustered = label_components(spellings, "carrier_name", edges)
    members = materialize(
        clustered.join(name_counts, "carrier_name", "left"), "aliases"
    )
    totals = members.groupBy("least").agg(
        F.zeroifnull(F.sum("n_shipments")).alias("cluster_shipments")
    )
    return lookup(members, totals, "least", spread_by="carrier_name").selectExpr(
        "carrier_name", "least AS cluster_name", "size AS n_names", "cluster_shipments"
    )


def _build_similarity_edges(spellings: DataFrame, max_edits: int) -> DataFrame:
    """Build enough edges to connect all similar names, using one representative name per normalised form."""
    representatives = spellings.groupBy("form").agg(
        F.min("carrier_name").alias("anchor")
    )
    exact_matches = lookup(
        spellings, representatives, "form", spread_by="carrier_name"
    ).select("carrier_name", "anchor")
    normalised_names = spellings.select("form")
    fuzzy_matches = edit_distance_join(
        normalised_names, normalised_names, max_edits
    ).where("left_text < right_text")
    fuzzy_matches = lookup(
        fuzzy_matches,
        representatives.toDF("left_text", "left_name"),
        "left_text",
        spread_by="right_text",
    )
    fuzzy_matches = lookup(
        fuzzy_matches,
        representatives.toDF("right_text", "right_name"),
        "right_text",
        spread_by="left_text",
    )
    return exact_matches.union(
        fuzzy_matches.select("left_name", "right_name")
    ).distinct()
