"""Cluster candidate documents from shared buckets by verified multiset similarity.

Any two documents that share a bucket and meet the similarity threshold end up in the same cluster,
regardless of bucket size, without materializing the candidate pairs:

1. Documents with identical multisets are deduplicated to the one with the smallest id.
2. Each bucket has a hub, the member with the smallest id hash. Each document is compared with its
   smallest-hash hub, which resolves a group of near-duplicates in one comparison per document.
3. If a bucket still spans several components, members outside the hub's component (the probes) are
   compared with all members. A bucket with many blocks of probes, e.g. due to shared boilerplate,
   is first split by prefix filtering on the rarest tokens, which loses no similar pair.

Comparisons run in tiles of two bounded blocks, and each tile emits at most one edge per document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from waybill.llm.arrays import merge_components, to_list_array, sizes_to_offsets
from waybill.llm.batches import annotate, to_valid_utf8
from waybill.llm.rare_tokens import find_frequent_tokens, get_prefix_tokens
from waybill.llm.words import Bags, BagExtractor
from waybill.operators.components import connected_components
from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize

BLOCK_DOCUMENTS = 256
BLOCK_ELEMENTS = 1 << 18
MATRIX_CELLS = 1 << 22
FAN_OUT = 1024
# Above roughly this many probe blocks, prefix filtering is cheaper than comparing all block pairs.
LARGE_GROUP_BLOCKS = 4
TILE_KEYS = ("group", "low", "high")


def cluster_near_duplicates(
    docs: DataFrame,
    bags_of: BagExtractor,
    bucket_fn: Callable[[Bags], pa.ListArray],
    threshold: float,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, returning one row per ``doc_id``.

    ``class_id`` is the smallest id in the connected component, and ``kept`` marks that document.

    ``bags_of`` converts texts to multisets, and ``bucket_fn`` maps those to lists of 64-bit bucket keys.
    An edge requires a weighted Jaccard similarity of at least ``threshold``; empty multisets count as
    identical. Rows that share an id are treated as one document with the union of their edges. Rows
    with a null id are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select("doc_id", to_valid_utf8().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    summaries = materialize(
        _summarize_texts(texts, bags_of, bucket_fn), "bag-summaries"
    )
    digest_groups = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_rows")
    )
    duplicate_digests = materialize(
        digest_groups.where("n_rows > 1").drop("n_rows"), "copied-bags"
    )
    with_canonical_id = lookup(
        summaries, duplicate_digests, "digest", spread_by="doc_id"
    )
    deduplicated = with_canonical_id.where("first IS NULL OR first = doc_id")

    entries = _filter_shared_buckets(
        deduplicated.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    )
    candidates = materialize(
        entries.groupBy("doc_id", "size").agg(_min_id_by_hash("hub").alias("hub")),
        "candidates",
    )
    candidate_texts = lookup(
        texts, candidates.select("doc_id"), "doc_id", spread_by="text", how="left_semi"
    )
    comparator = _GroupComparator(
        materialize(candidate_texts.distinct(), "candidate-texts"),
        bags_of,
        threshold,
        block_documents,
    )

    hub_edges = comparator.links(_build_hub_groups(candidates, entries))
    components = materialize(
        hub_edges.groupBy("doc_id").agg(_min_id_by_hash("linked").alias("part")),
        "known-parts",
    )
    remaining_edges = comparator.links(
        comparator.uncrowded(_build_unresolved_groups(entries, components), components)
    )
    edges = (
        with_canonical_id.where("first <> doc_id")
        .select("doc_id", "first")
        .union(hub_edges)
        .union(remaining_edges)
    )

    clusters = connected_components(edges).selectExpr("node AS doc_id", "least")
    class_id = F.coalesce("least", "doc_id")
    assignments = summaries.select("doc_id").distinct().join(clusters, "doc_id", "left")
    return assignments.select(
        "doc_id",
        class_id.alias("class_id"),
        (class_id == F.col("doc_id")).alias("kept"),
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``clusters`` marks as duplicates, preserving all columns.

    Rows that share a kept id are deduplicated to one. Rows with a null id have no cluster and are all retained.
    """
    rows = docs.select(
        "doc_id", F.struct("*").alias("row"), F.xxhash64("text").alias("draw")
    )
    repeated_ids = (
        docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    )
    dropped_or_repeated = clusters.join(repeated_ids, "doc_id", "left").where(
        "NOT kept OR count > 1"
    )
    duplicate_ids = materialize(
        dropped_or_repeated.select("doc_id", "kept"), "duplicate-ids"
    )

    unique_rows = lookup(
        rows, duplicate_ids, "doc_id", spread_by="draw", how="left_anti"
    )
    repeated_rows = lookup(
        rows, duplicate_ids.where("kept"), "doc_id", spread_by="draw", how="left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row").cast("string"))
    )
    return unique_rows.select("row.*").union(
        repeated_rows.withColumn("place", row_num).where("place = 1").select("row.*")
    )


def pairwise_intersection_sizes(bags: Bags) -> np.ndarray:
    """Compute the intersection size of every pair of multisets by multiplying their incidence matrix in chunks."""
    sizes = bags.sizes()
    tokens = bags.tokens()
    order = np.argsort(tokens)
    tokens = tokens[order]
    row_idx = np.repeat(np.arange(bags.n_texts), sizes)[order]
    equals_previous = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])[
        : len(tokens) + 1
    ]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    row_idx = row_idx[is_shared]
    col_idx = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersections = np.zeros((bags.n_texts, bags.n_texts))
    n_columns = col_idx.max(initial=-1) + 1
    width = max(1, min(n_columns, MATRIX_CELLS // bags.n_texts))
    for start, end in pairwise(
        np.searchsorted(col_idx, range(0, n_columns + width, width))
    ):
        chunk = np.zeros((bags.n_texts, width), np.float32)
        chunk[row_idx[start:end], col_idx[start:end] % width] = 1
        intersections += chunk @ chunk.T
    np.fill_diagonal(intersections, sizes)
    return intersections


def _min_id_by_hash(doc_id: str) -> Column:
    """Select the id with the smallest hash. Unlike the smallest id, it most likely belongs to the largest cluster."""
    return F.min_by(doc_id, F.xxhash64(doc_id))


def _summarize_texts(
    texts: DataFrame, bags_of: BagExtractor, bucket_fn: Callable[[Bags], pa.ListArray]
) -> DataFrame:
    def summarize_chunk(chunk: pa.Array) -> list:
        bags = bags_of(chunk)
        sizes, tokens = bags.sizes(), bags.tokens()
        digests = [
            xxh3_128_digest(tokens[start:end])
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
        return [pa.array(digests, pa.binary()), sizes, bucket_fn(bags)]

    fields = {"digest": "binary", "size": "bigint", "buckets": "array<bigint>"}
    return annotate(texts, ["doc_id"], [F.col("text")], summarize_chunk, fields)


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets with multiple documents, and add each bucket's ``hub``."""
    buckets = entries.groupBy("bucket").agg(
        _min_id_by_hash("doc_id").alias("hub"), F.count("*").alias("n_entries")
    )
    shared_buckets = materialize(
        buckets.where("n_entries > 1").drop("n_entries"), "shared-buckets"
    )
    return materialize(
        lookup(entries, shared_buckets, "bucket", spread_by="doc_id", how="inner"),
        "bucket-entries",
    )


def _build_hub_groups(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Group documents by their smallest-hash hub, with the hub as the group's probe."""
    hubs = entries.where("doc_id = hub").select("doc_id", "size", "hub")
    members = candidates.where("doc_id <> hub").unionByName(hubs)
    return _materialize_members(
        members.selectExpr("*", "hub AS group", "doc_id = hub AS is_probe")
    )


def _build_unresolved_groups(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Group buckets that span multiple ``components`` by their hub's component. Members outside it are the probes."""
    with_component = lookup(
        entries, components, "doc_id", spread_by="bucket"
    ).withColumn("part", F.coalesce("part", "doc_id"))
    buckets = with_component.groupBy("bucket").agg(
        F.min(F.when(F.col("doc_id") == F.col("hub"), F.col("part"))).alias("group"),
        (F.min("part") != F.max("part")).alias("is_split"),
    )
    split_buckets = materialize(
        buckets.where("is_split").drop("is_split"), "split-buckets"
    )
    members = lookup(
        with_component, split_buckets, "bucket", spread_by="doc_id", how="inner"
    )
    return _materialize_members(
        members.withColumn("is_probe", F.col("part") != F.col("group"))
    )


def _materialize_members(members: DataFrame) -> DataFrame:
    return materialize(
        members.select("group", "doc_id", "size", "is_probe").distinct(),
        "group-members",
    )


@dataclass(frozen=True)
class _GroupComparator:
    """Compares each probe of a group with all of the group's members."""

    texts: DataFrame
    bags_of: BagExtractor
    threshold: float
    block_documents: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return a subset of the verified edges (``doc_id``, ``linked``) that preserves their connectivity."""
        tiles = _replicate_to_tiles(
            lookup(
                self.texts,
                self._places(members),
                "doc_id",
                spread_by="text",
                how="inner",
            )
        )
        find_edges = partial(
            _find_edges_in_tile, bags_of=self.bags_of, threshold=self.threshold
        )
        schema = members.selectExpr("doc_id", "doc_id AS linked").schema
        # Range partitioning avoids skew; hash partitioning can assign several full tiles to one task.
        by_tile = tiles.repartitionByRange(*TILE_KEYS).groupBy(*TILE_KEYS)
        return materialize(
            by_tile.applyInArrow(lambda tile: find_edges(tile), schema),
            "verified-links",
        )

    def uncrowded(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Prune comparisons by regrouping the members of groups with many probe blocks on their rarest tokens."""
        probe_counts = members.where("is_probe").groupBy("group").count()
        large_groups = materialize(
            probe_counts.where(
                F.col("count") > LARGE_GROUP_BLOCKS * self.block_documents
            ),
            "crowded-groups",
        )
        if large_groups.isEmpty():
            return members
        flagged_members = lookup(members, large_groups, "group", spread_by="doc_id")
        ids_to_regroup = materialize(
            flagged_members.where("count IS NOT NULL").select("doc_id").distinct(),
            "crowd",
        )
        entries = self._rarest_tokens(
            lookup(
                self.texts, ids_to_regroup, "doc_id", spread_by="text", how="left_semi"
            )
        )
        regrouped = _build_unresolved_groups(
            _filter_shared_buckets(entries), components
        )
        return (
            flagged_members.where("count IS NULL").drop("count").unionByName(regrouped)
        )

    def _rarest_tokens(self, texts: DataFrame) -> DataFrame:
        """Return one bucket entry per text and prefix token (see ``get_prefix_tokens``)."""
        frequent = find_frequent_tokens(texts, self.bags_of)
        compute_prefixes = partial(
            _compute_prefix_lists,
            bags_of=self.bags_of,
            threshold=self.threshold,
            frequent=frequent,
        )
        prefixes = annotate(
            texts,
            ["doc_id"],
            [F.col("text")],
            compute_prefixes,
            {"size": "bigint", "buckets": "array<bigint>"},
        )
        return materialize(prefixes, "rarest-tokens").select(
            "doc_id", "size", F.explode("buckets").alias("bucket")
        )

    def _places(self, members: DataFrame) -> DataFrame:
        """Assign each member a block (``own``) and a count of blocks to pair with (``n_met``).

        Within a group, probe blocks are numbered first.
        """
        is_probe = F.col("is_probe")
        block_fraction = F.least(
            F.greatest(F.col("size") / BLOCK_ELEMENTS, F.lit(1 / self.block_documents)),
            F.lit(1.0),
        )
        block_counts = members.groupBy("group").agg(
            F.ceil(F.sum(F.when(is_probe, block_fraction))).alias("n_probing"),
            F.ceil(F.sum(F.when(~is_probe, block_fraction))).alias("n_other"),
        )
        with_counts = lookup(
            members,
            materialize(block_counts.dropna(), "group-blocks"),
            "group",
            spread_by="doc_id",
            how="inner",
        )

        member_hash = F.xxhash64("group", "doc_id")
        n_probing = F.col("n_probing")
        n_other = F.col("n_other")
        block_id = F.when(is_probe, F.pmod(member_hash, n_probing)).otherwise(
            n_probing + F.pmod(member_hash, n_other)
        )
        n_paired_blocks = n_probing + F.when(is_probe, n_other).otherwise(0)
        return materialize(
            with_counts.select(
                "doc_id", "group", block_id.alias("own"), n_paired_blocks.alias("n_met")
            ),
            "member-places",
        )


def _compute_prefix_lists(
    texts: pa.Array, bags_of: BagExtractor, threshold: float, frequent: pa.Array
) -> list:
    bags = bags_of(texts)
    tokens, n_tokens = get_prefix_tokens(bags, threshold, frequent)
    return [bags.sizes(), to_list_array(tokens.view(np.int64), n_tokens)]


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each text for every other block it is paired with.

    Copies beyond ``FAN_OUT`` are generated after a repartition to spread the work across tasks.
    """
    overflow = members.where(F.col("n_met") > FAN_OUT).withColumn(
        "first",
        F.explode(F.sequence(F.lit(FAN_OUT), F.col("n_met") - 1, F.lit(FAN_OUT))),
    )
    block_ranges = members.withColumn("first", F.lit(0)).union(
        overflow.repartition("doc_id", "first")
    )
    paired_blocks = F.sequence("first", F.least(F.col("first") + FAN_OUT, "n_met") - 1)
    replicated = block_ranges.withColumn(
        "partner", F.explode(F.array_remove(paired_blocks, F.col("own")))
    )
    tile_keys = (
        "group",
        F.least("own", "partner").alias("low"),
        F.greatest("own", "partner").alias("high"),
    )
    return replicated.select(
        *tile_keys, "doc_id", "text", F.xxhash64("doc_id").alias("rank")
    )


def _find_edges_in_tile(
    tile: pa.Table, bags_of: BagExtractor, threshold: float
) -> pa.Table:
    """Link each document to the lowest-rank member of its connected component in the tile's similarity graph."""
    tile = tile.sort_by("rank")
    intersection = pairwise_intersection_sizes(bags_of(tile["text"].combine_chunks()))
    union = intersection.diagonal()[:, None] + intersection.diagonal() - intersection
    nodes = np.arange(len(tile))
    roots = merge_components(
        nodes, *np.nonzero(intersection / np.maximum(union, 1) >= threshold)
    )
    return pa.table(
        {"doc_id": tile["doc_id"], "linked": tile["doc_id"].take(roots)}
    ).filter(roots != nodes)
