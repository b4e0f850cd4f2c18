"""Exact all-pairs cosine similarity search for near-duplicate embeddings, using dual cover tree traversal.

The upper tree levels are stored as DataFrames. Each level splits the large nodes around centres at
half the previous radius, expands each candidate node pair into its child pairs, and prunes those by
their covering radii. The lower levels are built and traversed inside tasks, two blocks at a time.
Links between fully connected nodes are counted without comparing their vectors, so a large group
of duplicates takes linear time. Exact pruning is ineffective on uniformly distributed
high-dimensional vectors, where the cost approaches that of comparing all block pairs.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import merge_components
from waybill.llm.batches import named
from waybill.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree_layout,
    build_greedy_net,
    linked_nodes,
    to_scaled_matrix,
    cosine_to_distance,
    normalise_rows,
)
from waybill.operators.components import connected_components
from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize

ROOT_RADIUS = 2.0
MAX_CHILDREN = 64
# Approximate number of vectors sampled to choose a node's centres. Affects the tree shape, never the result.
CENTRE_SAMPLE_SIZE = 1024
LEVELS_PER_BLOCK = 4
TILES_PER_CORE = 4
MIN_BLOCK_SIZE = 2048
CENTRE_TYPE = "array<double>"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    column: str = "embedding",
    block_size: int = 8192,
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and ``kept`` marks that vector.
    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked.

    Rows are deduplicated by id, keeping the greatest vector. Rows with a null id are dropped, and
    other columns are ignored. A task holds at most two blocks of about ``block_size`` vectors; the
    block size is reduced when needed to use all cores.
    """
    if not -1 < threshold < 1 - DISTANCE_TOLERANCE:
        raise ValueError("threshold must lie between -1 and 1")
    rows = vectors.select("vec_id", named(column).alias("vector")).where(
        "vec_id IS NOT NULL"
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < float("inf")) & F.exists(
        "vector", lambda x: x != 0
    )
    valid_vectors = (
        rows.where(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    root_columns = {
        "node": F.array(F.size("vector")),
        "distance": F.lit(ROOT_RADIUS),
        "centre": F.lit(None).cast(CENTRE_TYPE),
    }
    root_points = materialize(valid_vectors.withColumns(root_columns), "tree-points")
    target_n_blocks = sqrt(
        TILES_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    block_size = min(
        block_size, max(MIN_BLOCK_SIZE, ceil(root_points.count() / target_n_blocks))
    )
    points, nodes, pairs = _build_upper_levels(
        root_points, cosine_to_distance(threshold), block_size
    )

    is_fully_connected = F.col("distance") + F.col("slack") <= cosine_to_distance(
        threshold
    )
    fully_connected_links = _count_fully_connected_links(
        points, nodes, pairs.where(is_fully_connected)
    )
    tile_links = _count_links_by_tile(
        points, nodes, pairs.where(~is_fully_connected), threshold, block_size
    )
    links = materialize(fully_connected_links.unionByName(tile_links), "vector-links")

    edges = links.select("vec_id", "linked").union(
        pairs.where(is_fully_connected).select("a.least", "b.least")
    )
    components = connected_components(edges.where("vec_id <> linked")).selectExpr(
        "node AS vec_id", "least"
    )
    combined = (
        rows.select("vec_id")
        .unionByName(links.drop("linked"), True)
        .unionByName(components, True)
    )
    return (
        combined.groupBy("vec_id")
        .agg(
            F.coalesce(F.sum("n_links"), F.lit(0)).alias("n_links"),
            F.min("least").alias("least"),
        )
        .select(
            "vec_id", "n_links", F.coalesce("least", "vec_id").alias("component_id")
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _build_upper_levels(
    points: DataFrame, max_distance: float, block_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the points with their assigned ``node``, the nodes, and the candidate node pairs (``a`` <= ``b``)."""
    nodes = _summarise_nodes(points)
    pairs = _prune_distant_pairs(
        nodes.select(F.struct("*").alias("a"), F.struct("*").alias("b")), max_distance
    )

    # A node whose points are all within max_distance of each other needs no splitting, regardless of size.
    needs_split = (F.col("size") > block_size) & (F.col("radius") > max_distance / 4)
    radius = ROOT_RADIUS
    while radius > max_distance / 16 and not nodes.where(needs_split).isEmpty():
        radius /= 2
        points = materialize(
            _split_nodes(points, nodes.where(needs_split), radius, block_size),
            "tree-points",
        )
        nodes = _summarise_nodes(points)
        children = nodes.select(F.slice("node", 1, F.size("node") - 1), F.struct("*"))
        for side in "ab":
            parents = pairs.withColumn("parent", F.col(f"{side}.node")).drop(side)
            pairs = parents.join(children.toDF("parent", side), "parent").drop("parent")
        pairs = materialize(
            _prune_distant_pairs(pairs.where("a.node <= b.node"), max_distance),
            "node-pairs",
        )
    return points, nodes, pairs


def _summarise_nodes(points: DataFrame) -> DataFrame:
    """Compute the size, covering radius, minimum id and centre of each ``node``, keyed by its path from the root."""
    aggregations = (
        F.count("*").alias("size"),
        F.max("distance").alias("radius"),
        F.min("vec_id").alias("least"),
    )
    return materialize(
        points.groupBy("node").agg(
            *aggregations, F.first("centre", True).alias("centre")
        ),
        "tree-nodes",
    )


def _prune_distant_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    squared_diffs = F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    # Roots have no centre, and each is paired only with itself.
    distance = F.coalesce(
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)),
        F.lit(0.0),
    )
    node_columns = (F.col(side).dropFields("centre").alias(side) for side in "ab")
    slack = F.col("a.radius") + F.col("b.radius") + DISTANCE_TOLERANCE
    pair_distances = pairs.select(
        *node_columns, distance.alias("distance"), slack.alias("slack")
    )
    return pair_distances.where(F.col("distance") - F.col("slack") <= max_distance)


def _n_blocks(size_column: str, block_size: int) -> Column:
    return F.ceil(F.col(size_column) / block_size)


def _split_nodes(
    points: DataFrame, nodes_to_split: DataFrame, radius: float, block_size: int
) -> DataFrame:
    """Assign every point to a child node. Blocks of a split node share a sample, so they choose the same centres."""
    points_with_size = lookup(
        points, nodes_to_split.select("node", "size"), "node", spread_by="vec_id"
    )
    unsplit_points = (
        points_with_size.where("size IS NULL")
        .drop("size")
        .withColumn("node", F.array_append("node", 0))
    )
    points_to_split = points_with_size.where("size IS NOT NULL").withColumn(
        "draw", F.xxhash64("node", "vec_id")
    )
    n_blocks = _n_blocks("size", block_size)
    sample = points_to_split.where(
        (F.pmod("draw", "size") < CENTRE_SAMPLE_SIZE) | F.col("centre").isNotNull()
    )
    replicated_samples = sample.select(
        F.col("node").alias("parent"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks - 1)).alias("for_block"),
        F.col("vector").alias("sampled"),
        F.when(F.col("centre").isNull(), F.col("draw")).alias("turn"),
    )
    blocks = points_to_split.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
    ).groupBy("node", "block")
    cogrouped = blocks.cogroup(
        materialize(replicated_samples, "centre-samples").groupBy("parent", "for_block")
    )
    assigned_points = cogrouped.applyInArrow(
        lambda block, block_sample: _assign_to_centres(
            block, block_sample, radius, block_size
        ),
        points.schema,
    )
    return unsplit_points.unionByName(assigned_points)


def _assign_to_centres(
    block: pa.Table, sample: pa.Table, radius: float, block_size: int
) -> pa.Table:
    """Assign each point to the nearest centre: the parent's, or one of the most populated in a greedy net.

    A dense cluster is split into two children: the points within ``radius``, and the outliers.
    """
    node = block["node"][0].as_py()
    size = block["size"][0].as_py()
    sample_vectors = normalise_rows(
        to_scaled_matrix(sample.sort_by("turn", null_placement="at_start")["sampled"])
    )
    cluster_sizes = np.bincount(build_greedy_net(sample_vectors, radius))
    n_centres = min(
        MAX_CHILDREN, ceil(1.5 * size / block_size), np.count_nonzero(cluster_sizes)
    )
    centre_indices = np.append(0, 1 + np.argsort(-cluster_sizes[1:], kind="stable"))[
        :n_centres
    ]
    centres = sample_vectors[centre_indices]
    is_dense = (
        cluster_sizes[centre_indices] * size / len(sample_vectors) >= block_size / 2
    )

    points = normalise_rows(to_scaled_matrix(block["vector"]))
    nearest = (points @ centres.T).argmax(axis=1)
    distance = np.linalg.norm(points - centres[nearest], axis=1)
    child_ids = 2 * nearest + (is_dense[nearest] & (distance > radius))
    # Store each child's centre only on the point closest to it.
    centre_values = [None] * len(points)
    distance_order = np.argsort(distance)
    for index in distance_order[
        np.unique(child_ids[distance_order], return_index=True)[1]
    ]:
        centre_values[index] = centres[nearest[index]]
    paths = pa.array(
        [[*node, child_id] for child_id in child_ids.tolist()],
        block.schema.field("node").type,
    )
    assignment_columns = {
        "node": paths,
        "distance": distance,
        "centre": pa.array(centre_values, pa.list_(pa.float64())),
    }
    return pa.table(
        {"vec_id": block["vec_id"], "vector": block["vector"], **assignment_columns}
    )


def _count_fully_connected_links(
    points: DataFrame, nodes: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``n_links`` and the id of a connected point for each point in the fully connected node pairs."""
    is_self_pair = F.col("a.node") == F.col("b.node")
    forward_counts = pairs.select(
        "a.node", (F.col("b.size") - is_self_pair.cast("int")).alias("n_links")
    )
    counts_per_node = (
        forward_counts.union(pairs.where(~is_self_pair).select("b.node", "a.size"))
        .groupBy("node")
        .sum("n_links")
    )
    node_links = counts_per_node.toDF("node", "n_links").join(
        nodes.selectExpr("node", "least AS linked"), "node"
    )
    point_links = lookup(
        points,
        materialize(node_links, "linked-nodes"),
        "node",
        spread_by="vec_id",
        how="inner",
    )
    return point_links.select("vec_id", "n_links", "linked")


def _count_links_by_tile(
    points: DataFrame,
    nodes: DataFrame,
    pairs: DataFrame,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return link counts and connected point ids for node pairs that require vector comparisons.

    Each block's tree is built once, then traversed in every tile (block pair) it belongs to.
    """
    points_with_size = lookup(
        points, nodes.select("node", "size"), "node", spread_by="vec_id"
    )
    blocked_points = points_with_size.select(
        "vec_id",
        "vector",
        "node",
        F.pmod(F.xxhash64("vec_id"), _n_blocks("size", block_size)),
    )
    blocked_points = blocked_points.toDF("vec_id", "vector", "node", "block")
    build_tree = partial(
        _build_block,
        [cosine_to_distance(threshold) / 2**level for level in range(LEVELS_PER_BLOCK)],
    )
    schema = blocked_points.withColumns(
        dict.fromkeys(("place", "first_level"), F.lit(None).cast("bigint"))
    ).schema
    trees = blocked_points.groupBy("node", "block").applyInArrow(
        lambda block: build_tree(block), schema
    )

    tiles = pairs
    for side in "ab":
        block_ids = F.sequence(
            F.lit(0).cast("bigint"), _n_blocks(f"{side}.size", block_size) - 1
        )
        tiles = tiles.withColumn("block", F.explode(block_ids)).withColumn(
            side, F.struct(f"{side}.node", "block")
        )
    tiles = tiles.where("a <= b").select(
        F.unhex(F.md5(F.to_json(F.array("a", "b")))).alias("tile"), "a", "b"
    )
    tile_sides = tiles.select(
        "tile", F.posexplode(F.array_distinct(F.array("a", "b"))).alias("side", "of")
    )
    tiles_per_block = tile_sides.groupBy("of.node", "of.block").agg(
        F.collect_list(F.struct("tile", "side")).alias("visits")
    )

    tile_points = lookup(
        materialize(trees, "block-trees"),
        materialize(tiles_per_block, "tiles"),
        "node",
        "block",
        spread_by="vec_id",
    )
    tile_points = tile_points.select(
        "vec_id", "vector", "place", "first_level", F.inline("visits")
    )
    id_type = points.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, n_links bigint, linked {id_type}"
    return tile_points.groupBy("tile").applyInArrow(
        lambda tile: _traverse_tile(tile, threshold), schema
    )


def _build_block(radii: list[float], block: pa.Table) -> pa.Table:
    block = block.sort_by("vec_id")
    order, first_level = build_tree_layout(
        normalise_rows(to_scaled_matrix(block["vector"])), radii
    )
    return (
        block.take(order)
        .append_column("place", [np.arange(len(order))])
        .append_column("first_level", [first_level])
    )


def _traverse_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count the links between a tile's two blocks, or within its only block.

    Each linked point is labelled with the first point of its connected component in the tile.
    """
    tile = tile.sort_by([("side", "ascending"), ("place", "ascending")])
    n_left = len(tile) - pc.sum(tile["side"]).as_py()
    blocks = [block for block in (tile[:n_left], tile[n_left:]) if len(block)]
    trees = [
        CoverTree(to_scaled_matrix(block["vector"]), block["first_level"].to_numpy())
        for block in blocks
    ]
    is_self_join = len(blocks) == 1

    # Nodes are contiguous ranges of points, so whole-node updates are recorded in difference arrays.
    link_deltas, range_deltas = np.zeros((2, len(tile) + 1), np.int64)
    component_labels = np.arange(len(tile))
    for left, right in linked_nodes(trees[0], trees[-1], threshold):
        right = right._replace(start=right.start + (0 if is_self_join else n_left))
        component_labels = merge_components(component_labels, left.start, right.start)
        # A self-join yields each pair in both orders, and pairs each point with itself.
        for nodes, neighbours in (
            [(left, right)] if is_self_join else [(left, right), (right, left)]
        ):
            np.add.at(link_deltas, nodes.start, neighbours.size)
            np.subtract.at(link_deltas, nodes.start + nodes.size, neighbours.size)
            np.add.at(range_deltas, nodes.start + 1, 1)
            np.subtract.at(range_deltas, nodes.start + nodes.size, 1)

    connected_to_previous = np.flatnonzero(np.cumsum(range_deltas))
    component_labels = merge_components(
        component_labels, connected_to_previous, connected_to_previous - 1
    )
    n_links = np.cumsum(link_deltas[:-1]) - is_self_join
    links = pa.table(
        {
            "vec_id": tile["vec_id"],
            "n_links": n_links,
            "linked": tile["vec_id"].take(component_labels),
        }
    )
    return links.filter(n_links > 0)
