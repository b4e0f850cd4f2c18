"""Connected components by iterative graph contraction.

Each iteration rehashes the nodes and merges every node into its neighbour with the lowest hash. This
shrinks any graph, including long chains, by a constant factor on average (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Each task first applies path compression to the
edges in its own partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each ``node`` with the minimum node (``least``) and ``size`` of its component.

    ``edges`` is a two-column, undirected edge list.
    """
    edges = edges.toDF("a", "b")
    leader_mappings = []
    for iteration in count():
        stars = materialize(
            _build_local_stars(edges, iteration, edges_in_memory), "stars"
        )
        leader = F.min(F.struct("hub_rank", "hub"))["hub"].alias("leader")
        leader_mappings.append(
            materialize(stars.groupBy("node").agg(leader), "leaders")
        )
        edges = materialize(_contract_edges(stars, leader_mappings[-1]), "edges")
        if edges.isEmpty():
            break

    members = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = lookup(
            mapping, members.toDF("leader", "final"), "leader", spread_by="node"
        )
        members = materialize(
            resolved.select("node", F.coalesce("final", "leader").alias("leader")),
            "leaders",
        )
    component_stats = members.groupBy("leader").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return lookup(members, component_stats, "leader", spread_by="node").select(
        "node", "least", "size"
    )


def label_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``least`` and ``size`` to distinct nodes. Isolated nodes form singleton components."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return (
        nodes.join(components, node_col, "left")
        .withColumn("least", F.coalesce("least", node_col))
        .fillna({"size": 1})
    )


def _contract_edges(stars: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    edges = stars.where("node <> hub")
    edges = lookup(edges, leaders.toDF("node", "a"), "node", spread_by="hub")
    edges = lookup(edges, leaders.toDF("hub", "b"), "hub", spread_by="node")
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _build_local_stars(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within each bounded chunk of edges."""

    # Both functions are nested so they are pickled by value; executors need not import this package.
    def build_chunk_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[endpoints.indices] = np.concatenate([table["a_rank"], table["b_rank"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        parent = np.arange(len(rank_order))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            {
                "node": nodes,
                "hub": nodes.take(parent),
                "hub_rank": ranks[rank_order][parent],
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_buffered = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_in_memory):
                chunk.append(batch.slice(start, edges_in_memory))
                n_buffered += chunk[-1].num_rows
                if n_buffered >= edges_in_memory:
                    yield build_chunk_stars(chunk)
                    chunk, n_buffered = [], 0
        if chunk:
            yield build_chunk_stars(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    return ranked.mapInArrow(
        process_partition, f"node {node_type}, hub {node_type}, hub_rank bigint"
    )
