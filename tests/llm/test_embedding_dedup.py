import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import min_id_per_component
from waybill.llm import queries
from waybill.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    linked_nodes,
    normalise_rows,
)
from waybill.llm.embedding_dedup import find_near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(dimensions):
    """Generate loose and tight clusters plus random vectors. About a third are near or exact duplicates."""
    rng = np.random.default_rng(dimensions)
    parts = [
        rng.normal(size=(120, dimensions)),
        np.repeat(rng.normal(size=(1, dimensions)), 90, axis=0),
    ]
    for size, stddev in [(110, 0.01), (80, 0.15), (70, 0.3), (70, 0.35), (40, 0.5)]:
        parts.append(
            rng.normal(size=dimensions) + stddev * rng.normal(size=(size, dimensions))
        )
    vectors = rng.permutation(np.vstack(parts))
    return vectors * rng.uniform(0.1, 10, (len(vectors), 1))


def brute_force_dedup(vectors, threshold):
    adjacency = (
        normalise_rows(vectors) @ normalise_rows(vectors).T >= threshold
    ) & ~np.eye(len(vectors), dtype=bool)
    min_ids = min_id_per_component(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum(), min_ids[i], min_ids[i] == i)
        for i in range(len(vectors))
    ]


def build_tree(vectors, radii=(0.8, 0.4, 0.2, 0.1)):
    order, first_level = build_tree_layout(normalise_rows(vectors), radii)
    return CoverTree(vectors[order], first_level)


def test_tree_levels_satisfy_nesting_and_covering_invariants():
    levels = build_tree(make_clustered_vectors(8)).levels
    for level, child_level, radius in zip(levels, levels[1:], (0.8, 0.4, 0.2, 0.1)):
        assert set(level.start) <= set(child_level.start)
        assert level.radius.max() <= radius + 1e-9
    assert (levels[-1].size == 1).all()


def test_tight_cluster_yields_single_node_pair():
    tree = build_tree(1 + 0.01 * np.random.default_rng(0).normal(size=(2000, 16)))
    assert [
        (a.size.tolist(), b.size.tolist()) for a, b in linked_nodes(tree, tree, 0.9)
    ] == [([2000], [2000])]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_size"),
    [(3, 0.99, 40), (32, 0.9, 50), (8, 0.9, 8192)],
)
def test_near_duplicates_match_brute_force(spark, dimensions, threshold, block_size):
    vectors = make_clustered_vectors(dimensions)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result = find_near_duplicate_vectors(df, threshold, block_size=block_size)
    assert sorted(map(tuple, result.collect())) == brute_force_dedup(vectors, threshold)


def test_invalid_vectors_have_no_matches(spark):
    nan, infinity = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [infinity, 1.0],
    ]
    valid = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [3.0, 3.0],
        [3.0, 3.0, 0.0],
        [-3.0, -3.0],
    ]
    rows = [*enumerate(invalid + valid), (10, [3.0, 3.0]), (None, [3.0, 3.0])]
    result = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "2 AS kept")
    )
    expected_matches = {8: (2, 8, True), 9: (2, 8, False), 10: (2, 8, False)}
    assert sorted(map(tuple, result.collect())) == [
        (i, *expected_matches.get(i, (0, i, True))) for i in range(13)
    ]


def test_cosine_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [4.0, 3.0]), (2, [4.0, -3.000000001])], SCHEMA
    )
    assert [
        row.n_links for row in sorted(find_near_duplicate_vectors(df, 0.8).collect())
    ] == [1, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_query_matches_brute_force_on_sample_embeddings(spark, small_feed):
    vectors = np.array(
        pq.read_table(f"{small_feed}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert sorted(
        map(tuple, queries.embedding_duplicates(spark, small_feed).collect())
    ) == brute_force_dedup(vectors, 0.9)
