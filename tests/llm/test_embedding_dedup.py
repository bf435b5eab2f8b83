"""Tests for near-duplicate embedding groups, checked against brute-force pairwise comparison."""

import numpy as np

from seriescast.llm.embedding_dedup import find_near_duplicate_vectors, num_hash_tables
from tests.llm.support import (
    INF,
    NAN,
    make_embeddings_df,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support.compare import index_by_key, collect_rows


def outcomes_by_id(result):
    return {
        i: tuple(row.values())[1:] for i, row in index_by_key(result, "vec_id").items()
    }


def test_matches_brute_force_on_dense_buckets_duplicates_and_chains(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + rng.normal(0, 0.14, (200, 32))
    angles = np.arange(12)[:, None] * 0.19
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [
            cluster,
            np.repeat(cluster[:3], 40, axis=0),
            3 * cluster[:5],
            chain,
            rng.normal(size=(100, 32)),
        ]
    )
    labels = np.where(
        np.arange(len(vectors)) < 200, rng.integers(0, 2, len(vectors)), 0
    )
    order = rng.permutation(len(vectors))
    vectors = vectors[order].astype(np.float32)
    labels = labels[order]

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    df = make_embeddings_df(spark, zip(range(len(vectors)), vectors, labels))
    actual = outcomes_by_id(
        find_near_duplicate_vectors(df, within="label", tile_rows=16)
    )
    assert actual == {
        i: (adjacency[i].sum(), root, i == root) for i, root in roots.items()
    }


def test_handles_invalid_vectors_null_labels_and_duplicate_ids(spark):
    singletons = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [NAN, 1],
        [NAN, 1],
        [INF, 1],
        [1, 2, 0],
    ]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(singletons)] + [
        (30, [1, 2], None),
        (31, [1, 2], None),
    ]
    rows += [
        (5, [1, 2], 0),
        (5, [1, 2], 0),
        (5, None, 0),
        (6, [2, 4], 0),
        (None, [1, 2], 0),
        (32, [1, 2], 1),
    ]
    rows += [(7, [0.0, -1], 0), (8, [-0.0, -1], 0)]
    df = with_clashing_columns(
        make_embeddings_df(spark, rows), "original", "scope", "kept"
    )
    expected = {i: (0, i, True) for i, _, _ in rows if i is not None}
    expected |= {5: (1, 5, True), 6: (1, 5, False), 7: (1, 7, True), 8: (1, 7, False)}
    assert outcomes_by_id(find_near_duplicate_vectors(df, within="label")) == expected


def test_empty_input(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(make_embeddings_df(spark, []))) == []
    )


def test_longer_signatures_need_more_hash_tables():
    assert (
        num_hash_tables(0.98, 16, 1e-6) == 33 and num_hash_tables(0.98, 32, 1e-6) == 107
    )
