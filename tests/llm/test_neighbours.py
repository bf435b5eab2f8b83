"""Tests for approximate nearest-neighbour search over binary-quantized vectors, checked against exact search."""

import numpy as np
import pytest

from seriescast.llm import queries
from seriescast.llm.corpus import read_table
from seriescast.llm.neighbours import Quantizer, build_index, search
from tests.llm.support import INF, NAN, make_embeddings_df, with_clashing_columns
from tests.support.brute_force import group_rows
from tests.support.compare import collect_rows


def compute_recall(results, vectors):
    """Return the mean recall@10, asserting that the returned neighbours have exact ranks and scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    recalls = []
    for query_id, rows in group_rows(collect_rows(results), "query_id", "rank").items():
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert [row["score"] for row in rows] == pytest.approx(
            sorted(distances[r["vec_id"]] for r in rows), rel=1e-12
        )
        nearest = sorted(set(distances) - {query_id}, key=distances.get)[:10]
        recalls.append(len(set(nearest) & {row["vec_id"] for row in rows}) / 10)
    return np.mean(recalls)


def test_recall_on_clusters_of_varying_scale_across_many_tiles(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(5, 2, (8, 48))
    scales = rng.uniform(0.05, 2, 8)
    vectors = {
        i: (centres[i % 8] + scales[i % 8] * rng.normal(size=48)).astype(np.float32)
        for i in range(1500)
    }
    df = make_embeddings_df(spark, [(i, vector, 0) for i, vector in vectors.items()])
    results = collect_rows(
        search(build_index(df), df.where("vec_id % 5 = 0"), tile_rows=200)
    )
    assert len(results) == 3000 and compute_recall(results, vectors) > 0.99


def test_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in collect_rows(read_table(spark, sample_dir, "embeddings"))
    }
    results = collect_rows(queries.nearest_neighbours(spark, sample_dir))
    assert {row["query_id"] for row in results} == {i for i in vectors if i % 100 == 0}
    assert compute_recall(results, vectors) >= 0.98


def test_distance_estimates_are_unbiased_and_bounds_prune_most_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 64))
    query = rng.normal(size=64)
    quantizer = Quantizer(np.zeros(64), np.linalg.qr(rng.normal(size=(256, 64)))[0].T)
    codes, radius, alignment = quantizer.encode(vectors)
    estimate, error = quantizer.estimate(
        query, codes.view(np.uint64).T, radius, alignment
    )
    exact = np.square(vectors - query).sum(axis=1)
    z_scores = (estimate - exact) / error
    assert abs(z_scores.mean()) < 0.05 and 0.8 < z_scores.std() < 1.2
    assert np.mean(estimate - 3 * error <= np.sort(exact)[10]) < 0.05


def test_handles_ties_duplicate_ids_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0], 0),
        (0, [1, 0], 0),
        (0, [5, 5], 0),
        (3, [1, 1], None),
        (2, [1, -1], 1),
        (4, [1, 0], 1),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [NAN, 1], [-INF, 1], [1, 0, 0]]
    rows = [
        *valid_rows,
        (None, [1, 0], 0),
        *((10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)),
    ]
    df = with_clashing_columns(
        make_embeddings_df(spark, rows), "code", "score", "shard"
    )
    results = group_rows(collect_rows(search(build_index(df), df)), "query_id", "rank")
    assert set(results) == {0, 2, 3, 4}
    assert [(row["vec_id"], row["score"]) for row in results[0]] == [
        (4, 0),
        (2, 1),
        (3, 1),
    ]


def test_breaks_ties_by_smallest_id(spark):
    df = make_embeddings_df(spark, [(i, [0.5, 2, 3], 0) for i in range(60)])
    results = search(build_index(df), df.where("vec_id = 3"), tile_rows=25).orderBy(
        "rank"
    )
    assert [row.vec_id for row in results.collect()] == [0, 1, 2, *range(4, 11)]


def test_empty_input(spark):
    assert (
        collect_rows(
            search(
                build_index(make_embeddings_df(spark, [])),
                make_embeddings_df(spark, []),
            )
        )
        == []
    )
