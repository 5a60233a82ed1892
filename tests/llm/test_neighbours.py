import math
from collections import defaultdict

import numpy as np
import pytest

from repotide.llm import queries
from repotide.llm.neighbours import LshForest, ForestSettings, nearest_neighbours
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows: list, points: dict[int, np.ndarray], k: int) -> float:
    """Return recall@k against brute-force search, asserting that scores and ranks are correct."""
    neighbours_by_query, hits = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row.rank):
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
        assert row.score == pytest.approx(
            points[row.query_id] @ points[row.vec_id], rel=1e-12
        )
    assert set(neighbours_by_query) == {i for i in points if i % 20 == 0}
    for query_id, actual in neighbours_by_query.items():
        expected = sorted(
            (-(points[query_id] @ x), i) for i, x in points.items() if i != query_id
        )[:k]
        assert actual == sorted(actual) and len(actual) == len(expected)
        hits += [i in {j for _, j in actual} for _, i in expected]
    return np.mean(hits)


@pytest.mark.parametrize("shape", ["uniform", "clusters", "uneven_norms", "copies"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 24))
    if shape == "clusters":
        points = (
            rng.standard_normal((30, 24))[rng.integers(30, size=3000)] + 0.3 * points
        )
    elif shape == "uneven_norms":
        points *= rng.lognormal(size=(3000, 1))
    elif shape == "copies":
        points[::3] = points[0]
    vectors = corpus.table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    query_vectors = vectors.filter("vec_id % 20 = 0")
    rows = nearest_neighbours(
        query_vectors, vectors, 20, ForestSettings(block_rows=100 * 3)
    ).collect()
    assert recall(rows, dict(enumerate(points)), 20) >= 0.92
    if shape == "copies":
        assert sorted(row.vec_id for row in rows if row.query_id == 0) == list(
            range(3, 63, 3)
        )


def test_query_in_tight_cluster_scores_few_candidates():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.standard_normal((200, 32)), 50, 0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = LshForest(np.arange(10_000), points, ForestSettings())
    candidates, _ = forest.candidates(points[0], own_id=0, k=20, n_sure=20)
    assert 20 <= len(candidates) < 100


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(20 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)]
    rows += (
        [(0, [1.0, 0.0])] * 2
        + [(3, [2.0, 5.0])] * 2
        + [(2, [2.0, -1.0]), (1, [-1.0, 0.0])]
    )
    rows += [(None, [9.0, 9.0]), (7, [9.0, 9.0, 9.0])]
    vectors = corpus.with_conflicting_columns(corpus.table(spark, VECTORS_SCHEMA, rows))
    query_vectors = vectors.filter("vec_id % 20 = 0")
    actual = nearest_neighbours(
        query_vectors, vectors, settings=ForestSettings(block_rows=1)
    ).collect()
    assert sorted(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("descending", [False, True])
def test_duplicate_ids_are_resolved_independently_of_row_order(spark, descending):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 2.0]),
        (1, [3.0, 4.0]),
        (1, [5.0, 0.0]),
        (2, [1.0, 0.0]),
    ]
    vectors = corpus.table(spark, VECTORS_SCHEMA, rows).orderBy(
        "embedding", ascending=not descending
    )
    vectors = vectors.limit(len(rows))
    actual = nearest_neighbours(vectors.filter("vec_id = 0"), vectors).collect()
    assert sorted(actual) == [(0, 1, 1, 7.0), (0, 2, 2, 1.0)]


def test_empty_input(spark):
    empty_df = corpus.table(spark, VECTORS_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df).count() == 0


def test_recall_on_sample_data(spark, sample_dir):
    rows = corpus.read_sample_rows(sample_dir, "embeddings")
    points = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    assert (
        recall(queries.embedding_neighbours(spark, sample_dir).collect(), points, 20)
        >= 0.92
    )
