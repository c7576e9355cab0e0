import numpy as np
import pytest

from tests.compare import rows
from tunemart.llm.neighbours import SearchConfig, nearest_neighbours
from tunemart.llm.stable_hashing import HashTables

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    tables = HashTables(16, tables=4, hashes=10)
    points = rng.normal(size=(2_000, 16)) / 4
    probes = tables.probes(points, 32)
    assert (probes[:, :, 0] == tables.buckets(points)).all()
    assert (np.diff(np.sort(probes)) != 0).all()
    neighbour_buckets = tables.buckets(points + rng.normal(size=points.shape) / 8)
    hits = (probes == neighbour_buckets[:, :, None]).sum(axis=(0, 1))
    assert (np.diff(hits[[0, 1, 3, 7, 15, 31]]) < 0).all()


def test_recall_and_exact_scores_with_varying_norms_and_skew(frame):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.3, (3_000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = frame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA).selectExpr(
        "*", "0 AS score", "0 cell"
    )
    config = SearchConfig(tuning_queries=50, cell_rows=700, cell_queries=100)
    results = rows(
        nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20, config)
    )

    hits = 0
    for query_id in range(0, 3_000, 20):
        scores = (matrix.astype(float) * matrix[query_id]).cumsum(axis=1)[:, -1]
        ranking = [
            row
            for row in np.argsort(-scores, kind="stable").tolist()
            if row != query_id
        ]
        neighbours = [row[1:] for row in results if row[0] == query_id]
        neighbour_ids = {vec_id for _, vec_id, _ in neighbours}
        expected_order = [row for row in ranking if row in neighbour_ids]
        assert neighbours == [
            (n + 1, row, scores[row]) for n, row in enumerate(expected_order)
        ]
        assert len(neighbours) == 20
        hits += len(neighbour_ids & set(ranking[:20]))
    assert hits / len(results) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(frame):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (3, [2.0]),
        (4, [2.0, 5.0]),
        (4, [1.0, 1.0]),
    ]
    vectors = frame(
        [*valid, valid[2], *enumerate(invalid, 10), (None, [9.0, 9.0])], VECTORS_SCHEMA
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id IN (1, 12, 13)"), k=5)
    assert rows(result) == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -3.0)]


@pytest.mark.parametrize("given", [[], [(0, [1.0])]], ids=["no rows", "one row"])
def test_returns_no_neighbours_without_candidates(frame, given):
    assert (
        nearest_neighbours(
            frame(given, VECTORS_SCHEMA), frame(given, VECTORS_SCHEMA)
        ).collect()
        == []
    )
