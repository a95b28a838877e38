"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from terrapulse.llm import cross_polytope, multi_index
from terrapulse.llm.buckets import roots

SCHEMA = "vec_id long, embedding array<float>, label string"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = random.normal(size=(1500, 32))
    rows[500:900] = rows[random.integers(0, 20, 400)] + random.normal(size=(400, 32)) * random.uniform(0, 0.5, (400, 1))
    rows[900:950] = rows[3]  # exact copies
    rows = rows.astype(np.float32).astype(float)
    odd = [(5000, None, "x"), (5001, [0.0] * 32, "x"), (5002, [None] + [1.0] * 31, "x"), (5003, [float("nan")] * 32, "x"),
           (5004, [1.0] * 31, "x"), (5005, [1.0] * 31, "x"), (5050, [1.0] * 33, "x")]
    frame = spark.createDataFrame([(i, r.tolist(), None) for i, r in enumerate(rows)] + odd, SCHEMA)
    return rows, frame


def test_nearest_vectors(vectors):
    rows, frame = vectors
    found = multi_index.nearest(frame, frame.where("vec_id % 50 = 0"), 10).toPandas().sort_values(["query_id", "rank"])
    assert set(found.query_id) == set(range(0, 1500, 50)) and (found.groupby("query_id").size() == 10).all()
    assert (found.query_id != found.vec_id).all()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = rows @ rows[query]
        np.testing.assert_allclose(own.score, scores[own.vec_id], rtol=1e-12)
        assert own.score.is_monotonic_decreasing
        scores[query] = -np.inf
        hits += (own.score >= np.sort(scores)[-10] - 1e-9).sum()
    assert hits >= 0.95 * len(found)


def test_fewer_candidates_than_asked_for(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.5, 0.5], ""), (3, [0.5, 0.5], "")], SCHEMA)
    assert [tuple(r) for r in multi_index.nearest(frame, frame.where("vec_id = 1")).orderBy("rank").collect()] == [
        (1, 1, 2, 0.5), (1, 2, 3, 0.5)]
    assert multi_index.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_near_duplicate_vectors(vectors):
    rows, frame = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    left, right = np.nonzero(close)
    groups = roots(len(rows), left, right)
    expected = {i: (int(close[i].sum()) - 1, int(groups[i]), groups[i] == i) for i in range(len(rows))}
    expected |= {i: (0, i, True) for i in (*range(5000, 5006), 5050)}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cross_polytope.near_duplicates(frame).collect()}
    assert found.keys() == expected.keys()
    assert sum(found[i] == expected[i] for i in found) >= 0.98 * len(found)
    assert cross_polytope.near_duplicates(frame.limit(0)).count() == 0
