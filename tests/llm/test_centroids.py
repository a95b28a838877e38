"""Centroid clustering against a plain calculation."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np

from terrapulse.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, parts string, cluster string"


def _plain(vectors: dict[int, np.ndarray], clusters: int, rounds: int):
    ids = sorted(vectors)
    values = np.array([np.floor(256 * vectors[i].astype(float)) for i in ids]).astype(int)
    order = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"2:{ids[n]}".encode()).hexdigest())
    middle = values[order[:clusters]]
    for turn in range(rounds + 1):
        away = ((values[:, None] - middle) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        if turn < rounds:
            middle = np.array([[sum(column) // len(own) for column in own.T.tolist()] if len(own := values[nearest == c])
                               else middle[c] for c in range(len(middle))])
    return {i: (int(c), int(away[n, c])) for n, (i, c) in enumerate(zip(ids, nearest, strict=True))}, middle


def test_clusters_equal_a_plain_calculation(spark):
    random = np.random.default_rng(4)
    middles = random.normal(size=(12, 64))
    rows = (middles[random.integers(0, 12, 900)] + random.normal(size=(900, 64)) * 0.2).astype(np.float32)
    rows[300:600] = rows[3]  # exact copies
    odd = [(9001, None), (9002, [1.0] * 63), (9003, [1.0] * 65), (9004, [None] + [1.0] * 63),
           (9005, [float("inf")] * 64), (9006, [])]
    frame = spark.createDataFrame([(i, r.tolist(), "x", "y") for i, r in enumerate(rows)] + [(*o, "x", "y") for o in odd],
                                  SCHEMA)
    found, middle = centroids.cluster(frame, 20, 3)
    expected, plain_middle = _plain(dict(enumerate(rows)), 20, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert (middle == plain_middle).all()


def test_few_large_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [500_000.0] * 64, "", ""), (2, [-500_000.0] * 64, "", ""), (2, [-500_000.0] * 64, "", "")],
                                  SCHEMA)
    found, middle = centroids.cluster(frame)
    assert len(middle) == 3
    assert [(r.vec_id, r.distance) for r in found.orderBy("vec_id").collect()] == [(1, 0), (2, 0), (2, 0)]
    assert len({r.cluster for r in found.where("vec_id = 2").collect()}) == 1
    found, _ = centroids.cluster(frame.limit(0))
    assert found.count() == 0 and found.columns == ["vec_id", "cluster", "distance"]


def test_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(4), repeat=3))).T
    keys = [k.tobytes() for k in np.ascontiguousarray(centroids.curve_keys(cells, 2))]
    path = cells.T[np.argsort(np.array(keys, object))]
    assert len(set(keys)) == 64
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_never_rule_out_the_nearest_centroid():
    random = np.random.default_rng(5)
    middle = random.integers(-300, 300, (40, 64))
    for width in (1, 20, 300):
        values = random.integers(-200, 200, 64) + random.integers(0, width, (50, 64))
        possible = centroids.candidates(values.min(axis=0)[None], values.max(axis=0)[None], middle)[0]
        assert possible[centroids.squared_distances(values, middle).argmin(axis=1)].all()
    assert possible.sum() > 1
