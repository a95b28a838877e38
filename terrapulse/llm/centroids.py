"""Centroid clustering (k-means) with zone maps along a Hilbert curve.

Components are scaled to integers, so every distance, sum and centroid is exact
and no result depends on how Spark divides the rows. Vectors are put in the order
of a Hilbert curve through all their dimensions and cut into blocks; a block keeps
the smallest and largest value of each component. These boxes bound the distance
of a block's vectors to every centroid. Only centroids that may be nearest to
some vector of the block are compared with its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.common import stored
from terrapulse.llm.vectors import matrix
from terrapulse.sources.landed import read_table

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
BITS = 2  # of each component that place a vector on the curve
QUARTER = 0.6745  # a quarter of normal values lie further than so many deviations above the mean
BLOCK = 128  # vectors in a block
BLOCKS_AT_ONCE = 256
LARGEST = 1 << 27  # greater components would carry a squared distance beyond 64 bits
EXACT = 1 << 22  # up to this, floating-point products of vectors are exact


def scaled(vectors: DataFrame) -> DataFrame:
    """vec_id and integer components ``floor(256 * x)`` of the vectors that take part.

    Left out are vectors that are null, have another length than 64, hold a null
    or non-finite component or one beyond half a million, whose squared distances
    64 bits could not hold. Rows that share a vec_id count as vectors of their own.
    """
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where((F.size(parts) == DIMENSIONS) & finite)
            .select("vec_id", F.transform(parts, lambda x: F.floor(x * SCALE).cast("int")).alias("parts")))


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve, as bytes that sort like them.

    ``cells`` holds one row for each dimension and one column for each vector,
    with values below ``2 ** bits``.
    """
    axes = cells.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        below = np.uint8((1 << level) - 1)
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, np.uint8((1 << level) - 1), np.uint8(0))
    axes ^= turned
    planes = [axes >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes), axis=0).T


def blocks(rows: DataFrame) -> DataFrame:
    """Scaled vectors in blocks along the curve: vec_ids, parts, and the box low and high.

    Equal vectors share a place on the curve; a hash of the id divides them, so
    that even a third of all rows can lie in one place.
    """
    figures = [f(F.col("parts")[i]) for f in (F.avg, F.stddev_pop) for i in range(DIMENSIONS)]
    mean, deviation = np.array([x or 0.0 for x in rows.select(figures).first()]).reshape(2, -1, 1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = matrix(batch.column("parts")).T - mean
                cells = (away >= 0) * 1 + (away >= -QUARTER * deviation) + (away >= QUARTER * deviation)
                keys = np.ascontiguousarray(curve_keys(cells, BITS))
                yield batch.append_column("place", pa.array([k.tobytes() for k in keys], pa.binary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("parts")).astype("<i4") if len(batch) else np.empty((0, DIMENSIONS), "<i4")
            for first in range(0, len(values), BLOCK * BLOCKS_AT_ONCE):
                some = [values[i:i + BLOCK] for i in range(first, min(len(values), first + BLOCK * BLOCKS_AT_ONCE), BLOCK)]
                ids = [batch.column("vec_id").slice(first + i * BLOCK, len(own)).to_pylist() for i, own in enumerate(some)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.list_(pa.int64())),
                     *(pa.array([f(own).tobytes() for own in some], pa.binary())
                       for f in (np.asarray, lambda own: own.min(axis=0), lambda own: own.max(axis=0)))],
                    names=["vec_ids", "parts", "low", "high"])

    keyed = rows.mapInArrow(placed, "vec_id long, parts array<int>, place binary")
    order = ["place", F.xxhash64("vec_id")]
    return (keyed.repartitionByRange(max(1, rows.rdd.getNumPartitions()), *order).sortWithinPartitions(*order)
            .mapInArrow(cut, "vec_ids array<long>, parts binary, low binary, high binary"))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns) may be nearest to a vector in each box (rows)."""
    low, high = low[:, None].astype(np.int64), high[:, None].astype(np.int64)
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    bound = (farthest ** 2).sum(axis=2).min(axis=1, keepdims=True)
    return (nearest ** 2).sum(axis=2) <= bound


def squared_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    kind = np.float64 if max(np.abs(values).max(), np.abs(centroids).max()) <= EXACT else np.int64
    values, centroids = values.astype(kind), centroids.astype(kind)
    own = np.einsum("ij,ij->i", values, values)[:, None] + np.einsum("ij,ij->i", centroids, centroids)
    return (own - 2 * (values @ centroids.T)).astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray
              ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroid and squared distance of each block."""
    for batch in batches:
        for first in range(0, len(batch), BLOCKS_AT_ONCE):
            some = batch.slice(first, BLOCKS_AT_ONCE)
            low, high = (np.frombuffer(b"".join(some.column(c).to_pylist()), "<i4").reshape(len(some), -1)
                         for c in ("low", "high"))
            for row, possible in enumerate(candidates(low, high, centroids)):
                values = np.frombuffer(some.column("parts")[row].as_buffer(), "<i4").reshape(-1, DIMENSIONS)
                numbers = np.flatnonzero(possible)  # ascending, so ties go to the smaller one
                away = squared_distances(values, centroids[numbers])
                best = away.argmin(axis=1)
                yield some.column("vec_ids")[row].values, values, numbers[best], away[np.arange(len(best)), best]


def _moved(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids replaced by the floor of their vectors' mean; those without vectors stay."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)  # the last column counts
        for _, values, cluster, _ in _assigned(batches, centroids):
            member = (cluster == np.arange(len(centroids))[:, None]).astype(np.float64)
            sums[:, :-1] += (member @ values).astype(np.int64)
            sums[:, -1] += member.sum(axis=1).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    totaled = zones.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
    sums.ravel()[[place for place, _ in totaled]] = [total for _, total in totaled]
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
            ) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``clusters`` centroids, and the final centroids.

    The DataFrame has vec_id, cluster and distance (squared, between the scaled
    vectors). Centroids start as the vectors whose sha256 of ``seed:vec_id`` is
    smallest and are moved ``rounds`` times. Of equally near centroids the one
    with the smaller number counts. With fewer vectors there are fewer centroids;
    a table without vectors that take part gives no rows. For these see ``scaled``.
    """
    rows = scaled(vectors)
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(start, "parts").limit(clusters).select("parts").collect()
    centroids = np.array([r.parts for r in first], np.int64).reshape(-1, DIMENSIONS)
    if not first:
        return rows.limit(0).selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    zones = stored(blocks(rows), "vector-blocks")
    for _ in range(rounds):
        centroids = _moved(zones, centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, away in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(away)],
                                             names=["vec_id", "cluster", "distance"])

    return zones.mapInArrow(nearest, "vec_id long, cluster int, distance long"), centroids


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of the embeddings table, with what the clusters amount to.

    Columns: vec_id, cluster, distance, cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid_sha256 (of the final
    centroid's components in decimal, joined by commas).
    """
    assigned, centroids = cluster(read_table(spark, tables_dir, "embeddings"))
    assigned = stored(assigned, "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    figures = [(number, own, total, hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
               for number, own in inertia.items()]
    per_cluster = spark.createDataFrame(
        figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
