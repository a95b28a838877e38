"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned at random (sign flips and fast Hadamard transforms), and its
hash is the axis it lies closest to. Two hashes make a bucket key; every vector
also enters the buckets got by taking the second closest axis for one of them.
Vectors that share a bucket are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.buckets import between_chunks, deal, gather, roots, runs
from terrapulse.llm.common import stored
from terrapulse.llm.vectors import common_length, matrix, usable
from terrapulse.operators.components import components
from terrapulse.sources.landed import read_table

TABLES = 8  # at a cosine of 0.9 a pair shares no bucket in 1 of 2,000 cases
PROBES = 3  # keys of a vector per table
COSINE = 0.9


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Hadamard transform of every row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(-1, width)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """PROBES keys for each of TABLES tables, one row per vector."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    random, keys = np.random.default_rng(3), []
    for table in range(TABLES):
        closest = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            closest.append(axes * 2 + (np.take_along_axis(turned, axes, 1) > 0))
        (a, a2), (b, b2) = closest[0].T, closest[1].T
        keys += [(table * 2 * width + x) * 2 * width + y for x, y in ((a, b), (a2, b), (a, b2))]
    return np.column_stack(keys)


def linked_pairs(vectors: np.ndarray, keys: np.ndarray, chunk: np.ndarray, own_key: int,
                 cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of similar vectors in one bucket, rows sorted by id.

    A pair that meets in several buckets counts in the first of them.
    """
    left, right = np.nonzero(between_chunks(vectors @ vectors.T >= cosine, chunk))
    kept = np.empty(len(left), bool)
    for at in range(0, len(left), 100_000):
        a = keys[left[at:at + 100_000]].reshape(-1, TABLES, PROBES, 1)
        b = keys[right[at:at + 100_000]].reshape(-1, TABLES, 1, PROBES)
        same = (a == b).reshape(len(a), -1)
        first = same.argmax(axis=1) // PROBES
        kept[at:at + 100_000] = a.reshape(len(a), -1)[np.arange(len(a)), first] == own_key
    return left[kept], right[kept]


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors with at least this cosine and group them by their links.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id that links reach) and kept (whether it is that vector).
    Vectors that ``usable`` leaves out, or of another length than most, link with
    nothing. An empty table gives no rows.

    Equal vectors are compared once. Larger buckets are cut into chunks that are
    compared two by two in tasks of their own. Of the pairs found, only counts
    and the links of a spanning forest leave a task.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values stay finite
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(list(unit)), pa.array(list(bucket_keys(unit)))],
                names=["id", "size", "unit", "keys"])

    rows = stored(usable(vectors), "vectors")
    rows = rows.where(F.size("embedding") == F.lit(common_length(rows)))
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("size"))
    reps = stored(classes.select("id", "size", "embedding").mapInArrow(
        hashed, "id long, size long, unit array<double>, keys array<long>"), "hashed-vectors")

    entries = reps.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    dealt = gather(deal(entries).join(reps, "id"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches):
            found = links_in(table, bounds)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 names=["a", "b", "links"])

    def links_in(table: pa.Table, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, sizes, chunks, own = (table.column(c).to_numpy() for c in ("id", "size", "chunk", "key"))
        units, keys = matrix(table.column("unit")), matrix(table.column("keys"))
        found = []
        for start, end in zip(bounds, bounds[1:], strict=False):
            part = slice(start, end)
            left, right = linked_pairs(units[part], keys[part], chunks[part], own[start], cosine)
            if len(left):
                links = np.bincount(left, sizes[part][right], end - start) + np.bincount(right, sizes[part][left], end - start)
                at = np.flatnonzero(links)
                found.append((ids[part][at], ids[part][roots(end - start, left, right)[at]], links[at].astype(np.int64)))
        return found

    found = stored(dealt.select("id", "size", "unit", "keys", "key", "chunk", "low", "high")
                   .mapInArrow(compared, "a long, b long, links long"), "vector-links")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = components(found)
    by_class = reps.select("id", "size").join(links, F.col("id") == F.col("a"), "left").join(
        groups.withColumnRenamed("id", "at"), F.col("id") == F.col("at"), "left").select(
        "id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    members = rows.join(classes.select("embedding", "id"), "embedding").select("vec_id", "id").join(by_class, "id")
    return vectors.select(F.col("vec_id").cast("long").alias("own")).join(
        members, F.col("own") == F.col("vec_id"), "left").select(
        F.col("own").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "own").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("own"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
