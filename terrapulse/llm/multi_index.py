"""Nearest vectors by inner product: multi-index hashing with float reranking.

Vectors become binary codes by learned rotations. A code is cut into parts, and
each part has an index of its own. If two codes differ in at most r bits, then
in one of m parts they differ in at most r / m bits, so looking up all near
values of every part finds every code within r. Those vectors are then ranked by
their inner product.

How far to look is decided for each query: the k-th best vector found so far
gives an angle, the angle gives the spread of code distances at which vectors
at least as good lie, and the radius covers that spread.
"""

from __future__ import annotations

from math import acos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.llm.common import stored
from terrapulse.llm.vectors import common_length, matrix, usable
from terrapulse.sources.landed import read_table

BITS, PARTS = 128, 8
SAMPLE = 10_000  # most vectors that the rotations are learned from
ROUNDS = 15
SPREAD = 2.0  # standard deviations of the code distance that the radius covers
FIRST_RADIUS = 6 * PARTS - 1  # where unrelated codes begin to be found
BLOCK, QUERY_BLOCK = 25_000, 5_000  # vectors and queries that one task compares


def learn_rotations(sample: np.ndarray) -> np.ndarray:
    """Columns whose signs are the bits of a code.

    Each rotation is fitted in turns: bits for the rotation, then the rotation
    that brings the sample closest to its bits.
    """
    random, width, found = np.random.default_rng(5), sample.shape[1], []
    while sum(map(len, found)) < BITS:
        turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        found.append(turn.T)
    return np.concatenate(found)[:BITS].T


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that gives all vectors the same length.

    Order by angle to a query is then order by inner product with it.
    """
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def code(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of PARTS unsigned 16-bit values."""
    return np.packbits(vectors @ rotations > 0, axis=1).view(np.uint16)


class PartIndexes:
    """One index per code part: its distinct values and which of them each row has."""

    def __init__(self, codes: np.ndarray):
        self.words = codes.view(np.uint64)
        self.parts = [np.unique(part, return_inverse=True) for part in codes.T]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from the query's in at most ``radius`` bits."""
        found = np.zeros(len(self.words), bool)
        for (values, places), own in zip(self.parts, query, strict=True):
            near = np.bitwise_count(values ^ own) <= radius // PARTS
            found |= near[places]
        rows = np.flatnonzero(found)
        differing = np.bitwise_count(self.words[rows] ^ query.view(np.uint64))
        return rows[sum(differing.T) <= radius]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 rotations: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of a block's vectors for every query: query ids, vector ids, scores."""
    index = PartIndexes(code(lifted(vectors, longest), rotations))
    codes = code(np.column_stack([queries, np.zeros(len(queries))]), rotations)
    found = []
    for query_id, query, own in zip(query_ids, queries, codes, strict=True):
        others = len(ids) - int((ids == query_id).sum())
        radius = FIRST_RADIUS
        rows = index.within(own, radius)
        while len(rows) < min(k + 1, len(ids)) and radius < BITS:
            radius += PARTS
            rows = index.within(own, radius)
        scores = vectors[rows] @ query
        if others > k:
            worst = np.partition(scores, -k - 1)[-k - 1]  # one more, as the query may be among them
            share = acos(np.clip(worst / (np.linalg.norm(query) * longest), -1, 1)) / pi
            needed = int(BITS * share + SPREAD * sqrt(BITS * share * (1 - share))) + 1
            if needed > radius:
                rows = index.within(own, min(needed, BITS))
                scores = vectors[rows] @ query
        other = ids[rows] != query_id
        rows, scores = rows[other], scores[other]
        best = np.lexsort([ids[rows], -scores])[:k]
        found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for every query.

    Both tables have vec_id and embedding. Vectors of another length than most of
    ``vectors`` take no part, nor do the rows that ``usable`` leaves out. A query's
    own vec_id is no candidate.
    Returns query_id, rank (from 1), vec_id and score; equal scores rank by
    vec_id. With fewer than k candidates all are returned, and without any the
    query has no rows.
    """
    base = stored(usable(vectors), "vectors")
    of_length = F.size("embedding") == F.lit(common_length(base))
    base, asked = base.where(of_length), usable(queries).where(of_length)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = base.agg(F.count("*"), F.max(length)).first()
    result = "query_id long, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], result).selectExpr(
            "query_id", "1 as rank", "vec_id", "score")
    sample = base.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    rotations = learn_rotations(lifted(matrix(sample.column("embedding")), longest))
    blocks, query_blocks = -(-count // BLOCK), -(-asked.count() // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Rows in blocks by a hash of their id, once for each block of the other table."""
        return rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(left) and len(right):
            parts = search_block(left.column("vec_id").to_numpy(), matrix(left.column("embedding")),
                                 right.column("vec_id").to_numpy(), matrix(right.column("embedding")),
                                 rotations, longest, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))

    found = (dealt(base, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
             .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block"))
             .applyInArrow(search, result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """Nearest vectors of all embeddings whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
