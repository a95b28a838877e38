"""Near-duplicate documents by circulant MinHash and exact confirmation.

A document is the set of its five-word shingles. Ordinary MinHash needs one
permutation per signature value. Here a first permutation scatters the shingles
and a second one, shifted round by one place for each value, gives them all: the
values of a shingle lie next to each other in one table, so a signature is the
minimum over a few rows of it. Bands of the signature propose candidates, and
the full sets decide.

Documents with equal sets are one class from the start. In every bucket all
members are first compared with its smallest member only. Most buckets then form
a single component and are done; the others are compared member by member. So a large group of copies costs about one
comparison for each of them, and no pair of a common bucket goes unexamined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.buckets import between_chunks, deal, gather, roots, runs
from terrapulse.llm.common import documents, stored, text_slices
from terrapulse.operators.components import components

WORDS = 5
ROWS = 8  # signature values in a band
MISSED = 1 / 26_000  # share of the least similar pairs to be found that may have no band in common
PLACES_LOG2 = 20
PERCENT = 85  # of the union that two sets must share
TEXT_BYTES = 16_000_000
ROWS_AT_ONCE = 4096
COLUMNS = 4096  # shingles that are matched at once
MIXER, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit codes of a text's shingles.

    Capitals A-Z count as small. A text with fewer than five words is one
    shingle; a null text or one without words has none.
    """
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - WORDS + 1
    total = codes[:count].copy()
    for i in range(1, WORDS):
        total *= MIXER
        total ^= total >> np.uint64(29)
        total += codes[i:i + count]
    total *= SPREAD
    return np.unique(total ^ total >> np.uint64(32))


def band_count(percent: int) -> int:
    """Bands that pairs sharing ``percent`` of their union need: 32 for 85, 56 for 80."""
    return next(n for n in count(1) if (1 - (percent / 100) ** ROWS) ** n <= MISSED)


class Signatures:
    """Band keys of shingle sets."""

    def __init__(self, bands: int):
        table = np.random.default_rng(11).permutation(1 << PLACES_LOG2).astype(np.uint32)
        values = bands * ROWS
        # Row p holds the second permutation at p, p + 1, ..., going round at the end.
        self.shifted = sliding_window_view(np.concatenate([table, table[:values]]), values)
        self.factors = np.random.default_rng(12).integers(1, 1 << 63, (bands, ROWS)).astype(np.uint64) | np.uint64(1)

    def bands(self, codes: np.ndarray) -> np.ndarray:
        places = (codes * MIXER >> np.uint64(64 - PLACES_LOG2)).astype(np.int64)
        lowest = np.full(self.factors.size, np.iinfo(np.uint32).max, np.uint32)
        for first in range(0, len(places), ROWS_AT_ONCE):
            np.minimum(lowest, self.shifted[places[first:first + ROWS_AT_ONCE]].min(axis=0), out=lowest)
        keys = (lowest.reshape(-1, ROWS).astype(np.uint64) + np.uint64(1)) * self.factors
        keys = (keys ^ keys >> np.uint64(31)).sum(axis=1, dtype=np.uint64) * self.factors[:, 0]
        return keys.astype(np.int64)


def _signed(docs: DataFrame, bands: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest
        signatures = Signatures(bands)
        for batch in text_slices(batches, "text", TEXT_BYTES):
            sets = [shingles(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([signatures.bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingles(t.as_py()).tobytes() for t in batch.column("text")],
                                                  pa.binary())], names=["id", "codes"])

    return docs.mapInArrow(run, "id long, codes binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("codes_a"), batch.column("codes_b"), strict=True):
                left, right = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                shared = 0
                if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right)):
                    shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = pairs
    for end in ("a", "b"):
        own = sets.select(F.col("id").alias(f"id_{end}"), F.col("codes").alias(f"codes_{end}"))
        with_sets = with_sets.join(own, F.col(end) == F.col(f"id_{end}"))
    return with_sets.select("a", "b", "codes_a", "codes_b").mapInArrow(run, "a long, b long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    codes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, code, counts = np.unique(codes, return_inverse=True, return_counts=True)
    common = counts[code] > 1
    column, owner = (np.cumsum(counts > 1) - 1)[code[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        holds = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        holds[owner[part], column[part] - first] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def _links_in_buckets(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar members of each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches):
            ids, chunks, codes = table.column("id").to_numpy(), table.column("chunk").to_numpy(), table.column("codes")
            for start, end in zip(bounds, bounds[1:], strict=False):
                own = [np.frombuffer(c.as_buffer(), np.uint64) for c in codes.slice(start, end - start)]
                sizes, shared = np.array(list(map(len, own))), shared_counts(own)
                close = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
                left, right = np.nonzero(between_chunks(close, chunks[start:end]))
                at = np.unique(np.concatenate([left, right]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:end][roots(end - start, left, right)[at]]), pa.array(ids[start:end][at])],
                    names=["a", "b"])

    return gather(deal(entries).join(sets, "id")).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (smallest doc_id that links reach)
    and kept (whether it is that document). Texts that are null, empty or without
    words link with nothing, nor do rows without a doc_id. Rows that share a
    doc_id count as one document. An empty table gives no rows.
    """
    signed = stored(_signed(docs, band_count(percent)), "signatures")
    usable = signed.where("set_key is not null and doc_id is not null")
    classes = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")),
                     "set-classes")
    members = classes.select("id", F.explode("bands").alias("bucket"))
    first = members.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(first.select("bucket", "a"), "bucket"), "buckets")
    stars = shared.where("id <> a").select("a", F.col("id").alias("b")).distinct()
    # Only texts that share a bucket are turned into sets once more. Their number
    # grows with the documents, so they are never sent to every executor.
    needed = shared.select(F.col("id").alias("needed")).distinct().hint("merge")
    sets = stored(_sets(docs.select(F.col("doc_id").cast("long"), "text")
                        .join(needed, F.col("doc_id") == F.col("needed"), "left_semi")), "sets")
    links = stored(_confirmed(stars, sets, percent), "star-links")
    groups = components(links)
    placed = shared.join(groups.withColumnRenamed("id", "at"), F.col("id") == F.col("at"), "left").select(
        F.col("bucket").alias("key"), "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = _links_in_buckets(placed.join(split.select("key"), "key").select("id", "key"), sets, percent)
    copies = usable.join(classes.select("set_key", "id"), "set_key").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.union(rest).union(copies))
    return signed.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(documents(spark, tables_dir))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All columns of one document per group, the one with the smallest doc_id.

    Of rows that share this doc_id, one with the longest text stays, always the
    same one. Rows without a doc_id all stay.
    """
    def all_columns(rows: DataFrame) -> DataFrame:  # joins by name put doc_id first
        return rows.select(*[f"`{c}`" for c in docs.columns])

    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    kept = all_columns(docs.join(dropped, "doc_id", "left_anti"))
    repeated = stored(docs.where("doc_id is not null").select("doc_id").groupBy("doc_id").count()
                      .where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():  # the usual case, in which no text has to move
        return kept
    kept = stored(kept, "kept-rows")
    order = F.struct(F.length("row.text"), F.sha2(F.to_json("row"), 256))
    single = (kept.join(repeated, "doc_id", "left_semi").select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
              .groupBy("row.doc_id").agg(F.max_by("row", order).alias("row")).select("row.*"))
    return all_columns(kept.join(repeated, "doc_id", "left_anti")).union(single)
