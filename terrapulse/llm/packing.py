"""Packing token sequences into fixed-size training sequences.

Only the number of pieces of each length matters for the packing, and lengths
are at most the capacity. So the plan is made on that small histogram, whatever
the number of documents, and then dealt out to the pieces by arithmetic.

The plan works by exact complements. Taking lengths from the longest down, it
looks for one, two or three other available lengths whose sum is exactly the
gap that is left, and uses up such a combination as often as the counts allow.
Pieces without an exact partner go by best fit into the fullest sequence that
has room.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.llm.common import binary_rows, documents, stored, text_slices
from terrapulse.llm.tokens import TextEncoder, kept_encoder, tokenizer_file

CAPACITY = 2048
TEXT_BYTES = 8_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


def _pair(left: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths with this sum, the most often available pair."""
    low = np.arange(1, total // 2 + 1)
    if not len(low):
        return None
    times = np.minimum(left[low], left[total - low])
    if total % 2 == 0:
        times[-1] = left[total // 2] // 2
    best = int(times.argmax())
    return (int(low[best]), total - int(low[best])) if times[best] else None


def _complement(left: np.ndarray, pair_sums: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill the gap exactly."""
    if left[gap]:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    thirds = np.flatnonzero(left[:gap])
    for third in thirds[pair_sums[gap - thirds]][::-1].tolist():
        left[third] -= 1
        pair = _pair(left, gap - third)
        left[third] += 1
        if pair:
            return (third, *pair)
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each.

    ``counts[n]`` is the number of pieces of length ``n``, for 0 to ``capacity``.
    """
    left, patterns = counts.astype(np.int64).copy(), []
    left[0] = 0

    def sums_of_pairs() -> np.ndarray:
        present = np.fft.rfft((left > 0).astype(float), 2 * len(left))
        return np.fft.irfft(present * present, 2 * len(left))[:len(left)] > 0.5

    pair_sums = sums_of_pairs()
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = _complement(left, pair_sums, capacity - longest) if longest < capacity else ()
            left[longest] += 1
            if rest is None:
                break
            pattern = (longest, *rest)
            need = Counter(pattern)
            times = min(int(left[n]) // k for n, k in need.items())
            for n, k in need.items():
                left[n] -= k * times
            if not all(left[n] for n in need):
                pair_sums = sums_of_pairs()
            patterns.append((pattern, times))
    return patterns + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the open sequence with the least room that suffices."""
    opened: list[tuple[int, tuple[int, ...], int]] = []  # room, pattern, times; by room
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect_left(opened, (length,))
            if at == len(opened):
                each = min(capacity // length, count)
                times = count // each
                insort(opened, (capacity - each * length, (length,) * each, times))
                count -= each * times
                continue
            room, pattern, times = opened.pop(at)
            used = min(times, count)
            if used < times:
                insort(opened, (room, pattern, times - used))
            insort(opened, (room - length, (*pattern, length), used))
            count -= used
    return [(pattern, times) for _, pattern, times in opened]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: length, first rank, end rank, sequence, offset.

    The piece with rank r among those of its length, first <= r < end, belongs
    into sequence number ``sequence + r - first``, at ``offset``.
    """
    rows, ranks, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], ranks[length] + times, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, end token included.

    Only documents above the capacity are cut: into full pieces, but for the
    first, which takes the remainder. ``part`` and ``nth`` number the pieces of
    each length within the task that made them. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encoder = kept_encoder(TextEncoder, shared.value)
        for batch in text_slices(batches, "text", TEXT_BYTES):
            at = 0
            for flat, ends in encoder.slices(batch.column("text"), end_id):
                sizes = np.diff(ends, prepend=0)
                each = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), each)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
                # The end of a piece, counted from the end of its document.
                stop = sizes[row] - (each[row] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                start[piece > 0] = (stop - capacity)[piece > 0]
                length, nth = stop - start, np.empty(len(row), np.int64)
                for i, n in enumerate(length.tolist()):
                    nth[i] = seen[n]
                    seen[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at + row)), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(length),
                     binary_rows(flat.astype("<u4"), np.cumsum(length)),
                     pa.array(np.full(len(row), part), pa.int32()), pa.array(nth)],
                    names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])
                at += len(ends)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer: bytes, end_id: int = 0, capacity: int = CAPACITY,
         with_ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences as possible.

    Returns a row per piece: doc_id, piece, start, length, ids (little-endian
    unsigned 32-bit), ids_crc32, sequence_id and offset, its place there. Without
    ids, these need not move to where pieces meet their places. Every document
    yields at least its end token. Repeated rows are packed as often as they
    occur. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces")
    by_task = pieces.groupBy("part", "length").count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in by_task.groupBy("length").agg(F.sum("count")).collect():  # capacity rows at most
        counts[length] = count
    plan = docs.sparkSession.createDataFrame(
        places(plan_sequences(counts, capacity)),
        "place_length long, first long, end long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    carried = (["ids"] if with_ids else []) + ["ids_crc32"]
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "piece", "start", "length", "part", "nth", *carried)
    ranked = pieces.join(earlier, ["part", "length"]).withColumn("rank", F.col("base") + F.col("nth"))
    # The plan's size depends on the capacity alone, not on the documents.
    return ranked.join(F.broadcast(plan), (F.col("length") == F.col("place_length"))
                       & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))).select(
        "doc_id", "piece", "start", "length", *carried,
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_tokens(docs: DataFrame, tokenizer_name: str = "byte_bpe_50k.json", end_id: int = 0) -> DataFrame:
    """The packing of documents with the token ids of each piece."""
    return pack(docs, tokenizer_file(tokenizer_name), end_id)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_name: str = "byte_bpe_50k.json",
                   end_id: int = 0) -> DataFrame:
    """Pack the whole documents table; one row per piece, with a crc32 in place of its ids."""
    return pack(documents(spark, tables_dir), tokenizer_file(tokenizer_name), end_id, with_ids=False)
