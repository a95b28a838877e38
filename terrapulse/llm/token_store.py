"""Token files with random access: directly addressable codes.

A token id is split into bytes, lowest first. The first level holds one byte
for every id and a bit telling whether the id goes on; the next level holds the
second bytes of only those ids that go on, and so forth. A rank directory gives
the number of set bits before every 512th position, so the place of an id on
the next level, and with it any single token, is found without decoding others.

A token file is a Parquet table. Each row is a shard: consecutive documents in
ascending id order, and one binary value with the codes of all their tokens.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.llm.common import binary_rows, documents, text_slices
from terrapulse.llm.tokens import TextEncoder, kept_encoder, tokenizer_file
from terrapulse.session import work_root

STRIDE = 512  # positions between two entries of a rank directory
SHARD_TOKENS = 1_000_000
READ_TOKENS = 1_000_000
TEXT_BYTES = 8_000_000
SHARD_SCHEMA = "part int, shard int, doc_ids array<long>, ends array<long>, codes binary"


def encode_codes(ids: np.ndarray) -> bytes:
    """Codes of non-negative ids below 2**32.

    Layout, little-endian: number of levels (uint32); then per level its number
    of codes (uint64), the code bytes, the continuation bits (first position in
    the lowest bit) and the rank directory (uint64 for every 512 positions).
    """
    rest, levels = np.asarray(ids, np.uint32), []
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(more)[STRIDE - 1::STRIDE]]).astype("<u8")
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes()
                      + bits.tobytes() + before.tobytes())
        rest = rest[more] >> 8
    return struct.pack("<I", len(levels)) + b"".join(levels)


class Codes:
    """Reads codes: ``len``, any single id by position, or all ids."""

    def __init__(self, data: bytes):
        self.levels = []
        at = 4
        for _ in range(struct.unpack_from("<I", data)[0]):
            size = struct.unpack_from("<Q", data, at)[0]
            codes = np.frombuffer(data, np.uint8, size, at + 8)
            bits = np.frombuffer(data, np.uint8, -(-size // 8), at + 8 + size)
            at += 8 + size + len(bits)
            before = np.frombuffer(data, "<u8", size // STRIDE + 1, at)
            at += before.nbytes
            self.levels.append((codes, bits, before))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = 0
        for level, (codes, bits, before) in enumerate(self.levels):
            value |= int(codes[position]) << 8 * level
            byte, bit = divmod(position, 8)
            if not bits[byte] >> bit & 1:
                break
            first = position // STRIDE * STRIDE // 8
            ahead = int(bits[byte]) & (1 << bit) - 1
            position = (int(before[position // STRIDE])
                        + int(np.bitwise_count(bits[first:byte]).sum()) + ahead.bit_count())
        return value

    def decode(self) -> np.ndarray:
        above = np.empty(0, np.uint32)
        for codes, bits, _ in reversed(self.levels):
            ids = codes.astype(np.uint32)
            more = np.unpackbits(bits, count=len(codes), bitorder="little").view(bool)
            ids[more] |= above << 8
            above = ids
        return above


def write_token_file(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode ``text`` of every document, append ``end_id``, write a token file.

    Documents are laid out in ascending ``doc_id`` order (null first; rows that
    share an id, by text). A null text counts as empty. Other columns are
    ignored. The texts, not the longer ids, are what is shuffled into order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, shard = TaskContext.get().partitionId(), 0
        encoder = kept_encoder(TextEncoder, shared.value)
        doc_ids, pieces, sizes = [], [], []

        def finished() -> pa.RecordBatch:
            codes = encode_codes(np.concatenate([*pieces, np.empty(0, np.uint32)]))
            ends = np.cumsum(np.concatenate(sizes))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
                 pa.array([np.concatenate(doc_ids).tolist()], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([codes], pa.binary())],
                names=["part", "shard", "doc_ids", "ends", "codes"])

        for batch in text_slices(batches, "text", TEXT_BYTES):
            ids, at = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(object), 0
            ids[batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)] = None
            for flat, ends in encoder.slices(batch.column("text"), end_id):
                doc_ids.append(ids[at:at + len(ends)])
                pieces.append(flat)
                sizes.append(np.diff(ends, prepend=0))
                at += len(ends)
                if sum(map(len, pieces)) >= SHARD_TOKENS:
                    yield finished()
                    shard += 1
                    doc_ids, pieces, sizes = [], [], []
        if doc_ids:
            yield finished()

    # As many parts as the input is read in: a word is encoded once in each part,
    # so fewer and larger parts take less work.
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    (rows.repartitionByRange(max(1, rows.rdd.getNumPartitions()), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start, n_tokens, ids.

    ``start`` counts the tokens of all documents before it in the whole file;
    ``ids`` holds its own as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", F.element_at("ends", -1).alias("size"))
    # Running totals go over one row per written part, then inside each part.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("part_size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("base"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select(
        "part", "shard", (F.col("base") + F.coalesce(F.sum("size").over(before), F.lit(0))).alias("base"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, shard, doc_ids, ends, codes = (column[row] for column in batch.columns)
                ids = Codes(codes.as_py()).decode().astype("<u4")
                ends, first = ends.values.to_numpy(), 0
                while first < len(ends):
                    start = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, start + READ_TOKENS)))
                    own = ends[first:last] - start
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.as_py()] * len(own), pa.int32()),
                         pa.array([shard.as_py()] * len(own), pa.int32()),
                         doc_ids.values.slice(first, len(own)),
                         pa.array(start + np.concatenate([[0], own[:-1]]), pa.int64()),
                         pa.array(np.diff(own, prepend=0), pa.int64()),
                         binary_rows(ids[start:start + own[-1]], own)],
                        names=["part", "shard", "doc_id", "at", "n_tokens", "ids"])
                    first = last

    return (shards.mapInArrow(unpacked, "part int, shard int, doc_id long, at long, n_tokens long, ids binary")
            .withColumn("ids_crc32", F.crc32("ids"))
            .join(starts, ["part", "shard"])
            .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids", "ids_crc32"))


def token_file_digest(spark: SparkSession, tables_dir: str, tokenizer_name: str = "word_bpe_49k.json",
                      end_id: int = 2) -> DataFrame:
    """Write all documents to a token file and report, from that file, where each lies.

    Columns: doc_id, start, n_tokens, ids_crc32 (crc32 of the ids as unsigned
    32-bit little-endian integers). Empty tables give no rows.
    """
    path = f"{work_root(spark, 'token-file')}/tokens"
    write_token_file(documents(spark, tables_dir), path, tokenizer_file(tokenizer_name), end_id)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
