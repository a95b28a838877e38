"""Comparing all members of hash buckets, however large a bucket is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1_000  # members of a bucket that are compared at once
PLACE = ("key", "low", "high")


def deal(entries: DataFrame) -> DataFrame:
    """Cut buckets into chunks and pair these: columns id, chunk and PLACE.

    ``entries`` has id and key. Rows with the same PLACE are to be compared: one
    chunk with itself, or two chunks with each other. Buckets with one member
    are left out.
    """
    sizes = entries.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / CHUNK).alias("chunks"))
    return (entries.join(sizes, "key").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("id", "chunk", "key", F.least("chunk", "other").alias("low"),
                    F.greatest("chunk", "other").alias("high")))


def gather(dealt: DataFrame) -> DataFrame:
    """Bring rows with the same PLACE together, sorted by id."""
    return dealt.repartition(*PLACE).sortWithinPartitions(*PLACE, "id")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole buckets from gathered rows, with the bounds of each bucket."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        places = np.column_stack([rest.column(c).to_numpy() for c in PLACE])
        bounds = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]).any(axis=1)])) if len(rest) else [0]
        if bounds[-1]:  # the last bucket may go on in the next batch
            yield rest.slice(0, bounds[-1]), bounds
            rest = rest.slice(bounds[-1])
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def between_chunks(close: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Where two chunks meet, only pairs between them count; each pair once."""
    close = np.triu(close, 1)
    return close & (chunk[:, None] != chunk) if (chunk != chunk[0]).any() else close


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index that each index reaches by the pairs."""
    root = np.arange(size)
    while True:
        low, new = np.minimum(root[left], root[right]), root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
