"""Helpers shared by the operators: table access, stored steps, ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.session import work_root
from terrapulse.sources.landed import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared working folder and read it back.

    Later steps then depend on the files alone: an executor lost afterwards
    costs no recomputation, and readers prune the columns they do not need.
    """
    path = f"{work_root(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def binary_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Rows of a binary column cut from one flat array; ``ends`` counts values."""
    offsets = np.concatenate([[0], ends]).astype("<i8") * values.itemsize
    flat = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(ends),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(flat)]).cast(pa.binary())


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, one row at least.

    Keeps a task's memory bounded when a batch holds many very long texts.
    """
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        block = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(block)], strict=True):
            yield batch.slice(start, end - start)
