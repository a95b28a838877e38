"""Reading vector columns: which rows take part, and blocks of them as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of rows whose vector can be compared, one per vec_id.

    Left out are null vec_ids and vectors that are null, empty, zero or hold a
    null or non-finite component. Of rows that share a vec_id the smallest vector
    counts.
    """
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & (F.size(parts) > 0) & finite & F.exists(parts, lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def common_length(vectors: DataFrame) -> int | None:
    """The length that most vectors have, the smaller one of a tie; None without vectors."""
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    return most and most.length


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)
