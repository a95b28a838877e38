"""Incremental staging: only rows whose staged form changed are staged anew.

Time stamps cannot tell which rows changed: a value may be corrected under the stamp
it had, and a delivery may come late. So the staged form of each raw row is compared
with what is staged, by a hash of all its columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def incremental_stage(raw: DataFrame, staged: DataFrame | None,
                      stage: Callable[[DataFrame], DataFrame], id_col: str,
                      raw_id: Callable[[], Column], keep_only_raw_keys: bool = False) -> DataFrame:
    """New staged table from the previous one and the raw table.

    ``raw_id`` builds the staged id from raw columns. A row that ``stage`` no longer
    lets through (a price corrected to NULL) leaves staging. ``keep_only_raw_keys``
    also drops staged ids whose raw key disappeared (fallback rows replaced by real
    ones).
    """
    fresh = stage(raw)
    if staged is None:
        return fresh
    values = F.xxhash64(*fresh.columns)

    def same_as(other: DataFrame) -> tuple[DataFrame, Column]:
        return (other.select(F.col(id_col).alias("_id"), values.alias("_values")),
                (F.col(id_col) == F.col("_id")) & (values == F.col("_values")))

    changed = fresh.join(*same_as(staged), "left_anti")
    kept = staged.join(*same_as(fresh), "left_semi")
    if not keep_only_raw_keys:
        kept = kept.unionByName(staged.join(raw.select(raw_id().alias(id_col)), id_col, "left_anti"))
    return kept.unionByName(changed)
