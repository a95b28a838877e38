"""Period series operators: previous row, change, running total, rank, latest.

The series are already-aggregated marts (one row per period and series), so
window partitions hold one series each: weeks, months or years, never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.functions.numeric import pct_change


def _window(partition: Sequence[str], order: str) -> Window:
    w = Window.orderBy(order)
    return Window.partitionBy(*partition).orderBy(order) if partition else w


def with_previous(df: DataFrame, partition: Sequence[str], order: str, value: str,
                  prev_name: str, change_name: str | None = None, places: int = 1) -> DataFrame:
    """Add the previous row's value and, optionally, the percent change.

    "Previous" is the previous row of the series, so gaps are skipped.
    """
    w = _window(partition, order)
    out = df.withColumn(prev_name, F.lag(value).over(w))
    if change_name:
        out = out.withColumn(change_name, pct_change(F.col(value), F.col(prev_name), places))
    return out


def with_running_total(df: DataFrame, partition: Sequence[str], order: str, value: str,
                       name: str, places: int = 2) -> DataFrame:
    w = _window(partition, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.round(F.sum(F.col(value).cast("decimal(30,10)")).over(w), places)
                         .cast("double"))


def with_rank_desc(df: DataFrame, partition: Sequence[str], value: str, name: str) -> DataFrame:
    """Rank by value, largest first; ties share a rank and leave a gap."""
    w = Window.partitionBy(*partition).orderBy(F.desc(value))
    return df.withColumn(name, F.rank().over(w).cast("int"))


def latest_per_series(df: DataFrame, series: Sequence[str], period: str,
                      columns: Sequence[str]) -> DataFrame:
    """One row per series: the named columns of the row with the greatest period.

    A partial aggregate, so it scales to any number of series.
    """
    packed = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(period))
    return (df.groupBy(*series).agg(packed.alias("_latest"))
              .select(*series, *[F.col(f"_latest.{c}").alias(c) for c in columns]))
