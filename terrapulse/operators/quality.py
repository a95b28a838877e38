"""Declarative data-quality checks.

Each check is an aggregate over a produced table; a check passes when it
finds no offending rows. Not-null and accepted-value checks of one table are
evaluated in a single pass (one ``agg``) and unpivoted into rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot_counts(agg: DataFrame, table_name: str, labels: Sequence[tuple[str, str, str]]) -> DataFrame:
    """labels: (alias in agg, column_name, check) -> rows of the report shape."""
    entries = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check"),
                                 F.col(alias).cast("long").alias("failures"))
                        for alias, col, check in labels])
    return (agg.select(F.explode(entries).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.check",
                    "e.failures", (F.col("e.failures") == 0).alias("passed")))


def table_checks(df: DataFrame, table_name: str, not_null: Sequence[str] = (),
                 accepted: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Not-null and accepted-value failures of one table in one pass.

    NULLs never fail an accepted-value check; empty text and NaN are not NULL.
    """
    accepted = accepted or {}
    aggs, labels = [], []
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nn{i}"))
        labels.append((f"_nn{i}", c, "not_null"))
    for i, (c, values) in enumerate(accepted.items()):
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"_av{i}"))
        labels.append((f"_av{i}", c, "accepted_values"))
    return _unpivot_counts(df.agg(*aggs), table_name, labels)


def not_null_checks(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, failures, passed) per listed column."""
    return table_checks(df, table_name, not_null=columns).drop("check")


def accepted_value_checks(df: DataFrame, table_name: str,
                          accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    return table_checks(df, table_name, accepted=accepted).drop("check")


def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def unique_check(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One report row: the number of repeated values of a unique column."""
    dup = repeated_values(df, table_name, column)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("check"), "failures", (F.col("failures") == 0).alias("passed"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
