"""Replaying ordered deliveries into a keyed table, as one plan.

Applying deliveries one at a time ("insert new keys, overwrite some columns of
existing keys, restamp a row only when its values change") is equivalent to a
window over each key's versions in delivery order: the first version inserts,
a version whose values differ from the previous one changes the row, and the
final row takes its replaced columns from the last version and its kept
columns from the first. Expressing the replay this way lets Spark run every
delivery at once, shuffling only on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def mark_changes(versions: DataFrame, key: Sequence[str], order: Sequence[str],
                 compared: Sequence[str]) -> DataFrame:
    """Add ``is_insert`` and ``is_change`` to each version of a key.

    ``is_insert``: the first version of the key. ``is_change``: a later version
    whose ``compared`` values differ (NULL counting as a value) from the
    previous version's.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    out = versions.withColumn("_n", F.row_number().over(w))
    same_as_prev = None
    for c in compared:
        cond = _same(F.col(c), F.lag(c).over(w))
        same_as_prev = cond if same_as_prev is None else same_as_prev & cond
    return (out.withColumn("is_insert", F.col("_n") == 1)
               .withColumn("is_change", (F.col("_n") > 1) & ~same_as_prev)
               .drop("_n"))


def _ordered(order: Sequence[str], payload: Sequence[str]) -> list[str]:
    return [*order, *[c for c in payload if c not in order]]


def replay(marked: DataFrame, key: Sequence[str], order: Sequence[str],
           replaced: Sequence[str], kept: Sequence[str], stamp: str) -> DataFrame:
    """Collapse marked versions into the final table.

    ``replaced`` columns come from the key's last version, ``kept`` columns
    from its first, and ``ingested_at`` is the ``stamp`` of the last version
    that inserted or changed the row.
    """
    last = F.max(F.struct(*[F.col(c) for c in _ordered(order, replaced)]))
    first = F.min(F.struct(*[F.col(c) for c in _ordered(order, kept)]))
    stamped = F.max(F.when(F.col("is_insert") | F.col("is_change"), F.col(stamp)))
    agg = marked.groupBy(*key).agg(last.alias("_last"), first.alias("_first"),
                                   stamped.alias("ingested_at"))
    return agg.select(*key,
                      *[F.col(f"_last.{c}").alias(c) for c in replaced],
                      *[F.col(f"_first.{c}").alias(c) for c in kept],
                      "ingested_at")


def collapse_groups(rows: DataFrame, key: Sequence[str], group: Sequence[str], row_order: str,
                    compared: Sequence[str], kept: Sequence[str]) -> DataFrame:
    """Reduce each (key, group) to its first and last row and an inner-change flag.

    A group (one delivery) may hold many rows of one key; replaying them one by
    one needs their order, but the replay only depends on the group's first
    values, last values and whether the values changed inside the group (two
    distinct values in a sequence imply a change between neighbours, so
    ``min != max`` of the compared struct detects it). All three are partial
    aggregates, so a key holding a large share of the rows is reduced map-side
    and the replay window sees one version per delivery.
    """
    vals = F.struct(*[F.col(c) for c in compared])
    first = F.min(F.struct(F.col(row_order).alias("_o"), *[F.col(c) for c in [*compared, *kept]]))
    last = F.max(F.struct(F.col(row_order).alias("_o"), *[F.col(c) for c in compared]))
    agg = rows.groupBy(*key, *group).agg(first.alias("_first_row"), last.alias("_last_row"),
                                         F.min(vals).alias("_lo"), F.max(vals).alias("_hi"))
    return agg.select(
        *key, *group,
        *[F.col(f"_first_row.{c}").alias(f"first_{c}") for c in compared],
        *[F.col(f"_first_row.{c}").alias(c) for c in kept],
        *[F.col(f"_last_row.{c}").alias(c) for c in compared],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed_inside"))


def mark_group_changes(groups: DataFrame, key: Sequence[str], order: Sequence[str],
                       compared: Sequence[str]) -> DataFrame:
    """``is_insert``/``is_change`` per collapsed group, in group order.

    A group changes the row when its first values differ from the previous
    group's last values or when its values changed inside it.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    out = groups.withColumn("_n", F.row_number().over(w))
    same = None
    for c in compared:
        cond = F.col(f"first_{c}").eqNullSafe(F.lag(c).over(w))
        same = cond if same is None else same & cond
    return (out.withColumn("is_insert", F.col("_n") == 1)
               .withColumn("is_change", (F.col("_n") > 1) & (~same | F.col("changed_inside")))
               .drop("_n"))


def change_counts(rows: DataFrame, key: Sequence[str], group: Sequence[str], row_order: str,
                  compared: Sequence[str], bucket_rows: int = 100_000) -> DataFrame:
    """Per (key, group): rows, whether the group inserted the key, and how many
    rows changed the compared values (NULL counting as a value).

    Rows are replayed in (group, row_order) order. A key's rows inside one
    group are split into buckets of consecutive ``row_order`` values, so no
    window holds more than ``bucket_rows`` rows however hot the key: changes
    inside a bucket come from a window over the bucket, changes at bucket and
    group boundaries from a window over the (few) bucket summaries of the key.
    """
    vals = F.struct(*[F.col(c) for c in compared])
    bucket = F.floor(F.col(row_order) / F.lit(bucket_rows)).cast("long").alias("_bucket")
    b = rows.select(*key, *group, F.col(row_order), bucket, vals.alias("_v"))
    inner_w = Window.partitionBy(*key, *group, "_bucket").orderBy(row_order)
    inner = b.withColumn("_inner_change",
                         F.lag("_v").over(inner_w).isNotNull()
                         & ~F.col("_v").eqNullSafe(F.lag("_v").over(inner_w)))
    summary = inner.groupBy(*key, *group, "_bucket").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_inner_change")).alias("_inner"),
        F.min(F.struct(F.col(row_order).alias("o"), F.col("_v").alias("v"))).alias("_first"),
        F.max(F.struct(F.col(row_order).alias("o"), F.col("_v").alias("v"))).alias("_last"))
    outer_w = Window.partitionBy(*key).orderBy(*group, "_bucket")
    prev_last = F.lag(F.col("_last.v")).over(outer_w)
    first_in_key = F.row_number().over(outer_w) == 1
    marked = summary.select(
        *key, *group, "_rows", "_inner",
        first_in_key.cast("int").alias("_insert"),
        (~first_in_key & ~F.col("_first.v").eqNullSafe(prev_last)).cast("int").alias("_edge"))
    return marked.groupBy(*key, *group).agg(
        F.sum("_rows").alias("rows"),
        F.max("_insert").alias("inserted"),
        (F.sum("_inner") + F.sum("_edge")).alias("changed"))
