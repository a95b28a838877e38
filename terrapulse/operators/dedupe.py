"""First- and last-wins selection per key.

Implemented as an aggregation of ``min``/``max`` over a struct whose leading
fields are the ordering columns. Unlike ``row_number`` over a window, this
aggregates partially on the map side, so a key that holds a large share of
the rows (a hot pixel, a replayed delivery) is reduced before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_pick"


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], use_max: bool,
          keep: Column | None, columns: Sequence[str] | None) -> DataFrame:
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *payload]])
    if keep is not None:
        packed = F.when(keep, packed)
    agg = F.max(packed) if use_max else F.min(packed)
    picked = df.groupBy(*key).agg(agg.alias(_PICK))
    if keep is not None:
        picked = picked.where(F.col(_PICK).isNotNull())
    return picked.select(*key, *[F.col(f"{_PICK}.{c}").alias(c) for c in [*order, *payload]]) \
                 .select(*columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  keep: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple among rows where
    ``keep`` holds (all rows when it is None); keys with no such row vanish.

    Passing the row condition as ``keep`` instead of filtering first keeps the
    validation projection from being re-evaluated inside a pushed-down filter.
    The order must be unique within a key for the result to be deterministic.
    """
    return _pick(df, key, order, False, keep, columns)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                 keep: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple among rows where ``keep`` holds."""
    return _pick(df, key, order, True, keep, columns)
