"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (station catalogs, parameter lists) stay far below this.
MAX_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def small_side(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side proven to hold at most ``limit`` rows.

    A larger side is returned unhinted, and the planner falls back to a
    shuffled join (adaptive execution may still broadcast it at run time if
    its measured size is under the broadcast threshold).
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df
