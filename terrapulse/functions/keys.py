"""Surrogate keys derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL key part, so NULL and empty text hash differently.
NULL_MARKER = "_terrapulse_null_"


def surrogate_key(*cols: Column) -> Column:
    """MD5 of the key parts as text joined by '-'; depends only on the key."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
