"""Exact arithmetic helpers.

Double sums depend on the order partitions are combined in, so measures are
cast to a wide decimal before aggregating and rounded with ``round`` (half away
from zero) before being returned as doubles. Results then do not depend on the
partition count or task scheduling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for ten fractional digits and sums up to 10^20.
EXACT = "decimal(30,10)"


def exact(c: Column) -> Column:
    """A double (or integer) as an exact decimal for aggregation; NULL beyond its range."""
    return c.try_cast(EXACT)


def rounded(c: Column, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(c, places).cast("double")


def _exact_or_double(total: Callable[[Column], Column], c: Column, places: int) -> Column:
    """The exact total; with values beyond the decimals, that of the doubles."""
    all_exact = F.count(exact(c)) == F.count(c)
    return F.when(all_exact, rounded(total(exact(c)), places)).otherwise(F.round(total(c), places))


def exact_sum(c: Column, places: int) -> Column:
    return _exact_or_double(F.sum, c, places)


def exact_avg(c: Column, places: int) -> Column:
    return _exact_or_double(F.avg, c, places)


def exact_max(c: Column, places: int) -> Column:
    return F.round(F.max(c), places)


def pct_change(current: Column, previous: Column, places: int = 1) -> Column:
    """round(100 * (current - previous) / previous) when previous > 0, else NULL."""
    # Decimal division would round first, so the rounding is one whole-number division.
    change, prev = exact(current) - exact(previous), exact(previous)
    steps = F.call_function("div", F.abs(change) * F.lit(2 * 100 * 10 ** places) + prev, prev * F.lit(2))
    return F.when(previous > 0, F.signum(change) * steps / F.lit(10.0 ** places))


def pct_share(part: Column, whole: Column, places: int = 1) -> Column:
    """round(100 * part / whole) of amounts that aren't negative; NULL when whole is 0."""
    steps = F.call_function("div", exact(part) * F.lit(2 * 100 * 10 ** places) + exact(whole), exact(whole) * F.lit(2))
    return F.when(whole > 0, steps / F.lit(10.0 ** places))


def pct_over(total: Column, threshold: Column, places: int = 1) -> Column:
    """round((total / threshold - 1) * 100); NULL for a zero threshold."""
    t = exact(threshold)
    return F.when(threshold != 0, rounded((exact(total) / t - F.lit(1)) * F.lit(100), places))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL for fewer than two pairs or a constant series."""
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when((F.count(x) >= 2) & (denom > 0), F.try_divide(F.covar_samp(x, y), denom))
