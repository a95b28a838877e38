"""Catching up weekly runs: only new deliveries are read, only changed periods rewritten.

A weekly run takes place every Monday at 09:00 UTC and takes the deliveries that
landed since the one before. ``catch_up`` does the work of all runs that are due at
once, be it one or the whole history: the tables end as if the runs had followed
each other, and the report still tells what each of them changed.

Raw and staged tables are partitioned by period (month, or year for clearing). Marts
are built from small roll-ups, of which only the rows of changed periods are computed
anew. The time up to which deliveries were taken is noted last, so a run that failed
is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions import month_start, week_start
from terrapulse.operators.history import mark_changes
from terrapulse.plans import clearing, fires, loads, params, prices, weather
from terrapulse.session import work_root
from terrapulse.sources import landed
from terrapulse.sources.warehouse import Warehouse, materialize

WEEK = timedelta(days=7) // timedelta(microseconds=1)
FIRST_RUN = (datetime(1970, 1, 5, 9) - datetime(1970, 1, 1)) // timedelta(microseconds=1)
TAKEN = "log/taken_until"
RAW_CLEARING = "raw/clearing_by_year"
RAW_PRICES = "raw/prices_by_month"


def run_time(landed_at: Column) -> Column:
    """Monday 09:00 UTC of the run that takes a delivery, the first at or after its landing."""
    weeks = F.ceil((F.unix_micros(landed_at) - FIRST_RUN) / WEEK)
    return F.timestamp_micros(F.lit(FIRST_RUN) + weeks * WEEK)


def _year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def _periods(changes: DataFrame) -> list[date]:
    return [r[0] for r in changes.select("period").distinct().collect()]


def _count(changes: DataFrame, source: str) -> DataFrame:
    """Report rows from one row per changed key: run_at, period and is_insert."""
    return changes.groupBy("run_at", F.lit(source).alias("source"), "period").agg(
        F.count_if("is_insert").alias("added"), F.count_if(~F.col("is_insert")).alias("changed"))


def _landed_between(rows: DataFrame, column: str, since: int, until: int) -> DataFrame:
    """Rows stamped after ``since``, to ``until``; statistics let the scan skip older files."""
    return rows.where((F.col(column) > F.timestamp_micros(F.lit(since))) & (F.col(column) <= F.timestamp_micros(F.lit(until))))


def _appended(raw: DataFrame, window: tuple[int, int], day: str) -> DataFrame:
    return _landed_between(raw, "ingested_at", *window).select(run_time(F.col("ingested_at")).alias("run_at"), month_start(F.col(day)).alias("period"),
                      F.lit(True).alias("is_insert"), F.col(day).alias("day"))


def _changes_by_run(versions: DataFrame, stored: DataFrame | None, key: tuple[str, ...], order: tuple[str, ...],
                    values: tuple[str, ...], period: Column) -> DataFrame:
    """Keys that are new after a run, or whose values differ from those before it."""
    state = F.max(F.struct(*order, *values)).alias("last")
    after = versions.groupBy(*key, run_time(F.col("landed_at")).alias("run_at")).agg(state).select(
        *key, "run_at", *[F.col(f"last.{v}").alias(v) for v in values])
    if stored is not None:  # comes ahead of every run
        after = after.unionByName(stored.select(*key, F.lit(None).cast("timestamp").alias("run_at"), *values))
    marked = mark_changes(after, key, ("run_at",), values)
    return marked.where("run_at is not null and (is_insert or is_change)").select(
        "run_at", period.alias("period"), "is_insert")


def _refresh_rollup(wh: Warehouse, name: str, fresh: DataFrame, period: str, periods: list[date | int]) -> DataFrame:
    """Replace the roll-up rows of changed periods; the table has a few rows for each period."""
    old = wh.latest(name)
    return wh.publish(name, fresh if old is None else fresh.unionByName(old.where(~F.col(period).isin(periods))))


def _take_fires(wh: Warehouse, lines: DataFrame, window: tuple[int, int]) -> DataFrame:
    loads.load_fire_batch(wh, lines)
    new = _appended(wh.read(loads.RAW_FIRES), window, "acq_date")
    months, weeks = _periods(new), [r[0] for r in new.select(week_start(F.col("day"))).distinct().collect()]
    if months:
        raw = wh.read(loads.RAW_FIRES).where(F.col("acq_month").isin(months))
        staged = fires.stage(raw).withColumn("month", month_start(F.col("acquired_date")))
        wh.replace_partitions("stage/fires_by_month", staged, "month")
        # A week may begin in one month and end in the next.
        ends = {day.replace(day=1) for week in weeks for day in (week, week + timedelta(days=6))}
        whole = wh.read("stage/fires_by_month").where(F.col("month").isin(list(ends)) & week_start(F.col("acquired_date")).isin(weeks))
        weekly = _refresh_rollup(wh, "rollup/fires_weekly", fires.weekly_counts(whole), "week_start", weeks)
        wh.publish("mart/fires_weekly", fires.with_week_change(weekly))
    return _count(new, "fires")


def _take_readings(wh: Warehouse, rows: DataFrame, stations: DataFrame, window: tuple[int, int]) -> DataFrame:
    loads.load_weather_batch(wh, rows, stations)
    new = _appended(wh.read(loads.RAW_OBSERVATIONS), window, "measure_date")
    months = _periods(new)
    if months:
        raw = wh.read(loads.RAW_OBSERVATIONS).where(F.col("measure_month").isin(months))
        wh.replace_partitions("stage/observations_by_month",
                              weather.stage(raw).withColumn("month", month_start(F.col("measure_date"))), "month")
        staged = wh.read("stage/observations_by_month").where(F.col("month").isin(months))
        _refresh_rollup(wh, "mart/climate_monthly", weather.climate_mart(staged), "year_month", months)
    return _count(new, "weather")


def _merge_periods(wh: Warehouse, name: str, versions: DataFrame, period: str,
                   merge: Callable[[DataFrame | None], DataFrame]) -> tuple[DataFrame | None, list]:
    """Merge versions into the partitions they touch; returns these as they were, and their periods."""
    periods = [r[0] for r in versions.select(period).distinct().collect()]
    stored = wh.read(name)
    if stored is not None:
        stored = materialize(stored.where(F.col(period).isin(periods)), f"{work_root(wh.spark, 'before')}/table")
    if periods:
        wh.replace_partitions(name, merge(stored), period)
    return stored, periods


def _take_releases(wh: Warehouse, features: DataFrame, start_year: int, end_year: int) -> DataFrame:
    validated = clearing.validate_features(features)
    loads.quarantine(wh, "clearing", validated, "feature_id")
    totals = clearing.release_totals(validated, start_year, end_year)
    stored, years = _merge_periods(wh, RAW_CLEARING, totals, "year",
                                   lambda old: clearing.merge_releases(validated, start_year, end_year, old))
    if years:
        raw = wh.read(RAW_CLEARING).where(F.col("year").isin(years))
        wh.replace_partitions("stage/clearing_by_year", clearing.stage(raw), "deforestation_year")
        staged = wh.read("stage/clearing_by_year").where(F.col("deforestation_year").isin(years))
        totals_by_state = _refresh_rollup(wh, "rollup/clearing_annual", clearing.state_years(staged), "year", years)
        wh.publish("mart/clearing_annual", clearing.annual_rows(totals_by_state))
    before = None if stored is None else stored.withColumn("area", clearing.exact(F.col("area_km2")))
    return _count(_changes_by_run(totals, before, clearing.CLEARING_KEY, clearing.RELEASE, ("area",),
                                  _year_start(F.col("year"))), "clearing")


def _take_workbooks(wh: Warehouse, rows: DataFrame) -> DataFrame:
    validated = prices.validate_parsed(prices.parse_rows(rows))
    loads.quarantine(wh, "prices", validated, "sheet_row_id")
    month = month_start(F.col("reference_date"))
    versions = prices.download_versions(validated).withColumn("month", month)
    stored, months = _merge_periods(
        wh, RAW_PRICES, versions, "month",
        lambda old: prices.merge_downloads(versions.drop("month"), old).withColumn("month", month))
    if months:
        raw = wh.read(RAW_PRICES).where(F.col("month").isin(months))
        # Rows without a price are kept but marked: a month left without any row could not be overwritten.
        staged = prices.staged_columns(raw, prices.has_price().alias("has_price")).withColumn("month", month)
        wh.replace_partitions("stage/prices_by_month", staged, "month")
        staged = wh.read("stage/prices_by_month").where(F.col("month").isin(months) & F.col("has_price"))
        means = _refresh_rollup(wh, "rollup/prices_monthly", prices.monthly_means(staged), "reference_month", months)
        wh.publish("mart/prices_monthly", prices.with_month_change(means))
    return _count(_changes_by_run(versions, stored, prices.PRICE_KEY, prices.DOWNLOAD, prices.PRICES, month), "prices")


def _taken_until(wh: Warehouse) -> int:
    """Landing time in microseconds up to which earlier runs took all deliveries."""
    log = wh.read(TAKEN)
    latest = None if log is None else log.agg(F.max("taken_until")).first()[0]
    return latest if latest is not None else -(1 << 62)


def catch_up(spark: SparkSession, tables_dir: str, wh: Warehouse, until: datetime | None = None,
             start_year: int = params.CLEARING_START_YEAR, end_year: int = params.CLEARING_END_YEAR) -> DataFrame:
    """Take all deliveries that landed since the last call, up to ``until`` (UTC; default: all).

    Returns, for each weekly run, source and period with a change: run_at, source,
    period (first day of the month or year), added (new keys) and changed (keys whose
    area or price differs after the run from before it). Nothing new gives no rows and
    changes no table. Readings count for stations of the whole catalog. Stand-in prices
    are left out.
    """
    feeds = {"fires": landed.fire_lines(spark, tables_dir), "clearing": landed.clearing_features(spark, tables_dir),
             "weather": landed.weather_rows(spark, tables_dir), "prices": landed.price_rows(spark, tables_dir)}
    since = _taken_until(wh)
    if until is None:
        newest = reduce(DataFrame.union, (rows.select("landed_at") for rows in feeds.values()))
        last = newest.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    else:
        last = (until - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    if last is None or last <= since:
        return spark.createDataFrame([], "run_at timestamp, source string, period date, added long, changed long")
    window = since, last
    new = {source: _landed_between(rows, "landed_at", *window) for source, rows in feeds.items()}
    stations = weather.load_station_catalog(spark, tables_dir)
    report = [_take_fires(wh, new["fires"], window), _take_releases(wh, new["clearing"], start_year, end_year),
              _take_readings(wh, new["weather"], stations, window), _take_workbooks(wh, new["prices"])]
    done = materialize(reduce(DataFrame.union, report), f"{work_root(spark, 'weekly-runs')}/report")
    wh.append(TAKEN, spark.createDataFrame([(last,)], "taken_until long"))
    return done


def replay_weekly_runs(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                       end_year: int = 2024) -> DataFrame:
    """What each weekly run over the landed history changed; see ``catch_up``."""
    wh = Warehouse(spark, warehouse_root or work_root(spark, "weekly-runs"))
    return catch_up(spark, tables_dir, wh, end_year=end_year)
