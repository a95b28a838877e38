"""Persisted, idempotent loads of landed batches into the raw tables.

Each function takes one batch of landed rows (a run's deliveries or a stream
micro-batch), quarantines rejected rows (once each: rows already quarantined
are skipped), and either appends only new keys (fires, observations) or
publishes a new version of the merged table (clearing, stations, prices).
Re-applying a batch changes nothing. Row counts come from ``observe`` on the
written frames, so nothing is computed twice to count it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from terrapulse.functions import month_start
from terrapulse.plans import clearing, fires, params, prices, weather
from terrapulse.session import work_root
from terrapulse.sources.warehouse import Warehouse, materialize

RAW_FIRES = "raw/fires"
RAW_OBSERVATIONS = "raw/observations"
RAW_CLEARING = "raw/clearing"
RAW_STATIONS = "raw/stations"
RAW_PRICES = "raw/prices"


@dataclass
class LoadResult:
    source: str
    records_loaded: int
    rejected: int


def quarantine(wh: Warehouse, source: str, validated: DataFrame, id_col: str) -> int:
    """Append rejected rows with their errors, each once, and return how many were new."""
    rejected = validated.where(F.size("errors") > 0)
    existing = wh.read(f"quarantine/{source}")
    if existing is not None:
        rejected = rejected.join(existing.select(id_col), id_col, "left_anti") \
                           .select(*validated.columns)
    obs = Observation(f"quarantine_{source}")
    wh.append(f"quarantine/{source}", rejected.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


def _append_new(wh: Warehouse, name: str, rows: DataFrame, key, partition: str, candidates: DataFrame | None = None) -> int:
    """Append rows whose key the table lacks.

    Partition values tell which stored partitions are scanned for existing keys:
    a weekly batch touches a few months, never the whole history. They are read
    from ``candidates``, the rows from which ``rows`` were picked, as this takes
    less than picking twice. Rows of a partition are brought together before they
    are written, so that each append adds few files to it.
    """
    existing = wh.read(name)
    if existing is not None:
        touched = [r[0] for r in (rows if candidates is None else candidates).select(partition).distinct().collect()]
        on = [*key, partition]
        stored = existing.where(F.col(partition).isin(touched)).select(*on)
        rows = rows.join(stored, on, "left_anti").select(*rows.columns)
    obs = Observation(name.replace("/", "_"))
    wh.append(name, rows.hint("rebalance", partition).observe(obs, F.count(F.lit(1)).alias("n")), partition_by=[partition])
    return int(obs.get["n"])


# ---------------------------------------------------------------- append-only

def check_fire_lines(lines: DataFrame) -> DataFrame:
    """Validated fire lines, stored: a filter on their errors would otherwise parse every field many times."""
    return materialize(fires.validate_lines(lines), f"{work_root(lines.sparkSession, 'fire-lines')}/table")


def load_fire_batch(wh: Warehouse, lines: DataFrame) -> LoadResult:
    """Validate a batch of fire lines and append keys the raw table lacks."""
    return load_checked_fires(wh, check_fire_lines(lines))


def load_checked_fires(wh: Warehouse, validated: DataFrame) -> LoadResult:
    """Append keys that the raw fire table, laid out by acquisition month, lacks."""
    rejected = quarantine(wh, "fires", validated, "record_id")
    month = month_start(F.col("acq_date")).alias("acq_month")
    new = fires.load_raw(validated).select("*", month)
    loaded = _append_new(wh, RAW_FIRES, new, fires.FIRE_KEY, "acq_month", validated.where("in_box").select(month))
    return LoadResult("fires", loaded, rejected)


def read_raw_fires(wh: Warehouse) -> DataFrame | None:
    raw = wh.read(RAW_FIRES)
    return None if raw is None else raw.select("record_id", *fires.TYPED_COLUMNS, "ingested_at")


def load_weather_batch(wh: Warehouse, rows: DataFrame, stations: DataFrame) -> LoadResult:
    """Validate a batch of readings and append station-days the raw table lacks."""
    validated = weather.validate_reading_rows(rows)
    rejected = quarantine(wh, "weather", validated, "reading_id")
    month = month_start(F.col("measure_date")).alias("measure_month")
    new = weather.load_readings(validated, stations).select("*", month)
    loaded = _append_new(wh, RAW_OBSERVATIONS, new, weather.READING_KEY, "measure_month", validated.where("valid").select(month))
    return LoadResult("weather", loaded, rejected)


def read_raw_observations(wh: Warehouse) -> DataFrame | None:
    raw = wh.read(RAW_OBSERVATIONS)
    return None if raw is None else raw.select(*weather.RAW_COLUMNS)


def top_up_weather(wh: Warehouse, rows: DataFrame, stations: DataFrame, first: date,
                   last: date) -> tuple[LoadResult, DataFrame]:
    """Append the station-days from ``first`` to ``last`` that the raw table lacks.

    Returns the added rows too. Readings dated outside the window are passed
    over; those without a readable date count as rejected.
    """
    day = F.col("measure_date")
    validated = weather.validate_reading_rows(rows).where(day.isNull() | day.between(first, last))
    rejected = quarantine(wh, "weather", validated, "reading_id")
    new = weather.load_readings(validated, stations)
    stored = wh.read(RAW_OBSERVATIONS)
    if stored is not None:
        # The month lets the scan skip all folders but the window's.
        known = stored.where(F.col("measure_month").between(first.replace(day=1), last) & day.between(first, last))
        new = new.join(known.select(*weather.READING_KEY), list(weather.READING_KEY), "left_anti")
    # Kept apart first: once appended, the table no longer tells which rows are new.
    added = materialize(new.select(*weather.RAW_COLUMNS), f"{work_root(wh.spark, 'weather-top-up')}/added")
    wh.append(RAW_OBSERVATIONS, added.withColumn("measure_month", month_start(day)), partition_by=["measure_month"])
    return LoadResult("weather", added.count(), rejected), added


# ------------------------------------------------------------------ versioned

def load_clearing_batch(wh: Warehouse, features: DataFrame,
                        start_year: int = params.CLEARING_START_YEAR,
                        end_year: int = params.CLEARING_END_YEAR) -> LoadResult:
    validated = clearing.validate_features(features)
    rejected = quarantine(wh, "clearing", validated, "feature_id")
    merged = clearing.merge_releases(validated, start_year, end_year, wh.latest(RAW_CLEARING))
    out = wh.publish(RAW_CLEARING, merged)
    return LoadResult("clearing", out.count(), rejected)


def load_station_batch(wh: Warehouse, entries: DataFrame) -> LoadResult:
    validated = weather.validate_station_entries(entries)
    rejected = quarantine(wh, "stations", validated, "catalog_row_id")
    out = wh.publish(RAW_STATIONS, weather.merge_snapshots(validated, wh.latest(RAW_STATIONS)))
    return LoadResult("stations", out.count(), rejected)


def load_price_batch(wh: Warehouse, rows: DataFrame, fallbacks: DataFrame) -> LoadResult:
    validated = prices.validate_parsed(prices.parse_rows(rows))
    rejected = quarantine(wh, "prices", validated, "sheet_row_id")
    merged = prices.merge_rows(validated, fallbacks, rows, wh.latest(RAW_PRICES))
    out = wh.publish(RAW_PRICES, merged)
    return LoadResult("prices", out.count(), rejected)
