"""Fire detections: validation, first-copy load, staging, weekly mart and reads.

Lineage: landed CSV lines -> validate (quarantine rejects) -> in-box
candidates -> one row per natural key, first delivered copy winning -> staged
detections -> weekly mart -> read endpoints.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.functions import (decode, exact, exact_avg, exact_max, exact_sum, hhmm_text,
                                  hhmm_timestamp, iso_week_number, iso_week_year,
                                  parse_decimal, parse_integer, parse_iso_date, pct_change,
                                  pct_over, surrogate_key, week_end, week_start)
from terrapulse.functions.labels import CONFIDENCE_LABELS, DAYNIGHT_LABELS
from terrapulse.operators.dedupe import first_per_key
from terrapulse.operators.validation import missing_or, with_errors
from terrapulse.plans import params
from terrapulse.sources import landed

FIRE_KEY = ("latitude", "longitude", "acq_date", "acq_time")
DELIVERY_ORDER = ("landed_at", "delivery", "line_no")
TYPED_COLUMNS = ("latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
                 "satellite", "instrument", "confidence", "version", "bright_ti5", "frp",
                 "daynight")
NUMBER_FIELDS = ("latitude", "longitude", "bright_ti4", "scan", "track", "bright_ti5", "frp")
# Lines that one task sorts at most to find first copies, about 300 MB.
LINES_PER_TASK = 500_000


# ---------------------------------------------------------------- validation

def validate_lines(lines: DataFrame) -> DataFrame:
    """Type and check landed fire lines; keeps landing metadata, adds errors/valid/in_box."""
    raw = {c: F.col(c) for c in TYPED_COLUMNS}
    typed = {c: parse_decimal(raw[c]) for c in NUMBER_FIELDS}
    typed["acq_date"] = parse_iso_date(raw["acq_date"])
    typed["acq_time"] = parse_integer(raw["acq_time"])
    df = lines.select("record_id", "delivery", "landed_at", "line_no",
                      *[c for c in TYPED_COLUMNS],
                      *[typed[c].alias(f"_t_{c}") for c in typed])
    t = {c: F.col(f"_t_{c}") for c in typed}
    rules = [
        ("latitude", missing_or(raw["latitude"], t["latitude"],
                                ~t["latitude"].between(-90.0, 90.0))),
        ("longitude", missing_or(raw["longitude"], t["longitude"],
                                 ~t["longitude"].between(-180.0, 180.0))),
        ("bright_ti4", missing_or(raw["bright_ti4"], t["bright_ti4"])),
        ("scan", missing_or(raw["scan"], t["scan"], t["scan"] <= 0)),
        ("track", missing_or(raw["track"], t["track"], t["track"] <= 0)),
        ("acq_date", missing_or(raw["acq_date"], t["acq_date"])),
        ("acq_time", missing_or(raw["acq_time"], t["acq_time"])),
        ("satellite", raw["satellite"].isNull() | (F.length(raw["satellite"]) > 10)),
        ("instrument", raw["instrument"].isNull() | (raw["instrument"] != F.lit("VIIRS"))),
        ("confidence", raw["confidence"].isNull()
         | ~raw["confidence"].isin(*CONFIDENCE_LABELS.keys())),
        ("version", raw["version"].isNull() | (F.length(raw["version"]) > 20)),
        ("bright_ti5", missing_or(raw["bright_ti5"], t["bright_ti5"])),
        ("frp", missing_or(raw["frp"], t["frp"], t["frp"] < 0)),
        ("daynight", raw["daynight"].isNull() | ~raw["daynight"].isin(*DAYNIGHT_LABELS.keys())),
    ]
    checked = with_errors(df, rules)
    lon_lo, lon_hi = params.BOX_LON
    lat_lo, lat_hi = params.BOX_LAT
    out = checked.select(
        "record_id", "delivery", "landed_at", "line_no",
        *[(t[c] if c in t else F.col(c)).alias(c) for c in TYPED_COLUMNS],
        "errors", "valid")
    return out.withColumn("in_box", F.col("valid")
                          & F.col("longitude").between(lon_lo, lon_hi)
                          & F.col("latitude").between(lat_lo, lat_hi))


def validate_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed fire line, typed and checked, with its failed rules."""
    v = validate_lines(landed.fire_lines(spark, tables_dir))
    return v.select("record_id", *TYPED_COLUMNS, "errors", "valid", "in_box")


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected lines with their landing metadata and errors."""
    return validated.where(~F.col("valid"))


# ---------------------------------------------------------------------- load

def load_raw(validated: DataFrame, payload: tuple[str, ...] | None = None) -> DataFrame:
    """Raw fire table: in-box detections, one per natural key, first copy winning.

    First means smallest (landed_at, delivery, line_no), so the result does not
    depend on how deliveries were grouped into runs, and replaying a delivery
    adds nothing. ``payload`` narrows the carried columns for jobs that need
    only a few of them (the winning copy is the same; less data is shuffled).

    Lines are dealt out by key before copies are compared. Few are repeats, so a
    comparison within each input split would sort the whole split to drop little.
    The number of tasks grows with the lines, so that none needs more memory.
    """
    carried = [c for c in TYPED_COLUMNS if c not in FIRE_KEY and (payload is None or c in payload)]
    columns = [*FIRE_KEY, *DELIVERY_ORDER, "record_id", *carried]
    lines = validated.count()
    cores = validated.sparkSession.sparkContext.defaultParallelism
    tasks = [max(cores, ceil(lines / LINES_PER_TASK))] if lines > LINES_PER_TASK else []
    # Lines without a position never load; they would share few keys.
    dealt = validated.dropna(subset=["latitude"]).repartition(*tasks, *FIRE_KEY)
    first = first_per_key(dealt, FIRE_KEY, DELIVERY_ORDER, keep=F.col("in_box"), columns=columns)
    kept = [c for c in TYPED_COLUMNS if c in FIRE_KEY or c in carried]
    return first.select("record_id", *kept, F.col("landed_at").alias("ingested_at"))


def raw_columns(spark: SparkSession, tables_dir: str, payload: tuple[str, ...]) -> DataFrame:
    """The raw fire table carrying only the natural key and ``payload``."""
    return load_raw(validate_lines(landed.fire_lines(spark, tables_dir)), payload)


def load_fire_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_raw(validate_lines(landed.fire_lines(spark, tables_dir)))


def delivery_counts(validated: DataFrame) -> DataFrame:
    """Per delivery: lines, rejected, outside_box, repeats and loaded.

    ``loaded`` counts the keys a delivery's first copy added; it comes from the
    same partial aggregate as the load, so no row-level join is needed.
    """
    per_delivery = validated.groupBy("delivery").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") & ~F.col("in_box")).alias("outside_box"),
        F.count_if(F.col("in_box")).alias("_in_box"))
    firsts = (validated.groupBy(*FIRE_KEY)
              .agg(F.min(F.when(F.col("in_box"), F.struct(*DELIVERY_ORDER))).alias("_first"))
              .where(F.col("_first").isNotNull())
              .groupBy(F.col("_first.delivery").alias("delivery"))
              .agg(F.count(F.lit(1)).alias("loaded")))
    return (per_delivery.join(firsts, "delivery", "left")
            .select("delivery", "landed_at", "lines", "rejected", "outside_box",
                    (F.col("_in_box") - F.coalesce(F.col("loaded"), F.lit(0))).alias("repeats"),
                    F.coalesce(F.col("loaded"), F.lit(0)).cast("long").alias("loaded")))


def delivery_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_counts(validate_lines(landed.fire_lines(spark, tables_dir)))


# ------------------------------------------------------------------- staging

def stage(raw: DataFrame) -> DataFrame:
    """Staged detections: fixed-precision position, decoded labels, UTC time."""
    t = F.col("acq_time")
    return raw.select(
        surrogate_key(*[F.col(c) for c in FIRE_KEY]).alias("fire_id"),
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").cast("decimal(9,6)").alias("longitude"),
        F.col("acq_date").alias("acquired_date"),
        hhmm_text(t).alias("acquired_time_utc"),
        hhmm_timestamp(F.col("acq_date"), t).alias("acquired_at_utc"),
        F.col("bright_ti4").alias("brightness_ti4_kelvin"),
        F.col("bright_ti5").alias("brightness_ti5_kelvin"),
        F.col("frp").alias("fire_radiative_power_mw"),
        "scan", "track", "satellite", "instrument",
        decode(F.col("confidence"), CONFIDENCE_LABELS).alias("detection_confidence"),
        decode(F.col("daynight"), DAYNIGHT_LABELS).alias("day_or_night"),
        F.col("version").alias("firms_version"),
        "ingested_at")


def stage_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(load_fire_detections(spark, tables_dir))


# ---------------------------------------------------------------------- mart

def weekly_counts(staged: DataFrame, threshold: int = params.WEEKLY_FIRE_THRESHOLD) -> DataFrame:
    """One row per Monday-start week: counts, FRP statistics and the threshold flag.

    The columns week_start through alert_threshold_exceeded of the weekly mart;
    a single partial + final hash aggregate.
    """
    frp = F.col("fire_radiative_power_mw")
    conf = F.col("detection_confidence")
    dn = F.col("day_or_night")
    wk = staged.groupBy(week_start(F.col("acquired_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("fire_count"),
        F.count_if(conf == "high").alias("high_confidence_count"),
        F.count_if(conf == "nominal").alias("nominal_confidence_count"),
        F.count_if(dn == "day").alias("day_fires"),
        F.count_if(dn == "night").alias("night_fires"),
        exact_avg(frp, 2).alias("avg_frp_mw"),
        exact_max(frp, 2).alias("max_frp_mw"),
        exact_sum(frp, 2).alias("total_frp_mw"))
    return wk.select(
        "week_start",
        week_end(F.col("week_start")).alias("week_end"),
        iso_week_year(F.col("week_start")).alias("year"),
        iso_week_number(F.col("week_start")).alias("week_number"),
        "fire_count", "high_confidence_count", "nominal_confidence_count",
        "day_fires", "night_fires", "avg_frp_mw", "max_frp_mw", "total_frp_mw",
        (F.col("fire_count") >= F.lit(threshold)).alias("alert_threshold_exceeded"))


WEEKLY_COLUMNS = ("week_start", "week_end", "year", "week_number", "fire_count", "high_confidence_count",
                  "nominal_confidence_count", "day_fires", "night_fires", "avg_frp_mw", "max_frp_mw",
                  "total_frp_mw", "alert_threshold_exceeded")


def with_week_change(weekly: DataFrame) -> DataFrame:
    """Add the previous row's count and the week-over-week change.

    The window has no partition key, but its input is one row per week.
    """
    w = Window.orderBy("week_start")
    return (weekly.withColumn("prev_week_fire_count", F.lag("fire_count").over(w))
                  .withColumn("wow_change_pct",
                              pct_change(F.col("fire_count"), F.col("prev_week_fire_count"))))


def weekly_mart(staged: DataFrame, threshold: int = params.WEEKLY_FIRE_THRESHOLD) -> DataFrame:
    return with_week_change(weekly_counts(staged, threshold))


def slim_stage(raw: DataFrame) -> DataFrame:
    """The staged columns the weekly roll-up reads, from a narrow raw frame."""
    return raw.select(
        F.col("acq_date").alias("acquired_date"),
        F.col("frp").alias("fire_radiative_power_mw"),
        decode(F.col("confidence"), CONFIDENCE_LABELS).alias("detection_confidence"),
        decode(F.col("daynight"), DAYNIGHT_LABELS).alias("day_or_night"))


def fires_weekly(spark: SparkSession, tables_dir: str,
                 threshold: int = params.WEEKLY_FIRE_THRESHOLD) -> DataFrame:
    """Weekly fire mart (carries only the columns the roll-up reads)."""
    raw = raw_columns(spark, tables_dir, ("confidence", "daynight", "frp"))
    return weekly_mart(slim_stage(raw), threshold)


# --------------------------------------------------------------------- reads

RECENT_COLUMNS = ("week_start", "week_end", "year", "week_number", "fire_count",
                  "high_confidence_count", "day_fires", "night_fires", "avg_frp_mw",
                  "total_frp_mw", "alert_threshold_exceeded", "prev_week_fire_count",
                  "wow_change_pct")


def recent_weeks(weekly: DataFrame, year: int | None = None, limit: int = 52) -> DataFrame:
    if limit > 500:
        raise ValueError("limit must be at most 500")
    if limit < 1:
        raise ValueError("limit must be positive")
    df = weekly.where(F.col("year") == F.lit(year)) if year else weekly
    return df.orderBy(F.desc("week_start")).limit(limit).select(*RECENT_COLUMNS)


def recent_fire_weeks(spark: SparkSession, tables_dir: str, year: int | None = None,
                      limit: int = 52) -> DataFrame:
    return recent_weeks(fires_weekly(spark, tables_dir), year, limit)


def latest_week(weekly: DataFrame) -> DataFrame:
    return (weekly.orderBy(F.desc("week_start")).limit(1)
            .select("week_start", "fire_count", "wow_change_pct", "alert_threshold_exceeded",
                    "total_frp_mw"))


def latest_fire_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_week(fires_weekly(spark, tables_dir))


def series(weekly: DataFrame) -> DataFrame:
    return weekly.drop("prev_week_fire_count").orderBy("week_start")


def fire_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series(fires_weekly(spark, tables_dir))


def since(raw: DataFrame, as_of: date, days: int) -> DataFrame:
    """Detections on or after as_of - days; no upper bound."""
    return raw.where(F.col("acq_date") >= F.lit(as_of - timedelta(days=days)))


def strongest(raw: DataFrame, as_of: date, days: int = params.MAP_DAYS,
              n: int = params.MAP_POINTS) -> DataFrame:
    """Top-n detections by FRP since the cutoff (a bounded top-k, not a full sort)."""
    return (since(raw, as_of, days)
            .orderBy(F.desc("frp"), *[F.asc(c) for c in FIRE_KEY]).limit(n)
            .select("latitude", "longitude", "frp", "confidence", "acq_date", "acq_time",
                    "daynight"))


def strongest_fires(spark: SparkSession, tables_dir: str, as_of: date = params.REPORT_DATE,
                    days: int = params.MAP_DAYS, n: int = params.MAP_POINTS) -> DataFrame:
    return strongest(raw_columns(spark, tables_dir, ("frp", "confidence", "daynight")),
                     as_of, days, n)


def density_grid(raw: DataFrame, cell: float = params.GRID_CELL_DEG) -> DataFrame:
    """Count and FRP per square cell; floor division done in exact decimals."""
    size = F.lit(str(cell)).cast("decimal(20,10)")
    cell_lat = F.floor(exact(F.col("latitude")) / size).cast("long")
    cell_lon = F.floor(exact(F.col("longitude")) / size).cast("long")
    agg = raw.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("fire_count"),
        exact_sum(F.col("frp"), 2).alias("total_frp_mw"),
        F.max("frp").alias("max_frp_mw"))
    return agg.select("cell_lat", "cell_lon",
                      (F.col("cell_lat") * size).cast("double").alias("lat_min"),
                      (F.col("cell_lon") * size).cast("double").alias("lon_min"),
                      "fire_count", "total_frp_mw", "max_frp_mw")


def fire_density_grid(spark: SparkSession, tables_dir: str,
                      cell: float = params.GRID_CELL_DEG) -> DataFrame:
    return density_grid(raw_columns(spark, tables_dir, ("frp",)), cell)


def trailing_stats(raw: DataFrame, as_of: date, days: int = params.TRAILING_DAYS) -> DataFrame:
    """Exactly one row: count, strongest FRP (0.0 when none) and high-confidence count."""
    start = as_of - timedelta(days=days)
    return since(raw, as_of, days).agg(
        F.count(F.lit(1)).alias("total_fires"),
        F.coalesce(F.max("frp"), F.lit(0.0)).alias("max_frp_mw"),
        F.count_if(F.col("confidence") == "h").alias("high_confidence_count"),
    ).select(F.lit(start).alias("window_start"), F.lit(as_of).alias("window_end"),
             "total_fires", "max_frp_mw", "high_confidence_count")


def trailing_fire_stats(spark: SparkSession, tables_dir: str, as_of: date = params.REPORT_DATE,
                        days: int = params.TRAILING_DAYS) -> DataFrame:
    return trailing_stats(raw_columns(spark, tables_dir, ("frp", "confidence")), as_of, days)


def day_counts(raw: DataFrame) -> DataFrame:
    """Detections, strongest FRP and high-confidence detections of each day; also of a stream."""
    return raw.groupBy("acq_date").agg(F.count(F.lit(1)).alias("fires"), F.max("frp").alias("frp"),
                                       F.count_if(F.col("confidence") == "h").alias("high"))


def trailing_windows(daily: DataFrame, days: int = params.TRAILING_DAYS,
                     threshold: int = params.TRAILING_FIRE_THRESHOLD) -> DataFrame:
    """Per day d, detections dated in [d - days, d], from ``day_counts``.

    Only one row for each day enters the days + 1 windows that hold it.
    """
    ts = F.col("acq_date").cast("timestamp_ntz")
    windows = daily.groupBy(F.window(ts, f"{days + 1} days", "1 day").alias("w")).agg(
        F.sum("fires").alias("total_fires"), F.max("frp").alias("max_frp_mw"), F.sum("high").alias("high_confidence_count"))
    return windows.select(
        F.to_date(F.col("w.start")).alias("window_start"),
        F.date_sub(F.to_date(F.col("w.end")), 1).alias("window_end"),
        "total_fires", "max_frp_mw", "high_confidence_count",
        pct_over(F.col("total_fires"), F.lit(threshold)).alias("pct_over"))


def daily_alerts(raw: DataFrame, days: int = params.TRAILING_DAYS,
                 threshold: int = params.TRAILING_FIRE_THRESHOLD) -> DataFrame:
    """Every date whose trailing window [d - days, d] exceeds the threshold.

    The batch form of the streaming daily alert, for backfills and audits of past
    alerts.
    """
    return trailing_windows(day_counts(raw), days, threshold).where(F.col("total_fires") > F.lit(threshold))


def trailing_alert_history(spark: SparkSession, tables_dir: str,
                           days: int = params.TRAILING_DAYS,
                           threshold: int = params.TRAILING_FIRE_THRESHOLD) -> DataFrame:
    return daily_alerts(raw_columns(spark, tables_dir, ("frp", "confidence")), days, threshold)
