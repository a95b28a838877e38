"""Weather stations and daily readings: validation, merges, staging, monthly climate.

Station catalog snapshots are merged (names and coordinates follow the newest
snapshot; state, altitude and type stay as first inserted). Daily readings
are loaded first-write-wins per station-day, for stations of the merged
catalog only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions import (exact, month_start, normalize_state, parse_decimal,
                                  parse_iso_date, rounded, surrogate_key)
from terrapulse.functions.labels import REGION_STATES
from terrapulse.functions.parsing import null_sentinel
from terrapulse.operators.dedupe import first_per_key
from terrapulse.operators.joins import small_side
from terrapulse.operators.validation import with_errors
from terrapulse.sources import landed

STATION_COLUMNS = ("station_code", "station_name", "state", "latitude", "longitude",
                   "altitude_m", "station_type")
READING_KEY = ("station_code", "measure_date")
READING_ORDER = ("landed_at", "delivery", "reading_id")
# Landed measure fields and the columns they become, in validation order.
MEASURES = (("TEM_MAX", "temp_max_c"), ("TEM_MIN", "temp_min_c"), ("TEM_INS", "temp_avg_c"),
            ("CHUVA", "precipitation_mm"), ("UMD_MED", "humidity_pct"),
            ("VEN_VEL", "wind_speed_ms"))
MEASURE_COLUMNS = tuple(m for _, m in MEASURES)
RAW_COLUMNS = ("reading_id", "station_code", "measure_date", "state", *MEASURE_COLUMNS,
               "ingested_at")


# ------------------------------------------------------------------ stations

def _coordinate(text):
    empty = text.isNull() | (text == F.lit(""))
    return F.when(empty, F.lit(0.0)).otherwise(parse_decimal(text)), empty


def validate_station_entries(entries: DataFrame) -> DataFrame:
    lat, lat_empty = _coordinate(F.col("VL_LATITUDE"))
    lon, lon_empty = _coordinate(F.col("VL_LONGITUDE"))
    alt_text = F.col("VL_ALTITUDE")
    alt_empty = alt_text.isNull() | (alt_text == F.lit(""))
    df = entries.select(
        "catalog_row_id", "delivery", "landed_at",
        F.col("CD_ESTACAO").alias("station_code"),
        F.coalesce(F.col("DC_NOME"), F.lit("")).alias("station_name"),
        normalize_state(F.col("SG_ESTADO")).alias("state"),
        lat.alias("latitude"), lon.alias("longitude"),
        F.when(~alt_empty, parse_decimal(alt_text)).alias("altitude_m"),
        F.lit("T").alias("station_type"),
        alt_empty.alias("_alt_empty"))
    rules = [
        ("station_code", F.col("station_code").isNull() | (F.col("station_code") == "")),
        ("latitude", F.col("latitude").isNull()),
        ("longitude", F.col("longitude").isNull()),
        ("altitude_m", ~F.col("_alt_empty") & F.col("altitude_m").isNull()),
    ]
    out = with_errors(df, rules).drop("_alt_empty")
    return out.withColumn("in_region", F.col("valid") & F.coalesce(F.col("state").isin(*REGION_STATES), F.lit(False)))


def validate_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = validate_station_entries(landed.station_entries(spark, tables_dir))
    return v.select("catalog_row_id", *STATION_COLUMNS, "errors", "valid", "in_region")


def merge_snapshots(validated: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Current station table after applying catalog snapshots in landing order.

    Within a snapshot the greatest catalog_row_id wins. Ordering by
    (landed_at, delivery, catalog_row_id) makes the last entry of the last
    snapshot the maximum and the winning entry of the first snapshot the
    minimum of (landed_at, delivery, -catalog_row_id). ``stored`` is the station
    table of earlier runs; its rows come before every snapshot.
    """
    entries = validated.where(F.col("in_region")).select(
        F.lit(1).alias("_seq"), "landed_at", "delivery", "catalog_row_id", *STATION_COLUMNS)
    if stored is not None:
        old = stored.select(F.lit(0).alias("_seq"), F.lit(None).cast("timestamp").alias("landed_at"),
                            F.lit("").alias("delivery"), F.lit(0).cast("long").alias("catalog_row_id"),
                            *STATION_COLUMNS)
        entries = old.unionByName(entries)
    latest = F.max(F.struct("_seq", "landed_at", "delivery", "catalog_row_id", "station_name",
                            "latitude", "longitude"))
    first = F.min(F.struct("_seq", "landed_at", "delivery",
                           (-F.col("catalog_row_id")).alias("neg_id"),
                           "state", "altitude_m", "station_type"))
    agg = entries.groupBy("station_code").agg(latest.alias("_last"), first.alias("_first"))
    return agg.select(
        "station_code",
        F.col("_last.station_name").alias("station_name"),
        F.col("_first.state").alias("state"),
        F.col("_last.latitude").alias("latitude"),
        F.col("_last.longitude").alias("longitude"),
        F.col("_first.altitude_m").alias("altitude_m"),
        F.col("_first.station_type").alias("station_type"))


def load_station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_snapshots(validate_station_entries(landed.station_entries(spark, tables_dir)))


# ------------------------------------------------------------------ readings

def validate_reading_rows(rows: DataFrame) -> DataFrame:
    cols = [
        "reading_id", "delivery", "landed_at", "station_code",
        parse_iso_date(F.col("DT_MEDICAO")).alias("measure_date"),
    ]
    for src, name in MEASURES:
        text = F.col(src)
        cols.append(text.alias(f"_x_{name}"))
        cols.append(null_sentinel(parse_decimal(text)).alias(name))
    df = rows.select(*cols)

    def unparsable(name):
        text = F.col(f"_x_{name}")
        given = text.isNotNull() & (text != F.lit(""))
        parsed = parse_decimal(text)
        return given & parsed.isNull()

    rules = [("measure_date", F.col("measure_date").isNull())]
    for name in MEASURE_COLUMNS:
        broken = unparsable(name)
        if name in ("precipitation_mm", "wind_speed_ms"):
            broken = broken | (F.col(name) < 0)
        elif name == "humidity_pct":
            broken = broken | ~F.col(name).between(0.0, 100.0)
        rules.append((name, broken))
    out = with_errors(df, rules)
    return out.drop(*[f"_x_{n}" for n in MEASURE_COLUMNS])


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = validate_reading_rows(landed.weather_rows(spark, tables_dir))
    return v.select("reading_id", "station_code", "measure_date", *MEASURE_COLUMNS,
                    "errors", "valid")


def _stations_for_readings(stations: DataFrame) -> DataFrame:
    return small_side(stations.select("station_code", "state"))


def load_readings(validated: DataFrame, stations: DataFrame) -> DataFrame:
    """First valid reading per station-day of known stations; state from the station."""
    tagged = validated.join(_stations_for_readings(stations), "station_code")
    first = first_per_key(
        tagged, READING_KEY, READING_ORDER, keep=F.col("valid"),
        columns=[*READING_KEY, *READING_ORDER, "state", *MEASURE_COLUMNS])
    return first.select("reading_id", "station_code", "measure_date", "state",
                        *MEASURE_COLUMNS, F.col("landed_at").alias("ingested_at"))


def load_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    stations = load_station_catalog(spark, tables_dir)
    return load_readings(validate_reading_rows(landed.weather_rows(spark, tables_dir)), stations)


def cap_station_list(stations: DataFrame, n: int | None) -> DataFrame:
    """The n smallest station codes (text order), all when n is absent."""
    if n is None:
        return stations
    if n < 1:
        raise ValueError("n must be a positive integer")
    return stations.orderBy("station_code").limit(n)


def cap_stations(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Trial load restricted to the first n stations by code (no cap when n is None)."""
    stations = cap_station_list(load_station_catalog(spark, tables_dir), n)
    return load_readings(validate_reading_rows(landed.weather_rows(spark, tables_dir)), stations)


def delivery_counts(validated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per delivery: readings, rejected, unknown_station, repeats and loaded."""
    codes = _stations_for_readings(stations).select("station_code",
                                                    F.lit(True).alias("_known"))
    tagged = validated.join(codes, "station_code", "left")
    known = F.col("valid") & F.coalesce(F.col("_known"), F.lit(False))
    per_delivery = tagged.groupBy("delivery").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") & ~F.coalesce(F.col("_known"), F.lit(False)))
         .alias("unknown_station"),
        F.count_if(known).alias("_candidates"))
    loaded = (tagged.groupBy(*READING_KEY)
              .agg(F.min(F.when(known, F.struct(*READING_ORDER))).alias("_first"))
              .where(F.col("_first").isNotNull())
              .groupBy(F.col("_first.delivery").alias("delivery"))
              .agg(F.count(F.lit(1)).alias("loaded")))
    n_loaded = F.coalesce(F.col("loaded"), F.lit(0)).cast("long")
    return (per_delivery.join(loaded, "delivery", "left")
            .select("delivery", "landed_at", "readings", "rejected", "unknown_station",
                    (F.col("_candidates") - n_loaded).alias("repeats"),
                    n_loaded.alias("loaded")))


def weather_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_counts(validate_reading_rows(landed.weather_rows(spark, tables_dir)),
                           load_station_catalog(spark, tables_dir))


# ------------------------------------------------------------------- staging

def _keep_between(c, lo=None, hi=None):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.when(cond, c)


def stage(raw: DataFrame) -> DataFrame:
    """Staged observations: implausible measures become NULL, rows are kept."""
    return raw.select(
        surrogate_key(F.col("station_code"), F.col("measure_date")).alias("observation_id"),
        "station_code", "measure_date",
        F.upper(F.col("state")).alias("state_code"),
        _keep_between(F.col("temp_max_c"), -20.0, 55.0).alias("temp_max_c"),
        _keep_between(F.col("temp_min_c"), -20.0, 55.0).alias("temp_min_c"),
        _keep_between(F.col("temp_avg_c"), -20.0, 55.0).alias("temp_avg_c"),
        _keep_between(F.col("precipitation_mm"), 0.0).alias("precipitation_mm"),
        _keep_between(F.col("humidity_pct"), 0.0, 100.0).alias("humidity_pct"),
        _keep_between(F.col("wind_speed_ms"), 0.0).alias("wind_speed_ms"),
        "ingested_at")


def stage_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(load_weather_readings(spark, tables_dir))


# ---------------------------------------------------------------------- mart

CLIMATE_COLUMNS = ("year_month", "state_code", "station_count", "observation_count",
                   "avg_temp_max_c", "avg_temp_min_c", "avg_temp_c", "peak_temp_max_c",
                   "total_precipitation_mm", "dry_days_count", "avg_humidity_pct",
                   "avg_wind_speed_ms", "drought_risk_flag", "year", "month")


def climate_mart(staged: DataFrame) -> DataFrame:
    """One row per (month, state): counts, rounded summaries and the drought flag.

    The flag reads the unrounded aggregates of the same pass (NULL read as 0 for
    temperature and rain, 100 for humidity). Rain and dry days are summed over
    station-days, so they grow with the number of stations.
    """
    rain = F.col("precipitation_mm")
    df = staged.where(F.col("state_code").isNotNull() & (F.col("state_code") != ""))
    agg = df.groupBy(month_start(F.col("measure_date")).alias("year_month"), "state_code").agg(
        F.count_distinct("station_code").alias("station_count"),
        F.count(F.lit(1)).alias("observation_count"),
        F.avg(exact(F.col("temp_max_c"))).alias("_tmax"),
        F.avg(exact(F.col("temp_min_c"))).alias("_tmin"),
        F.avg(exact(F.col("temp_avg_c"))).alias("_tavg"),
        F.max("temp_max_c").alias("_peak"),
        F.sum(exact(rain)).alias("_rain"),
        F.count_if(F.coalesce(rain, F.lit(0.0)) == 0).alias("dry_days_count"),
        F.avg(exact(F.col("humidity_pct"))).alias("_hum"),
        F.avg(exact(F.col("wind_speed_ms"))).alias("_wind"))
    drought = ((F.coalesce(F.col("_tmax"), F.lit(0)) > 35)
               & (F.coalesce(F.col("_rain"), F.lit(0)) < 30)
               & (F.coalesce(F.col("_hum"), F.lit(100)) < 40))
    return agg.select(
        "year_month", "state_code", "station_count", "observation_count",
        rounded(F.col("_tmax"), 1).alias("avg_temp_max_c"),
        rounded(F.col("_tmin"), 1).alias("avg_temp_min_c"),
        rounded(F.col("_tavg"), 1).alias("avg_temp_c"),
        rounded(exact(F.col("_peak")), 1).alias("peak_temp_max_c"),
        rounded(F.col("_rain"), 1).alias("total_precipitation_mm"),
        "dry_days_count",
        rounded(F.col("_hum"), 1).alias("avg_humidity_pct"),
        rounded(F.col("_wind"), 1).alias("avg_wind_speed_ms"),
        drought.cast("int").alias("drought_risk_flag"),
        F.year("year_month").alias("year"),
        F.month("year_month").alias("month"))


def climate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate_mart(stage_observations(spark, tables_dir))


# --------------------------------------------------------------------- reads

def _given(v) -> bool:
    return v is not None and v != "" and v != 0


def listing(mart: DataFrame, state_code: str | None = None, year: int | None = None,
            month: int | None = None, limit: int = 100) -> DataFrame:
    if _given(month) and not 1 <= month <= 12:
        raise ValueError("month must be between 1 and 12")
    if limit > 1000:
        raise ValueError("limit must be at most 1000")
    if limit < 1:
        raise ValueError("limit must be positive")
    df = mart
    if _given(state_code):
        df = df.where(F.col("state_code") == F.lit(state_code.upper()))
    if _given(year):
        df = df.where(F.col("year") == F.lit(year))
    if _given(month):
        df = df.where(F.col("month") == F.lit(month))
    return (df.orderBy(F.desc("year_month"), F.asc("state_code")).limit(limit)
            .select("year_month", "state_code", "year", "month", "avg_temp_max_c",
                    "avg_temp_min_c", "avg_temp_c", "peak_temp_max_c", "total_precipitation_mm",
                    "dry_days_count", "avg_humidity_pct", "avg_wind_speed_ms",
                    "drought_risk_flag", "station_count"))


def list_climate(spark: SparkSession, tables_dir: str, state_code: str | None = None,
                 year: int | None = None, month: int | None = None,
                 limit: int = 100) -> DataFrame:
    return listing(climate_monthly(spark, tables_dir), state_code, year, month, limit)


def drought(mart: DataFrame, limit: int = 100) -> DataFrame:
    return (mart.where(F.col("drought_risk_flag") == 1)
            .orderBy(F.desc("year_month"), F.asc("state_code")).limit(limit)
            .select("year_month", "state_code", "avg_temp_max_c", "total_precipitation_mm",
                    "avg_humidity_pct"))


def drought_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drought(climate_monthly(spark, tables_dir))


def series(mart: DataFrame, state: str | None = None) -> DataFrame:
    df = mart.where(F.col("state_code") == F.lit(state)) if state else mart
    return (df.orderBy("year_month", "state_code")
            .select("year_month", "state_code", "year", "month", "avg_temp_max_c",
                    "avg_temp_min_c", "avg_temp_c", "total_precipitation_mm",
                    "avg_humidity_pct", "dry_days_count", "drought_risk_flag",
                    "station_count"))


def climate_series(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return series(climate_monthly(spark, tables_dir), state)


# ------------------------------------------------------------------ coverage

COVERAGE_COLUMNS = ("year_month", "state_code", "stations", "reporting_stations",
                    "station_days", "expected_station_days", "coverage_pct",
                    "rejected_readings")


def coverage(validated: DataFrame, raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Per month and state: how much of the station network reported.

    stations counts the merged catalog's stations of the state; station-days
    are kept readings; expected station-days are stations times days in the
    month; rejected readings are landed readings of the state's stations,
    dated in the month, that failed validation. Months are those with any
    landed reading of the state's stations.
    """
    codes = small_side(stations.select("station_code", F.col("state").alias("state_code")))
    per_state = codes.groupBy("state_code").agg(F.count(F.lit(1)).alias("stations"))
    landed_rows = (validated.where(F.col("measure_date").isNotNull())
                   .join(codes, "station_code", "inner")
                   .groupBy(month_start(F.col("measure_date")).alias("year_month"), "state_code")
                   .agg(F.count_if(~F.col("valid")).alias("rejected_readings")))
    kept = (raw.groupBy(month_start(F.col("measure_date")).alias("year_month"),
                        F.upper(F.col("state")).alias("state_code"))
            .agg(F.count_distinct("station_code").alias("reporting_stations"),
                 F.count(F.lit(1)).alias("station_days")))
    joined = (landed_rows.join(kept, ["year_month", "state_code"], "left")
              .join(per_state, "state_code", "inner"))
    expected = F.col("stations") * F.dayofmonth(F.last_day(F.col("year_month")))
    station_days = F.coalesce(F.col("station_days"), F.lit(0).cast("long"))
    return joined.select(
        "year_month", "state_code", "stations",
        F.coalesce(F.col("reporting_stations"), F.lit(0).cast("long")).alias("reporting_stations"),
        station_days.alias("station_days"),
        expected.cast("long").alias("expected_station_days"),
        rounded(F.try_divide(exact(station_days) * F.lit(100), exact(expected)), 1)
        .alias("coverage_pct"),
        "rejected_readings")


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    stations = load_station_catalog(spark, tables_dir)
    validated = validate_reading_rows(landed.weather_rows(spark, tables_dir))
    return coverage(validated, load_readings(validated, stations), stations)
