"""The declared data-quality checks of the produced tables, and the quarantine summary.

Checks take produced tables by name, so a scheduled run can point them at the
tables it just wrote instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.labels import (ACCEPTED_PRODUCTS, CLEARING_CLASS_LABELS,
                                         CONFIDENCE_LABELS, DAYNIGHT_LABELS)
from terrapulse.operators.quality import (accepted_value_checks, not_null_checks,
                                          repeated_values, table_checks, union_all,
                                          unique_check)
from terrapulse.operators.validation import rule_counts
from terrapulse.plans import clearing, fires, prices, weather

# Columns declared never NULL, per produced table.
NOT_NULL = {
    "load_fire_detections": ["latitude", "longitude", "acq_date", "acq_time", "frp"],
    "stage_fires": ["fire_id", "acquired_date", "latitude", "longitude"],
    "fires_weekly": ["week_start", "fire_count"],
    "stage_clearing": ["deforestation_id", "deforestation_year", "state_code", "area_km2"],
    "clearing_annual": ["year", "state_code", "area_km2"],
    "stage_observations": ["observation_id", "station_code", "measure_date"],
    "climate_monthly": ["year_month", "state_code", "observation_count"],
    "stage_prices": ["price_id", "product", "reference_date", "state_code"],
    "prices_monthly": ["reference_month", "product", "state_code"],
}
# Columns declared unique, per produced table.
UNIQUE = {
    "stage_fires": ["fire_id"],
    "stage_clearing": ["deforestation_id"],
    "stage_observations": ["observation_id"],
    "stage_prices": ["price_id"],
    "fires_weekly": ["week_start"],
}
# Accepted value sets, per produced table and column.
ACCEPTED = {
    "load_fire_detections": {"confidence": list(CONFIDENCE_LABELS),
                             "daynight": list(DAYNIGHT_LABELS)},
    "stage_fires": {"detection_confidence": list(CONFIDENCE_LABELS.values()),
                    "day_or_night": list(DAYNIGHT_LABELS.values())},
    "stage_clearing": {"class_label": [*CLEARING_CLASS_LABELS.values(), "Outros"]},
    "stage_prices": {"product": list(ACCEPTED_PRODUCTS)},
    "prices_monthly": {"product": list(ACCEPTED_PRODUCTS)},
}


def _resolve(tables: Mapping[str, DataFrame | Callable[[], DataFrame]], name: str) -> DataFrame:
    t = tables[name]
    return t() if callable(t) else t


def not_null_report(tables) -> DataFrame:
    return union_all([not_null_checks(_resolve(tables, t), t, cols) for t, cols in NOT_NULL.items()])


def repeated_value_report(tables) -> DataFrame:
    return union_all([repeated_values(_resolve(tables, t), t, c)
                      for t, cols in UNIQUE.items() for c in cols])


def accepted_values_report(tables) -> DataFrame:
    return union_all([accepted_value_checks(_resolve(tables, t), t, acc)
                      for t, acc in ACCEPTED.items()])


def full_report(tables) -> DataFrame:
    """Every declared check: (table_name, column_name, check, failures, passed)."""
    parts = []
    for name in sorted(set(NOT_NULL) | set(ACCEPTED)):
        parts.append(table_checks(_resolve(tables, name), name, NOT_NULL.get(name, ()),
                                  ACCEPTED.get(name)))
    for name, cols in UNIQUE.items():
        df = _resolve(tables, name)
        parts.extend(unique_check(df, name, c) for c in cols)
    return union_all(parts)


def produced_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table that the job of this name produces, such as ``stage_fires``."""
    from terrapulse.plans import attribution, comparisons, fire_events, kpis
    for module in (fires, clearing, weather, prices, kpis, attribution, comparisons, fire_events):
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", None) == module.__name__ and "tables_dir" in signature(job).parameters:
            return job(spark, tables_dir)
    raise ValueError(f"no job produces a table named {name!r}")


def check_not_null(spark: SparkSession, tables_dir: str, table: str | None = None,
                   columns: Sequence[str] = ()) -> DataFrame:
    """Count NULLs in ``columns`` of one produced table; by default in all declared ones."""
    if table is None:
        return not_null_report(materialized_tables(spark, tables_dir))
    return not_null_checks(produced_table(spark, tables_dir, table), table, columns or NOT_NULL[table])


def check_unique(spark: SparkSession, tables_dir: str, table: str | None = None, column: str | None = None) -> DataFrame:
    """Repeated values in ``column`` of one produced table; by default in all declared ones."""
    if table is None:
        return repeated_value_report(materialized_tables(spark, tables_dir))
    columns = [column] if column else UNIQUE[table]
    produced = produced_table(spark, tables_dir, table)
    return union_all([repeated_values(produced, table, c) for c in columns])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_values_report(materialized_tables(spark, tables_dir))


def materialized_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every checked table, each raw table computed once.

    Raw tables are written once as Parquet under the session's shared
    checkpoint folder (lineage cut), so the checks that fan out from them read
    columnar files instead of re-running validation and merges once per check;
    staging and marts are cheap derivations of them.
    """
    from concurrent.futures import ThreadPoolExecutor

    from terrapulse.session import work_root
    from terrapulse.sources import landed
    from terrapulse.sources.warehouse import materialize
    root = work_root(spark, "quality")
    rows = landed.price_rows(spark, tables_dir)
    raw = {
        "fires": fires.load_fire_detections(spark, tables_dir),
        "clearing": clearing.load_clearing_features(spark, tables_dir),
        "observations": weather.load_weather_readings(spark, tables_dir),
        "prices": prices.merge_rows(prices.validate_parsed(prices.parse_rows(rows)),
                                    landed.price_fallbacks(spark, tables_dir), rows),
    }
    # The four raw tables are independent jobs; submitting them together lets
    # the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(raw)) as pool:
        futures = {k: pool.submit(materialize, df, f"{root}/{k}") for k, df in raw.items()}
        done = {k: f.result() for k, f in futures.items()}
    raw_fires = done["fires"]
    staged_fires = fires.stage(raw_fires)
    staged_clearing = clearing.stage(done["clearing"])
    staged_obs = weather.stage(done["observations"])
    staged_prices = prices.stage(done["prices"])
    return {
        "load_fire_detections": raw_fires,
        "stage_fires": staged_fires,
        "fires_weekly": fires.weekly_mart(staged_fires),
        "stage_clearing": staged_clearing,
        "clearing_annual": clearing.annual_mart(staged_clearing),
        "stage_observations": staged_obs,
        "climate_monthly": weather.climate_mart(staged_obs),
        "stage_prices": staged_prices,
        "prices_monthly": prices.monthly_mart(staged_prices),
    }


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_report(materialized_tables(spark, tables_dir))


# ---------------------------------------------------------------- quarantine

def quarantine_counts(validated: Mapping[str, DataFrame]) -> DataFrame:
    """(source, rule, rejected_rows) over the validated feeds."""
    return union_all([rule_counts(df, source) for source, df in validated.items()])


def validated_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from terrapulse.sources import landed
    return {
        "fires": fires.validate_lines(landed.fire_lines(spark, tables_dir)),
        "clearing": clearing.validate_features(landed.clearing_features(spark, tables_dir)),
        "stations": weather.validate_station_entries(landed.station_entries(spark, tables_dir)),
        "weather": weather.validate_reading_rows(landed.weather_rows(spark, tables_dir)),
        "prices": prices.validate_price_rows(spark, tables_dir),
    }


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_counts(validated_feeds(spark, tables_dir))


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("errors") > 0)


# Per raw table: columns never NULL, and columns or column groups never repeated.
RAW_RULES = {
    "load_fire_detections": (["record_id", "acq_date", "latitude", "longitude", "frp", "confidence", "daynight"],
                             [("record_id",), fires.FIRE_KEY]),
    "load_clearing_features": (["year", "state", "area_km2"], [clearing.CLEARING_KEY]),
    "load_station_catalog": (["station_code"], [("station_code",)]),
    "load_weather_readings": (["reading_id", "station_code", "measure_date"], [("reading_id",), weather.READING_KEY]),
    "load_price_workbooks": (["product", "reference_date", "state"], [prices.PRICE_KEY]),
}


def checked_columns(name: str) -> list[str]:
    """The columns that the rules of a raw table read."""
    not_null, keys = RAW_RULES[name]
    return list(dict.fromkeys([*not_null, *ACCEPTED.get(name, ()), *(c for key in keys for c in key)]))


def check_raw_table(df: DataFrame, name: str) -> DataFrame:
    """One row per rule declared for a raw table, with the rows checked and the failures.

    A repeated key counts once; keys with a NULL part are not compared.
    """
    not_null, keys = RAW_RULES[name]
    parts = [table_checks(df, name, not_null, ACCEPTED.get(name))]
    for key in keys:
        repeated = df.dropna(subset=list(key)).groupBy(*key).count().where("count > 1")
        parts.append(repeated.agg(F.count("*").alias("failures")).select(
            F.lit(name).alias("table_name"), F.lit(", ".join(key)).alias("column_name"),
            F.lit("unique").alias("check"), "failures", (F.col("failures") == 0).alias("passed")))
    return union_all(parts).select("table_name", "column_name", F.col("check").alias("check_name"),
                                   df.agg(F.count("*")).scalar().alias("checked_rows"), "failures", "passed")


def raw_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all raw tables against their rules, before anything is staged from them.

    The checked columns of each table are stored first. Every rule would otherwise
    read and sort the load's whole shuffle again.
    """
    from terrapulse.session import work_root
    from terrapulse.sources.warehouse import materialize
    loads = {"load_fire_detections": fires.load_fire_detections, "load_clearing_features": clearing.load_clearing_features,
             "load_station_catalog": weather.load_station_catalog, "load_weather_readings": weather.load_weather_readings,
             "load_price_workbooks": prices.load_price_workbooks}
    root = work_root(spark, "raw-checks")
    return union_all([check_raw_table(materialize(load(spark, tables_dir).select(*checked_columns(name)), f"{root}/{name}"), name)
                      for name, load in loads.items()])
