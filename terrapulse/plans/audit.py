"""Run log: one audit row per source per load run.

A failing source is logged with status ``error``, zero records and its
message; the other sources still run.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from terrapulse.plans import loads
from terrapulse.session import work_root
from terrapulse.sources import landed
from terrapulse.sources.warehouse import Warehouse

AUDIT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("records_loaded", T.LongType(), True),
    T.StructField("rejected", T.LongType(), True),
    T.StructField("error_msg", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
])
RUN_LOG = "log/load_runs"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def run_sources(spark: SparkSession, steps: list[tuple[str, Callable[[], loads.LoadResult]]]) -> DataFrame:
    """Run each source's load in turn and return the audit rows (one per source)."""
    rows = []
    for source, step in steps:
        started = _now()
        try:
            result = step()
            rows.append((source, "success", result.records_loaded, result.rejected, None,
                         started, _now()))
        except Exception as exc:  # a failed source is logged; the others still run
            rows.append((source, "error", 0, None, str(exc), started, _now()))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def load_all(spark: SparkSession, tables_dir: str, wh: Warehouse) -> DataFrame:
    """Load every landed table into the warehouse's raw tables; returns audit rows."""
    steps = [
        ("fires", lambda: loads.load_fire_batch(wh, landed.fire_lines(spark, tables_dir))),
        ("clearing", lambda: loads.load_clearing_batch(wh, landed.clearing_features(spark, tables_dir))),
        ("stations", lambda: loads.load_station_batch(wh, landed.station_entries(spark, tables_dir))),
        ("weather", lambda: loads.load_weather_batch(
            wh, landed.weather_rows(spark, tables_dir), wh.latest(loads.RAW_STATIONS))),
        ("prices", lambda: loads.load_price_batch(wh, landed.price_rows(spark, tables_dir),
                                                  landed.price_fallbacks(spark, tables_dir))),
    ]
    audit = run_sources(spark, steps)
    wh.append(RUN_LOG, audit)
    return audit


def load_audit(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the whole of each table into empty raw tables and return the run's audit rows."""
    wh = Warehouse(spark, warehouse_root or work_root(spark, "load-audit"))
    return load_all(spark, tables_dir, wh)
