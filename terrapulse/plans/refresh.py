"""The weekly run: load every feed, audit, restage incrementally, rebuild the
marts, check quality and raise the fire alert.

All state lives in a warehouse folder; running again with the same landed
tables changes no raw or staged row (loads are idempotent and staging only takes
rows whose staged form changed), while marts and the KPI row are republished in
full. To read only new deliveries, see ``catch_up``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions import surrogate_key
from terrapulse.operators.incremental import incremental_stage
from terrapulse.plans import (attribution, audit, clearing, fires, kpis, loads, params, prices,
                              quality_checks, weather)
from terrapulse.session import work_root
from terrapulse.sources.warehouse import Warehouse


def restage(wh: Warehouse) -> dict[str, DataFrame]:
    """Incrementally refresh the four staged tables from the raw tables."""
    specs = {
        "stage/fires": (loads.read_raw_fires(wh), fires.stage, "fire_id", fires.FIRE_KEY, False),
        "stage/clearing": (wh.latest(loads.RAW_CLEARING), clearing.stage, "deforestation_id",
                           clearing.CLEARING_KEY, False),
        "stage/observations": (loads.read_raw_observations(wh), weather.stage, "observation_id",
                               weather.READING_KEY, False),
        "stage/prices": (wh.latest(loads.RAW_PRICES), prices.stage, "price_id",
                         prices.PRICE_KEY, True),
    }
    out = {}
    for name, (raw, stage, id_col, key, prune) in specs.items():
        def build_id(k=key):
            return surrogate_key(*[F.col(c) for c in k])
        staged = incremental_stage(raw, wh.latest(name), stage, id_col, build_id, prune)
        out[name] = wh.publish(name, staged)
    return out


def weekly_refresh(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                   as_of: date = params.REPORT_DATE,
                   generated_at: datetime = kpis.DEFAULT_GENERATED_AT) -> DataFrame:
    """Run the whole weekly pipeline; returns one row per table it produced.

    The warehouse defaults to a fresh folder under the session's checkpoint
    folder; pass the same root each week to keep the raw tables and staging.
    """
    wh = Warehouse(spark, warehouse_root or work_root(spark, "warehouse"))
    audit_rows = audit.load_all(spark, tables_dir, wh)
    staged = restage(wh)
    weekly = wh.publish("mart/fires_weekly", fires.weekly_mart(staged["stage/fires"]))
    annual = wh.publish("mart/clearing_annual", clearing.annual_mart(staged["stage/clearing"]))
    climate = wh.publish("mart/climate_monthly", weather.climate_mart(staged["stage/observations"]))
    monthly = wh.publish("mart/prices_monthly", prices.monthly_mart(staged["stage/prices"]))
    kpi = wh.publish("mart/kpis", kpis.snapshot(spark, weekly, annual, monthly, generated_at))
    raw_fires = loads.read_raw_fires(wh)
    report = wh.publish("quality/report", quality_checks.full_report({
        "load_fire_detections": raw_fires,
        "stage_fires": staged["stage/fires"],
        "fires_weekly": weekly,
        "stage_clearing": staged["stage/clearing"],
        "clearing_annual": annual,
        "stage_observations": staged["stage/observations"],
        "climate_monthly": climate,
        "stage_prices": staged["stage/prices"],
        "prices_monthly": monthly,
    }))
    stations = wh.latest(loads.RAW_STATIONS)
    attributed = attribution.attribute(fires.since(raw_fires, as_of, params.TRAILING_DAYS), stations,
                                       (*attribution.POINT_COLUMNS, "frp", "confidence"))
    alert = attribution.trailing_alert(attributed, as_of)
    raised = wh.read("log/alerts")
    if raised is not None:
        # A rerun of the same week raises nothing new.
        window = ["week_start", "week_end", "threshold"]
        alert = alert.join(raised.select(*window), window, "left_anti").select(*alert.columns)
    wh.append("log/alerts", alert)
    produced = {
        "mart/fires_weekly": weekly, "mart/clearing_annual": annual,
        "mart/climate_monthly": climate, "mart/prices_monthly": monthly, "mart/kpis": kpi,
        "quality/report": report, **staged,
    }
    summary = [(name, df.count()) for name, df in produced.items()]
    summary.append(("log/load_runs", audit_rows.count()))
    return spark.createDataFrame(summary, "table_name string, rows long").withColumn(
        "warehouse", F.lit(wh.root))
