"""Headline indicators and their trend bands.

The snapshot combines independent "latest row" reads: the newest fire week,
the newest region clearing year, and one read of both Goiás price series. Each
is a global aggregate (``max_by`` over its period), so it is exactly one row;
the rows are stacked and collapsed rather than joined, and the snapshot exists
only when the fire and clearing reads found something.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions import pct_change
from terrapulse.plans import clearing, fires, params, prices

KPI_COLUMNS = ("latest_fire_week", "latest_week_fires", "prev_week_fire_count", "fires_wow_pct",
               "fire_alert_active", "latest_week_total_frp", "latest_deforestation_year",
               "latest_year_deforestation_km2", "prev_year_deforestation_km2",
               "deforestation_yoy_pct", "soja_price_brl_sc", "soja_mom_pct",
               "milho_price_brl_sc", "milho_mom_pct", "generated_at")
# Snapshot time used when the caller gives none, so reruns are reproducible.
DEFAULT_GENERATED_AT = datetime(2024, 9, 10, 0, 0, 0)


def _latest(df: DataFrame, period: str, columns, name: str) -> DataFrame:
    packed = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(period))
    return df.agg(packed.alias(name))


def snapshot(spark: SparkSession, weekly: DataFrame, annual: DataFrame, monthly: DataFrame,
             generated_at: datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    fire = _latest(weekly, "week_start",
                   ["week_start", "fire_count", "prev_week_fire_count", "wow_change_pct",
                    "alert_threshold_exceeded", "total_frp_mw"], "f")
    region = _latest(annual.where(F.col("state_code") == clearing.REGION_TOTAL), "year",
                     ["year", "area_km2", "prev_year_area_km2"], "c")
    go = monthly.where((F.col("state_code") == "GO") & F.col("product").isin("soja", "milho"))
    price = F.struct("avg_price_per_sack_brl", "mom_change_pct")
    month = F.col("reference_month")
    both = go.agg(F.max_by(price, F.when(F.col("product") == "soja", month)).alias("s"),
                  F.max_by(price, F.when(F.col("product") == "milho", month)).alias("m"))
    # Each read is one row; stacking them and taking the one non-NULL value per
    # column combines them without a join, and their stages run side by side.
    parts = [fire, region, both]
    fields = [(c, f.schema[c].dataType) for f in parts for c in f.columns]

    def widen(frame: DataFrame) -> DataFrame:
        return frame.select(*[F.col(c) if c in frame.columns else F.lit(None).cast(t).alias(c)
                              for c, t in fields])

    stacked = widen(fire).unionByName(widen(region)).unionByName(widen(both))
    row = stacked.agg(*[F.max(c).alias(c) for c, _ in fields])
    return row.where(F.col("f").isNotNull() & F.col("c").isNotNull()).select(
        F.col("f.week_start").alias("latest_fire_week"),
        F.col("f.fire_count").alias("latest_week_fires"),
        F.col("f.prev_week_fire_count").alias("prev_week_fire_count"),
        F.col("f.wow_change_pct").alias("fires_wow_pct"),
        F.col("f.alert_threshold_exceeded").alias("fire_alert_active"),
        F.col("f.total_frp_mw").alias("latest_week_total_frp"),
        F.col("c.year").alias("latest_deforestation_year"),
        F.col("c.area_km2").alias("latest_year_deforestation_km2"),
        F.col("c.prev_year_area_km2").alias("prev_year_deforestation_km2"),
        pct_change(F.col("c.area_km2"), F.col("c.prev_year_area_km2"))
        .alias("deforestation_yoy_pct"),
        F.col("s.avg_price_per_sack_brl").alias("soja_price_brl_sc"),
        F.col("s.mom_change_pct").alias("soja_mom_pct"),
        F.col("m.avg_price_per_sack_brl").alias("milho_price_brl_sc"),
        F.col("m.mom_change_pct").alias("milho_mom_pct"),
        F.lit(generated_at.isoformat(" ")).cast("timestamp_ntz").alias("generated_at"))


def kpi_snapshot(spark: SparkSession, tables_dir: str,
                 generated_at: datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    return snapshot(spark, fires.fires_weekly(spark, tables_dir),
                    clearing.clearing_annual(spark, tables_dir),
                    prices.prices_monthly(spark, tables_dir), generated_at)


def band(change: Column, rising_above: float, falling_below: float) -> Column:
    """rising / falling / steady for a percent change, NULL read as 0."""
    c = F.coalesce(change, F.lit(0.0))
    return (F.when(c > rising_above, F.lit("rising"))
             .when(c < falling_below, F.lit("falling"))
             .otherwise(F.lit("steady")))


def trend_bands(kpis: DataFrame, yardstick_km2: float = params.YARDSTICK_KM2) -> DataFrame:
    yoy = F.coalesce(F.col("deforestation_yoy_pct"), F.lit(0.0))
    return kpis.select(
        band(F.col("fires_wow_pct"), 10.0, -5.0).alias("fires_trend"),
        F.when(yoy > 0, F.lit("rising")).otherwise(F.lit("falling")).alias("clearing_trend"),
        band(F.col("soja_mom_pct"), 5.0, -5.0).alias("soja_trend"),
        band(F.col("milho_mom_pct"), 5.0, -5.0).alias("milho_trend"),
        (F.col("latest_year_deforestation_km2") / F.lit(yardstick_km2))
        .alias("clearing_vs_yardstick"))


def kpi_trend_bands(spark: SparkSession, tables_dir: str,
                    yardstick_km2: float = params.YARDSTICK_KM2) -> DataFrame:
    return trend_bands(kpi_snapshot(spark, tables_dir), yardstick_km2)
