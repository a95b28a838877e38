"""Cross-feed correlations: heat against fire activity, crop prices against clearing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions import exact, month_start, pearson
from terrapulse.plans import clearing, fires, prices, weather


def heat_fire(climate: DataFrame, staged_fires: DataFrame) -> DataFrame:
    """One row: n months paired and the Pearson r of mean max temperature vs fire count.

    x is the mean over states of the month's rounded avg_temp_max_c; y the
    month's staged detections. Months need both a non-null x and a detection.
    """
    x = (climate.groupBy("year_month")
         .agg(F.avg(exact(F.col("avg_temp_max_c"))).cast("double").alias("x"))
         .where(F.col("x").isNotNull()))
    y = (staged_fires.groupBy(month_start(F.col("acquired_date")).alias("year_month"))
         .agg(F.count(F.lit(1)).cast("double").alias("y")))
    pairs = x.join(y, "year_month", "inner")
    return pairs.agg(F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))


def heat_fire_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heat_fire(weather.climate_monthly(spark, tables_dir),
                     fires.raw_columns(spark, tables_dir, ()).withColumnRenamed("acq_date", "acquired_date"))


def price_clearing(monthly_prices: DataFrame, annual: DataFrame) -> DataFrame:
    """Per product: pairs of yearly mean sack price and cleared area by (year, state)."""
    x = (monthly_prices.groupBy("product", "year", "state_code")
         .agg(F.avg(exact(F.col("avg_price_per_sack_brl"))).cast("double").alias("x")))
    y = (annual.where(F.col("state_code") != clearing.REGION_TOTAL)
         .select("year", "state_code", F.col("area_km2").alias("y")))
    paired = x.join(y, ["year", "state_code"], "left")
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    px = F.when(ok, F.col("x"))
    py = F.when(ok, F.col("y"))
    return paired.groupBy("product").agg(F.count_if(ok).alias("n"), pearson(px, py).alias("r"))


def price_clearing_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_clearing(prices.prices_monthly(spark, tables_dir),
                          clearing.clearing_annual(spark, tables_dir))
