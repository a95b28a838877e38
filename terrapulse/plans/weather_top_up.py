"""The weekly weather load: fill gaps in the trailing window of station-days.

The feed publishes a day about a week late and stations report with further
delay, so each run looks again at the last weeks and adds what is missing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.plans import audit, loads, params, weather
from terrapulse.session import work_root
from terrapulse.sources import landed
from terrapulse.sources.warehouse import Warehouse

FEED_LAG = 8     # days until the feed holds a day's readings
DAYS_BACK = 30   # the window reaches back so many days
RUN_INTERVAL = 7


def _landed_by(day: date) -> Column:
    """Whether a row had landed by the end of a day in UTC, in any session time zone."""
    return F.col("landed_at") < F.lit(f"{day + timedelta(1)} 00:00:00+00:00").cast("timestamp")


def top_up(wh: Warehouse, readings: DataFrame, stations: DataFrame, as_of: date,
           days_back: int = DAYS_BACK) -> DataFrame:
    """Add the window's missing station-days to the raw table and return them.

    Stored station-days never change, and a second run for the same date adds
    nothing. Every run leaves one audit row, failed ones included.
    """
    if days_back < 0:
        raise ValueError("days_back must not be negative")
    last = as_of - timedelta(FEED_LAG)
    added = []

    def step() -> loads.LoadResult:
        result, rows = loads.top_up_weather(wh, readings.where(_landed_by(as_of)), stations,
                                            last - timedelta(days_back), last)
        added.append(rows)
        return result

    log = audit.run_sources(wh.spark, [("weather", step)])
    wh.append(audit.RUN_LOG, log)
    if not added:
        raise RuntimeError(f"weather load failed: {log.first().error_msg}")
    return added[0]


def weekly_weather_topup(spark: SparkSession, tables_dir: str, as_of: date = params.REPORT_DATE,
                         days_back: int = DAYS_BACK, warehouse_root: str | None = None) -> DataFrame:
    """Station-days that the run of ``as_of`` adds to a table loaded up to the week before."""
    wh = Warehouse(spark, warehouse_root or work_root(spark, "weather-top-up"))
    readings = landed.weather_rows(spark, tables_dir)
    stations = weather.load_station_catalog(spark, tables_dir)
    loads.load_weather_batch(wh, readings.where(_landed_by(as_of - timedelta(RUN_INTERVAL))), stations)
    return top_up(wh, readings, stations, as_of, days_back)
