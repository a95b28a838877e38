"""Weekly runs that take only new deliveries end where a full rebuild ends."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from terrapulse.plans import catch_up, clearing, fires, loads, prices, weather
from terrapulse.sources import landed
from terrapulse.sources.warehouse import Warehouse


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_run_time(spark):
    times = [datetime(2024, 9, 9, 9), datetime(2024, 9, 9, 9, 0, 0, 1), datetime(2024, 9, 16, 8, 59), datetime(2024, 9, 15)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp").select(
        F.date_format(catch_up.run_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()
    assert [r[0] for r in rows] == ["2024-09-09 09:00:00.000000"] + ["2024-09-16 09:00:00.000000"] * 3


@pytest.fixture(scope="module")
def steps(spark, sf0001):
    """A warehouse that caught up in four calls, and their reports."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="terrapulse-test-"))
    untils = [datetime(2022, 8, 1, 9), datetime(2023, 3, 6, 9), datetime(2024, 9, 2, 9), None]
    return wh, [catch_up.catch_up(spark, sf0001, wh, until, end_year=2024) for until in untils]


def test_tables_equal_a_full_rebuild(spark, sf0001, steps):
    wh, _ = steps
    no_fallbacks = landed.price_fallbacks(spark, sf0001).limit(0)
    sheets = landed.price_rows(spark, sf0001)
    raw_prices = prices.merge_rows(prices.validate_parsed(prices.parse_rows(sheets)), no_fallbacks, sheets)
    raw_clearing = clearing.load_clearing_features(spark, sf0001, 2010, 2024)
    assert _same(loads.read_raw_fires(wh), fires.load_fire_detections(spark, sf0001))
    assert _same(loads.read_raw_observations(wh), weather.load_weather_readings(spark, sf0001))
    assert _same(wh.read(catch_up.RAW_CLEARING).select(raw_clearing.columns), raw_clearing)
    assert _same(wh.read(catch_up.RAW_PRICES).drop("month"), raw_prices)
    assert _same(wh.read("stage/fires_by_month").drop("month"), fires.stage_fires(spark, sf0001))
    assert _same(wh.read("stage/prices_by_month").where("has_price").drop("month", "has_price"), prices.stage(raw_prices))
    assert _same(wh.latest("mart/fires_weekly"), fires.fires_weekly(spark, sf0001))
    assert _same(wh.latest("mart/climate_monthly"), weather.climate_monthly(spark, sf0001))
    assert _same(wh.latest("mart/prices_monthly"), prices.monthly_mart(prices.stage(raw_prices)))
    assert _same(wh.latest("mart/clearing_annual"), clearing.annual_mart(clearing.stage(raw_clearing)))


def test_report_does_not_depend_on_how_runs_are_grouped(spark, sf0001, steps):
    wh, reports = steps
    stepped = reports[0].union(reports[1]).union(reports[2]).union(reports[3])
    assert _same(stepped, catch_up.replay_weekly_runs(spark, sf0001))
    added = dict(stepped.groupBy("source").agg(F.sum("added")).collect())
    assert added == {"fires": loads.read_raw_fires(wh).count(), "weather": loads.read_raw_observations(wh).count(),
                     "clearing": wh.read(catch_up.RAW_CLEARING).count(), "prices": wh.read(catch_up.RAW_PRICES).count()}


def test_a_repeated_run_changes_nothing(spark, sf0001, steps):
    wh, _ = steps
    versions = wh.versions("mart/fires_weekly")
    assert catch_up.catch_up(spark, sf0001, wh).count() == 0
    assert wh.versions("mart/fires_weekly") == versions


def test_changes_within_one_run_do_not_count(spark, sf0001, tmp_path):
    tables = str(tmp_path)
    for name in (landed.FIRE_DETECTIONS, landed.STATION_CATALOG, landed.WEATHER_READINGS):
        landed.read_table(spark, sf0001, name).limit(0).write.parquet(landed.table_path(tables, name))
    # Made up for the test: an area and a price that change, and change back, in three weeks.
    weeks = [datetime(2022, 3, 8), datetime(2022, 3, 15), datetime(2022, 3, 16), datetime(2022, 3, 22)]
    values = ["10", "20", "10", "30"]
    spark.createDataFrame([(i, f"r{i}", week, ("2020", "GO", value, "A"), "") for i, (week, value) in enumerate(zip(weeks, values))],
                          "feature_id long, delivery string, landed_at timestamp, properties struct<year:string, state:string, "
                          "area_km:string, municipality:string>, geometry string").write.parquet(landed.table_path(tables, "clearing_features"))
    values[3] = ""
    spark.createDataFrame([(i, "s.xlsx", "soja", week, 2, ["uf", "data", "preco"], ["GO", "2021-05-07", value])
                           for i, (week, value) in enumerate(zip(weeks, values))],
                          "sheet_row_id long, workbook string, product_label string, landed_at timestamp, row_no int, "
                          "header array<string>, cells array<string>").write.parquet(landed.table_path(tables, "price_sheet_rows"))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    found = [r for until in (datetime(2022, 3, 14, 9), None) for r in catch_up.catch_up(spark, tables, wh, until).selectExpr(
        "date_format(run_at, 'yyyy-MM-dd')", "source", "string(period)", "added", "changed").collect()]
    assert sorted(map(tuple, found)) == [
        ("2022-03-14", "clearing", "2020-01-01", 1, 0), ("2022-03-14", "prices", "2021-05-01", 1, 0),
        ("2022-03-28", "clearing", "2020-01-01", 0, 1), ("2022-03-28", "prices", "2021-05-01", 0, 1)]
    assert wh.latest("mart/prices_monthly").count() == 0
