"""The weekly weather load, run twice and on single readings."""

from __future__ import annotations

from datetime import date

from terrapulse.plans import audit, loads, weather, weather_top_up
from terrapulse.sources import landed
from terrapulse.sources.warehouse import Warehouse

AS_OF = date(2024, 9, 10)


def test_top_up_adds_what_the_window_lacks_once(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    found = weather_top_up.weekly_weather_topup(spark, sf001, AS_OF, warehouse_root=wh.root)
    assert found.count() > 0
    stored = loads.read_raw_observations(wh).count()
    quarantined = wh.read("quarantine/weather").count()
    again = weather_top_up.top_up(wh, landed.weather_rows(spark, sf001), weather.load_station_catalog(spark, sf001), AS_OF)
    assert again.count() == 0
    assert loads.read_raw_observations(wh).count() == stored
    assert wh.read("quarantine/weather").count() == quarantined
    assert sorted(r.records_loaded for r in wh.read(audit.RUN_LOG).collect()) == [0, found.count()]


def test_top_up_of_an_empty_table_and_outside_dates(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "d", None, "S", "2024-09-02", "1"), (2, "d", None, "S", "2024-09-03", "x"),
                                  (3, "d", None, "S", "2024-08-03", "x"), (4, "d", None, "S", "2024-08-02", "1")],
                                 "reading_id long, delivery string, landed_at timestamp, station_code string, DT_MEDICAO string, TEM_MAX string")
    rows = rows.selectExpr("reading_id", "delivery", "timestamp'2024-09-09' landed_at", "station_code", "DT_MEDICAO", "TEM_MAX",
                           *[f"'1' {f}" for f in landed.WEATHER_FIELDS[2:]])
    stations = spark.createDataFrame([("S", "GO")], "station_code string, state string")
    found = weather_top_up.top_up(wh, rows, stations, AS_OF).collect()
    assert [r.reading_id for r in found] == [1]
    assert [r.reading_id for r in wh.read("quarantine/weather").collect()] == [3]
