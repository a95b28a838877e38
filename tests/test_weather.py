"""Weather jobs: sentinels, rejections, station merge, first write, climate mart."""

from __future__ import annotations

from datetime import date, datetime

from terrapulse.plans import weather

READING_SCHEMA = ("reading_id long, delivery string, landed_at timestamp, station_code string, "
                  "DT_MEDICAO string, TEM_MAX string, TEM_MIN string, TEM_INS string, "
                  "CHUVA string, UMD_MED string, VEN_VEL string")
STATION_SCHEMA = ("catalog_row_id long, delivery string, landed_at timestamp, CD_ESTACAO string, "
                  "DC_NOME string, SG_ESTADO string, VL_LATITUDE string, VL_LONGITUDE string, "
                  "VL_ALTITUDE string")


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_sentinels_and_rejections(spark):
    t = datetime(2024, 7, 1)
    df = readings(spark, [
        (1, "w1", t, "A1", "2024-06-01", "32.5", "", "-9999", "0.0", "-9999.0", "5.2"),
        (2, "w1", t, "A1", "2024-06-02", "30", "20", "25", "0", "101", "1"),
        (3, "w1", t, "A1", "2024-06-03", "56", "-25", "25", "-1", "50", "calm"),
        (4, "w1", t, "A1", "2024-02-30", "30", "20", "25", "32,1", "50", "1"),
    ])
    got = {r.reading_id: r for r in weather.validate_reading_rows(df).collect()}
    one = got[1]
    assert (one.temp_max_c, one.temp_min_c, one.temp_avg_c, one.precipitation_mm,
            one.humidity_pct, one.wind_speed_ms, one.errors) == (32.5, None, None, 0.0, None, 5.2, [])
    assert got[2].errors == ["humidity_pct"]
    assert got[3].errors == ["precipitation_mm", "wind_speed_ms"]
    assert got[4].errors == ["measure_date", "precipitation_mm"]


def test_station_merge_keeps_first_state_and_latest_name(spark):
    s1, s2 = datetime(2022, 1, 3), datetime(2023, 1, 2)
    entries = spark.createDataFrame([
        (1, "cat1", s1, "A1", "Old", " go ", "-16.0", "-49.0", "0"),
        (2, "cat1", s1, "A2", None, "DF", "", "-47.9", ""),
        (3, "cat1", s1, "A3", "Far", "AM", "-3.0", "-60.0", "10"),
        (4, "cat2", s2, "A1", "New", "MT", "-16.5", "-49.5", "800"),
        (5, "cat2", s2, "A1", "Newer", "MT", "-16.6", "-49.6", "801"),
        (6, "cat2", s2, "A4", "Bad", "GO", "x", "-49.0", "1"),
    ], STATION_SCHEMA)
    validated = weather.validate_station_entries(entries)
    errors = {r.catalog_row_id: r.errors for r in validated.collect()}
    assert errors[6] == ["latitude"] and errors[2] == []
    merged = {r.station_code: tuple(r)[1:] for r in weather.merge_snapshots(validated).collect()}
    assert merged == {"A1": ("Newer", "GO", -16.6, -49.6, 0.0, "T"),
                      "A2": ("", "DF", 0.0, -47.9, None, "T")}
    again = weather.merge_snapshots(validated.unionByName(validated))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, weather.merge_snapshots(validated).collect()))


def test_first_write_per_station_day(spark):
    stations = spark.createDataFrame([("A1", "GO")], "station_code string, state string")
    df = readings(spark, [
        (1, "w1", datetime(2024, 7, 1), "A1", "2024-06-01", "30", "20", "25", "0", "50", "1"),
        (2, "w2", datetime(2024, 7, 8), "A1", "2024-06-01", "31", "20", "25", "0", "50", "1"),
        (3, "w2", datetime(2024, 7, 8), "ZZ", "2024-06-01", "31", "20", "25", "0", "50", "1"),
    ])
    raw = weather.load_readings(weather.validate_reading_rows(df), stations).collect()
    assert [(r.reading_id, r.state, r.temp_max_c) for r in raw] == [(1, "GO", 30.0)]
    counts = {r.delivery: (r.readings, r.unknown_station, r.repeats, r.loaded)
              for r in weather.delivery_counts(weather.validate_reading_rows(df), stations).collect()}
    assert counts == {"w1": (1, 0, 0, 1), "w2": (2, 1, 1, 0)}


def _mart(spark, rows):
    staged = spark.createDataFrame(
        rows, "station_code string, measure_date date, state_code string, temp_max_c double, "
              "temp_min_c double, temp_avg_c double, precipitation_mm double, "
              "humidity_pct double, wind_speed_ms double")
    return weather.climate_mart(staged).collect()


def test_dry_days_count_station_days_and_drought_flag(spark):
    d = date(2024, 8, 1)
    rows = _mart(spark, [("A1", d, "GO", 35.04, None, None, 0.0, 39.0, None),
                         ("A2", d, "GO", 35.04, None, None, None, 39.0, None)])
    r = rows[0]
    assert (r.station_count, r.dry_days_count, r.avg_temp_max_c, r.drought_risk_flag) == (2, 2, 35.0, 1)
    no_humidity = _mart(spark, [("A1", d, "GO", 35.04, None, None, None, None, None)])
    assert no_humidity[0].drought_risk_flag == 0
    assert _mart(spark, [("A1", d, None, 30.0, None, None, 1.0, 50.0, 1.0)]) == []


def test_staging_nulls_implausible_measures(spark):
    raw = spark.createDataFrame(
        [(1, "A1", date(2024, 6, 1), "go", 56.0, -25.0, 20.0, -1.0, 101.0, -0.5, datetime(2024, 7, 1))],
        "reading_id long, station_code string, measure_date date, state string, "
        "temp_max_c double, temp_min_c double, temp_avg_c double, precipitation_mm double, "
        "humidity_pct double, wind_speed_ms double, ingested_at timestamp")
    r = weather.stage(raw).first()
    assert (r.state_code, r.temp_max_c, r.temp_min_c, r.temp_avg_c, r.precipitation_mm,
            r.humidity_pct, r.wind_speed_ms) == ("GO", None, None, 20.0, None, None, None)


def test_listing_parameters_are_checked(spark, sf001):
    mart = weather.climate_monthly(spark, sf001)
    for bad in ({"month": 13}, {"limit": 1001}):
        try:
            weather.listing(mart, **bad)
        except ValueError:
            continue
        raise AssertionError(f"{bad} must be refused")
    assert weather.series(mart, state="go").count() == 0


def test_cap_keeps_the_smallest_station_codes(spark, sf001):
    from pyspark.sql import functions as F
    capped = weather.cap_stations(spark, sf001, n=2)
    stations = sorted(r.station_code for r in weather.load_station_catalog(spark, sf001).collect())
    kept = {r.station_code for r in capped.select("station_code").distinct().collect()}
    assert kept <= set(stations[:2])
    full = weather.load_weather_readings(spark, sf001).where(F.col("station_code").isin(stations[:2]))
    assert capped.exceptAll(full).count() == 0 and full.exceptAll(capped).count() == 0
    try:
        weather.cap_stations(spark, sf001, n=0)
    except ValueError:
        pass
    else:
        raise AssertionError("n must be positive")
