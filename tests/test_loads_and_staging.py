"""Persisted loads and incremental staging: replays change nothing, corrections
reach staging, and incremental staging equals a full rebuild."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from builders import fire_lines, ts
from terrapulse.functions import surrogate_key
from terrapulse.operators.incremental import incremental_stage
from terrapulse.plans import clearing, fires, loads, prices
from terrapulse.sources.warehouse import Warehouse

FEATURE_SCHEMA = ("feature_id long, delivery string, landed_at timestamp, "
                  "properties struct<year:string, state:string, area_km:string, municipality:string>")
ROW_SCHEMA = ("sheet_row_id long, workbook string, product_label string, landed_at timestamp, "
              "row_no int, header array<string>, cells array<string>")


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="terrapulse-test-"))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fire_delivery_loaded_twice_adds_nothing(spark):
    wh = _warehouse(spark)
    batch = fire_lines(spark, [(1, "a.csv", ts(1), 2, {}), (2, "a.csv", ts(1), 3, {"frp": "x"}),
                               (3, "a.csv", ts(1), 4, {"acq_time": "1722"})])
    first = loads.load_fire_batch(wh, batch)
    second = loads.load_fire_batch(wh, batch)
    assert (first.records_loaded, first.rejected) == (2, 1)
    assert (second.records_loaded, second.rejected) == (0, 0)
    assert loads.read_raw_fires(wh).count() == 2
    assert wh.read("quarantine/fires").count() == 1


def test_an_append_adds_one_file_to_a_small_partition(spark):
    wh = _warehouse(spark)
    rows = spark.range(0, 1000, 1, 8).select("id", F.lit(1).alias("month"))
    assert loads._append_new(wh, "raw/rows", rows, ("id",), "month") == 1000
    assert len(wh.read("raw/rows").inputFiles()) == 1


def test_runs_in_any_grouping_equal_one_load(spark):
    lines = fire_lines(spark, [(i, f"d{i % 3}.csv", ts(1 + i % 3), i, {"acq_time": str(100 + i % 5)})
                               for i in range(12)])
    wh = _warehouse(spark)
    for day in (1, 2, 3):
        loads.load_fire_batch(wh, lines.where(F.dayofmonth("landed_at") == day))
    batch = fires.load_raw(fires.validate_lines(lines))
    assert _same(loads.read_raw_fires(wh), batch)


def test_clearing_correction_reaches_staging_incrementally(spark):
    wh = _warehouse(spark)
    t1, t2 = datetime(2021, 11, 20), datetime(2022, 3, 15)
    release = spark.createDataFrame([(1, "r.geojson", t1, ("2020", "GO", "1.5", "A")),
                                     (2, "r.geojson", t1, ("2020", "GO", "2.5", "A")),
                                     (3, "r.geojson", t1, ("2020", "MT", "3.0", "B"))], FEATURE_SCHEMA)
    revision = spark.createDataFrame([(4, "r_rev1.geojson", t2, ("2020", "MT", "3.5", "B"))],
                                     FEATURE_SCHEMA)

    def restage():
        raw = wh.latest(loads.RAW_CLEARING)
        staged = incremental_stage(raw, wh.latest("stage/clearing"), clearing.stage,
                                   "deforestation_id",
                                   lambda: surrogate_key(*[F.col(c) for c in clearing.CLEARING_KEY]))
        return wh.publish("stage/clearing", staged)

    loads.load_clearing_batch(wh, release)
    restage()
    loads.load_clearing_batch(wh, release)
    assert restage().where(F.col("ingested_at") > t1).count() == 0
    loads.load_clearing_batch(wh, revision)
    staged = restage()
    assert _same(staged, clearing.stage(wh.latest(loads.RAW_CLEARING)))
    areas = {r.state_code: float(r.area_km2) for r in staged.collect()}
    assert areas == {"GO": 4.0, "MT": 3.5}


def test_price_corrected_to_null_leaves_staging(spark):
    wh = _warehouse(spark)
    hdr = ["uf", "data", "preco"]
    t1, t2 = datetime(2024, 1, 10), datetime(2024, 2, 10)
    first = spark.createDataFrame([(1, "s.xlsx", "soja", t1, 2, hdr, ["GO", "2024-01-01", "100"]),
                                   (2, "s.xlsx", "soja", t1, 3, hdr, ["MT", "2024-01-01", "90"])],
                                  ROW_SCHEMA)
    fix = spark.createDataFrame([(3, "s.xlsx", "soja", t2, 2, hdr, ["GO", "2024-01-01", ""])],
                                ROW_SCHEMA)
    fallbacks = spark.createDataFrame([], "fallback_id long, product string, reference_date date, "
                                          "state string, price_per_sack double, unit string")

    def restage():
        staged = incremental_stage(wh.latest(loads.RAW_PRICES), wh.latest("stage/prices"),
                                   prices.stage, "price_id",
                                   lambda: surrogate_key(*[F.col(c) for c in prices.PRICE_KEY]),
                                   keep_only_raw_keys=True)
        return wh.publish("stage/prices", staged)

    loads.load_price_batch(wh, first, fallbacks)
    assert restage().count() == 2
    loads.load_price_batch(wh, fix, fallbacks)
    staged = restage()
    assert [r.state_code for r in staged.collect()] == ["MT"]
    assert _same(staged, prices.stage(wh.latest(loads.RAW_PRICES)))


def test_empty_staging_takes_everything(spark):
    raw = spark.createDataFrame([(2020, "GO", "A", 1.0, "Cerrado", "d", datetime(2021, 1, 1))],
                                "year int, state string, municipality string, area_km2 double, "
                                "biome string, class_name string, ingested_at timestamp")
    empty = clearing.stage(raw).limit(0)
    staged = incremental_stage(raw, empty, clearing.stage, "deforestation_id",
                               lambda: surrogate_key(*[F.col(c) for c in clearing.CLEARING_KEY]))
    assert staged.count() == 1


def test_value_corrected_under_the_same_stamp_is_staged(spark):
    at = datetime(2022, 3, 15)
    raw = "year int, state string, municipality string, area_km2 double, biome string, class_name string, ingested_at timestamp"
    before = spark.createDataFrame([(2020, "GO", "A", 10.0, "Cerrado", "d", at), (2020, "MT", "B", 1.0, "Cerrado", "d", at)], raw)
    after = before.replace(10.0, 20.0)
    staged = incremental_stage(after, clearing.stage(before), clearing.stage, "deforestation_id",
                               lambda: surrogate_key(*[F.col(c) for c in clearing.CLEARING_KEY]))
    assert _same(staged, clearing.stage(after))


def test_values_beyond_the_columns_stop_nothing(spark):
    at = datetime(2022, 3, 15)
    features = spark.createDataFrame([(1, "r", at, ("2020", "GO", "1e9", "A")), (2, "r", at, ("2020", "MT", "2", "B"))],
                                     FEATURE_SCHEMA)
    staged = clearing.stage(clearing.merge_releases(clearing.validate_features(features)))
    assert {r.state_code: r.area_km2 for r in staged.collect()} == {"GO": None, "MT": 2}
    header = ["uf", "data", "preco"]
    rows = spark.createDataFrame([(1, "s.xlsx", "soja", at, 2, header, ["GO", "2024-01-01", "1000000000"])], ROW_SCHEMA)
    fallbacks = spark.createDataFrame([], "fallback_id long, product string, reference_date date, "
                                          "state string, price_per_sack double, unit string")
    merged = prices.merge_rows(prices.validate_parsed(prices.parse_rows(rows)), fallbacks, rows)
    assert [(r.price_per_sack_brl, r.price_per_ton_brl) for r in prices.stage(merged).collect()] == [(None, None)]


def test_weekly_power_of_extreme_detections(spark):
    lines = fire_lines(spark, [(1, "a.csv", ts(1), 2, {"frp": "5"}), (2, "a.csv", ts(1), 3, {"frp": "1e25", "acq_time": "1722"})])
    week = fires.weekly_mart(fires.stage(fires.load_raw(fires.validate_lines(lines)))).first()
    assert (week.max_frp_mw, week.total_frp_mw, week.avg_frp_mw) == (1e25, 1e25, 5e24)
