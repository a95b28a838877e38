"""Loads recover from failed and empty writes and lose no late or unusual input."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from builders import fire_lines, ts
from terrapulse.functions import canonical_state, exact_sum, pct_change
from terrapulse.operators.incremental import incremental_stage
from terrapulse.plans import analysis, kpis, loads
from terrapulse.sources.warehouse import Warehouse


def test_load_succeeds_after_a_first_batch_without_valid_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    bad = fire_lines(spark, [(1, "a.csv", ts(8), 2, {"latitude": "x"})])
    good = fire_lines(spark, [(2, "b.csv", ts(9), 2, {})])
    assert loads.load_fire_batch(wh, bad).records_loaded == 0
    assert loads.load_fire_batch(wh, good).records_loaded == 1
    assert loads.load_fire_batch(wh, good).records_loaded == 0
    assert loads.read_raw_fires(wh).count() == 1


def test_publish_succeeds_after_a_failed_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.publish("t", spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        wh.publish("t", spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("int").alias("id")))
    assert wh.latest("t").count() == 2
    assert wh.publish("t", spark.range(3)).count() == 3
    assert wh.latest("t").count() == 3


def test_staging_finds_rows_that_came_later_with_an_old_stamp(spark):
    schema = "k string, ingested_at timestamp"
    first = [("a", ts(8))]
    later = [*first, ("same stamp", ts(8)), ("older stamp", ts(1))]

    def stage(raw):
        return raw.select(F.col("k").alias("id"), "ingested_at")

    staged = stage(spark.createDataFrame(first, schema))
    raw = spark.createDataFrame(later, schema)
    got = incremental_stage(raw, staged, stage, "id", lambda: F.col("k"))
    assert sorted(got.collect()) == sorted(stage(raw).collect())


def test_percent_change_is_rounded_once(spark):
    df = spark.createDataFrame([(13335.04, 10000.03), (100125.0, 100000.0), (50.0, 100.0), (1.0, 0.0)], "c double, p double")
    assert [r[0] for r in df.select(pct_change(F.col("c"), F.col("p"))).collect()] == [33.3, 0.1, -50.0, None]


def test_huge_measure_does_not_fail_a_sum(spark):
    df = spark.createDataFrame([(1e25,), (2.5,)], "x double")
    assert df.agg(exact_sum(F.col("x"), 2)).first()[0] == 1e25


def test_combining_accents_and_composed_ones_are_equal(spark):
    df = spark.createDataFrame([("S\u00e3o Paulo",), ("Sa\u0303o Paulo",), ("GOIA\u0301S",)], "s string")
    assert [r[0] for r in df.select(canonical_state(F.col("s"))).collect()] == ["SP", "SP", "GO"]


def test_constant_price_has_no_correlation(spark):
    prices = spark.createDataFrame([("soja", 2018 + y, "GO", 58.3) for y in range(6) for _ in range(y + 1)],
                                   "product string, year int, state_code string, avg_price_per_sack_brl double")
    annual = spark.createDataFrame([(2018 + y, "GO", 10.0 * y) for y in range(6)],
                                   "year int, state_code string, area_km2 double")
    assert tuple(analysis.price_clearing(prices, annual).first())[:3] == ("soja", 6, None)


def test_snapshot_time_is_taken_as_given(spark, sf0001):
    given = datetime(2024, 9, 10, 0, 0)
    assert kpis.kpi_snapshot(spark, sf0001, given).first().generated_at == given
