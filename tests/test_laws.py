"""Accounting laws and partition-count independence on the bundled tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrapulse.plans import clearing, fires, prices, weather


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_fire_delivery_accounting_adds_up(spark, tables):
    counts = fires.delivery_load_counts(spark, tables)
    broken = counts.where(F.col("lines") != F.col("rejected") + F.col("outside_box")
                          + F.col("repeats") + F.col("loaded"))
    assert broken.count() == 0
    assert counts.agg(F.sum("loaded")).first()[0] == fires.load_fire_detections(spark, tables).count()


def test_weather_delivery_accounting_adds_up(spark, tables):
    counts = weather.weather_delivery_counts(spark, tables)
    broken = counts.where(F.col("readings") != F.col("rejected") + F.col("unknown_station")
                          + F.col("repeats") + F.col("loaded"))
    assert broken.count() == 0
    assert counts.agg(F.sum("loaded")).first()[0] == weather.load_weather_readings(spark, tables).count()


def test_clearing_and_price_merge_accounting_adds_up(spark, tables):
    c = clearing.clearing_merge_counts(spark, tables)
    assert c.where(F.col("keys") != F.col("inserted") + F.col("changed") + F.col("unchanged")).count() == 0
    assert c.agg(F.sum("inserted")).first()[0] == clearing.load_clearing_features(spark, tables).count()
    p = prices.price_merge_counts(spark, tables)
    assert p.where(F.col("rows") != F.col("rejected") + F.col("out_of_region") + F.col("inserted")
                   + F.col("changed") + F.col("unchanged")).count() == 0
    raw = prices.load_price_workbooks(spark, tables)
    assert p.agg(F.sum("inserted")).first()[0] == raw.where(~F.col("is_fallback")).count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, f(spark, sf001).collect()), key=str) for f in
                            (fires.fires_weekly, clearing.clearing_annual, weather.climate_monthly,
                             prices.prices_monthly)])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
