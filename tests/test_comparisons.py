"""Season comparison and the state-month panel, on small and on bundled tables."""

from __future__ import annotations

from datetime import date

from terrapulse.plans import  quality_checks
from terrapulse.sources import landed


def test_raw_checks_report_failures_and_go_on(spark, sf0001):
    clean = quality_checks.raw_table_checks(spark, sf0001).collect()
    assert len(clean) == 26 and all(r.passed and r.checked_rows for r in clean)
    rows = spark.createDataFrame([(2020, "GO", "a", 1.0), (2020, "GO", "a", None), (None, "GO", "a", 1.0), (None, "GO", "a", 1.0)],
                                 "year int, state string, municipality string, area_km2 double")
    found = {r.column_name: (r.checked_rows, r.failures, r.passed)
             for r in quality_checks.check_raw_table(rows, "load_clearing_features").collect()}
    assert found == {"year": (4, 2, False), "state": (4, 0, True), "area_km2": (4, 1, False),
                     "year, state, municipality": (4, 1, False)}


def test_raw_checks_compute_each_table_once(spark, sf0001):
    # Loads are stored before their rules are checked, so no rule reads the landed feeds again.
    assert not [f for f in quality_checks.raw_table_checks(spark, sf0001).inputFiles() if f"{sf0001}/" in f]


def test_raw_checks_of_empty_feeds_pass(spark, sf0001, tmp_path):
    for name in (landed.FIRE_DETECTIONS, landed.CLEARING_FEATURES, landed.STATION_CATALOG, landed.WEATHER_READINGS,
                 landed.PRICE_SHEET_ROWS, landed.PRICE_FALLBACKS):
        landed.read_table(spark, sf0001, name).limit(0).write.parquet(landed.table_path(str(tmp_path), name))
    found = quality_checks.raw_table_checks(spark, str(tmp_path)).collect()
    assert len(found) == 26 and all((r.checked_rows, r.failures, r.passed) == (0, 0, True) for r in found)
