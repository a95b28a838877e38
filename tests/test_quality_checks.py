"""Quality checks of a table and columns that the caller names."""

from __future__ import annotations

import pytest

from terrapulse.plans import quality_checks, weather


def test_checks_take_any_produced_table(spark, odd_dir):
    found = quality_checks.check_not_null(spark, odd_dir, "load_station_catalog", ["station_code", "altitude_m"]).collect()
    stations = weather.load_station_catalog(spark, odd_dir)
    missing = stations.where("altitude_m is null").count()
    assert [tuple(r) for r in found] == [("load_station_catalog", "station_code", 0, True),
                                         ("load_station_catalog", "altitude_m", missing, missing == 0)]
    repeated = quality_checks.check_unique(spark, odd_dir, "load_station_catalog", "state").collect()
    counts = {r.state: r["count"] for r in stations.groupBy("state").count().collect() if r["count"] > 1}
    assert {r.value: r.occurrences for r in repeated} == counts
    with pytest.raises(ValueError):
        quality_checks.check_unique(spark, odd_dir, "no_such_table", "x")
