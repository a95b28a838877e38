"""Fire jobs: validation reasons, first-copy load, weekly mart, trailing stats and reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from builders import fire_lines, ts
from oracle import assert_same, duckdb_rows
from terrapulse.plans import fires, reference_sql


def test_bad_lines_are_rejected_for_the_right_reason(spark):
    lines = fire_lines(spark, [
        (1, "a.csv", ts(1), 2, {}),
        (2, "a.csv", ts(1), 3, {"latitude": "abc"}),
        (3, "a.csv", ts(1), 4, {"frp": "-1", "confidence": "H"}),
        (4, "a.csv", ts(1), 5, {"acq_time": "12:30", "acq_date": "2024-02-30"}),
        (5, "a.csv", ts(1), 6, {"instrument": "MODIS", "version": "x" * 21}),
        (6, "a.csv", ts(1), 7, {"longitude": "-30.0"}),
        (7, "a.csv", ts(1), 8, {"scan": "nan", "daynight": None}),
    ])
    got = {r.record_id: (r.errors, r.valid, r.in_box)
           for r in fires.validate_lines(lines).collect()}
    assert got[1] == ([], True, True)
    assert got[2] == (["latitude"], False, False)
    assert got[3] == (["confidence", "frp"], False, False)
    assert got[4] == (["acq_date", "acq_time"], False, False)
    assert got[5] == (["instrument", "version"], False, False)
    assert got[6] == ([], True, False)
    assert got[7] == (["scan", "daynight"], False, False)


def test_first_copy_wins_and_replay_adds_nothing(spark):
    first = fire_lines(spark, [
        (1, "a.csv", ts(2), 2, {"frp": "10"}),
        (2, "a.csv", ts(2), 3, {"frp": "11", "acq_time": "1722"}),
    ])
    later = fire_lines(spark, [
        (3, "b.csv", ts(3), 2, {"frp": "99"}),
        (4, "b.csv", ts(3), 3, {"acq_time": "0449", "frp": "98"}),
    ])
    raw = fires.load_raw(fires.validate_lines(first.unionByName(later)))
    rows = {(r.acq_time, r.frp, r.record_id) for r in raw.collect()}
    assert rows == {(449, 10.0, 1), (1722, 11.0, 2)}
    replayed = fires.load_raw(fires.validate_lines(first.unionByName(first).unionByName(later)))
    assert replayed.count() == 2


def test_week_spanning_new_year_is_one_row(spark):
    lines = fire_lines(spark, [
        (1, "a.csv", ts(2, 1, 2025), 2, {"acq_date": "2024-12-30"}),
        (2, "a.csv", ts(2, 1, 2025), 3, {"acq_date": "2025-01-01"}),
    ])
    weekly = fires.weekly_mart(fires.stage(fires.load_raw(fires.validate_lines(lines))))
    rows = weekly.collect()
    assert len(rows) == 1
    assert (rows[0].week_start, rows[0].year, rows[0].week_number, rows[0].fire_count) == \
        (date(2024, 12, 30), 2025, 1, 2)


def test_weekly_threshold_is_inclusive(spark):
    def week_with(n, monday):
        return [(i, "a.csv", ts(1, 1, 2024), i + 2,
                 {"acq_date": monday, "latitude": f"-10.{i:05d}"}) for i in range(n)]
    lines = fire_lines(spark, week_with(999, "2024-01-01")
                       + [(10_000 + r[0], *r[1:]) for r in week_with(1000, "2024-01-08")])
    weekly = fires.weekly_mart(fires.stage(fires.load_raw(fires.validate_lines(lines))))
    flags = {r.fire_count: r.alert_threshold_exceeded for r in weekly.collect()}
    assert flags == {999: False, 1000: True}
    change = weekly.where(F.col("fire_count") == 1000).first().wow_change_pct
    assert change == 0.1


def test_trailing_window_spans_days_plus_one_dates(spark):
    as_of = date(2024, 9, 10)
    lines = fire_lines(spark, [
        (1, "a.csv", ts(11), 2, {"acq_date": "2024-09-03", "confidence": "h", "frp": "7"}),
        (2, "a.csv", ts(11), 3, {"acq_date": "2024-09-02"}),
        (3, "a.csv", ts(11), 4, {"acq_date": "2024-09-12", "frp": "3"}),
    ])
    stats = fires.trailing_stats(fires.load_raw(fires.validate_lines(lines)), as_of).first()
    assert (stats.window_start, stats.window_end) == (date(2024, 9, 3), as_of)
    assert (stats.total_fires, stats.max_frp_mw, stats.high_confidence_count) == (2, 7.0, 1)
    empty = fires.trailing_stats(fires.load_raw(fires.validate_lines(lines)), date(2030, 1, 1))
    assert [tuple(r)[2:] for r in empty.collect()] == [(0, 0.0, 0)]


def test_recent_weeks_limit_is_checked(spark, sf0001):
    weekly = fires.fires_weekly(spark, sf0001)
    assert fires.recent_weeks(weekly, limit=3).count() == 3
    try:
        fires.recent_weeks(weekly, limit=501)
    except ValueError:
        pass
    else:
        raise AssertionError("a limit above 500 must be refused")


def test_density_grid_floors_negative_coordinates(spark):
    lines = fire_lines(spark, [
        (1, "a.csv", ts(1), 2, {"latitude": "-11.84402", "longitude": "-47.30918", "frp": "1.005"}),
        (2, "a.csv", ts(1), 3, {"latitude": "-12.0", "longitude": "-47.5", "frp": "2"}),
        (3, "a.csv", ts(1), 4, {"latitude": "-11.5", "longitude": "-47.0", "frp": "3"}),
    ])
    grid = fires.density_grid(fires.load_raw(fires.validate_lines(lines)), 0.5)
    got = {(r.cell_lat, r.cell_lon): (r.lat_min, r.lon_min, r.fire_count, r.total_frp_mw)
           for r in grid.collect()}
    assert got == {(-24, -95): (-12.0, -47.5, 2, 3.01), (-23, -94): (-11.5, -47.0, 1, 3.0)}


def test_strongest_fires_is_a_bounded_top_k(spark, sf001):
    top = fires.strongest_fires(spark, sf001, n=10)
    assert top.count() == 10
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_fire_chain_matches_reference_sql(spark, sf001):
    for name, build in [("validate_fires", fires.validate_fires),
                        ("load_fire_detections", fires.load_fire_detections),
                        ("fires_weekly", fires.fires_weekly)]:
        assert_same(build(spark, sf001), duckdb_rows(sf001, reference_sql.statement(name)))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = fires.strongest_fires(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "geometry" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
