"""Physical plan properties the jobs rely on for speed at scale."""

from __future__ import annotations

from terrapulse.plans import clearing, fires, prices, weather


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_in_generated_code(spark, sf001):
    plan = fires.validate_fires(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    project = [line for line in plan.splitlines() if "array_except" in line]
    assert project and all(line.lstrip(" +-:").startswith("*(") for line in project)


def test_no_row_at_a_time_python_in_the_marts(spark, sf001):
    for df in (fires.fires_weekly(spark, sf001), clearing.clearing_annual(spark, sf001),
               weather.climate_monthly(spark, sf001), prices.prices_monthly(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_copy_is_combined_before_the_shuffle(spark, sf001):
    plan = _plan(fires.load_fire_detections(spark, sf001))
    assert "partial_min" in plan


def test_region_totals_do_not_rerun_the_clearing_chain(spark, sf001):
    plan = _plan(clearing.clearing_annual(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(clearing.clearing_annual(spark, sf001))
    assert "geometry" not in plan
    weekly = _plan(fires.fires_weekly(spark, sf001))
    assert "ReadSchema" in weekly


def test_no_input_split_is_sorted_whole_to_find_first_copies(spark, sf001):
    below_shuffle = _plan(fires.load_fire_detections(spark, sf001)).rpartition("Exchange")[2]
    assert "Scan parquet" in below_shuffle or "FileScan parquet" in below_shuffle
    assert "Sort" not in below_shuffle


def test_tasks_that_find_first_copies_grow_in_number_with_the_lines(spark, sf001, monkeypatch):
    lines = fires.validate_fires(spark, sf001).count()
    tasks = 3 * spark.sparkContext.defaultParallelism
    expected = fires.load_fire_detections(spark, sf001)
    monkeypatch.setattr(fires, "LINES_PER_TASK", -(-lines // tasks))
    loaded = fires.load_fire_detections(spark, sf001)
    assert loaded.rdd.getNumPartitions() >= tasks - 1
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()
