"""Streaming ingestion and roll-ups equal their batch counterparts, across a
restart with a second arrival of files."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

from pyspark.sql import functions as F

from terrapulse.plans import fires, loads
from terrapulse.sources import landed
from terrapulse.sources.warehouse import Warehouse
from terrapulse.streaming import fire_rollups


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(table, folder, months, base):
    """Write the rows landed in the given months as files, older months older on disk."""
    part = table.where(F.date_format("landed_at", "yyyyMM").isin(months))
    part.withColumn("m", F.date_format("landed_at", "yyyyMM")).write.partitionBy("m").parquet(folder)
    for i, m in enumerate(sorted(months)):
        sub = os.path.join(folder, f"m={m}")
        for name in os.listdir(sub):
            os.utime(os.path.join(sub, name), (base + 60 * i, base + 60 * i))


def test_trailing_windows_cover_days_plus_one_dates(spark):
    raw = spark.createDataFrame([("2024-09-03", 1.0, "h"), ("2024-09-10", 2.0, "n")],
                                "acq_date string, frp double, confidence string") \
        .withColumn("acq_date", F.to_date("acq_date"))
    rows = {r.window_end.isoformat(): r.total_fires
            for r in fires.trailing_windows(fires.day_counts(raw), 7, 0).collect()}
    assert rows["2024-09-10"] == 2 and rows["2024-09-03"] == 1 and rows["2024-09-11"] == 1
    assert rows["2024-09-17"] == 1 and "2024-09-18" not in rows


def test_late_rows_rewrite_only_their_year(spark):
    folder = tempfile.mkdtemp(prefix="terrapulse-stream-")
    wh = Warehouse(spark, f"{folder}/wh")
    template = "acq_date date, frp double, confidence string, daynight string"

    def weeks(*days):
        raw = spark.createDataFrame([(datetime.date.fromisoformat(d), 1.0, "h", "D") for d in days], template)
        return fires.weekly_counts(fires.slim_stage(raw))

    fire_rollups.update_weeks(wh, weeks("2022-05-03", "2023-05-02", "2023-06-06"))
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/wh/{fire_rollups.WEEKLY_TABLE}/year=2022/*")}
    fire_rollups.update_weeks(wh, weeks("2023-05-02", "2023-05-03"))
    fire_rollups.update_weeks(wh, weeks())
    assert before == {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/wh/{fire_rollups.WEEKLY_TABLE}/year=2022/*")}
    assert _same(fire_rollups.read_weeks(wh), weeks("2022-05-03", "2023-05-02", "2023-05-03", "2023-06-06"))
