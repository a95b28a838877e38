"""Stateful streaming roll-ups over the raw fire table.

The raw fire table only ever receives each natural key once (its first
delivered copy), so streaming aggregates over its appended files equal the
batch marts. Their state is one row for each week or day, which stays small
however many detections arrive; there is no watermark, so a detection
arriving months late still updates its week or window. A trigger replayed
after a restart writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.plans import fires, params
from terrapulse.session import work_root
from terrapulse.sources.warehouse import Warehouse, materialize
from terrapulse.streaming.ingest import landed_stream

WEEKLY_TABLE = "stream/fires_weekly"
TRAILING_TABLE = "stream/trailing_alerts"


def update_weeks(warehouse: Warehouse, changed: DataFrame) -> None:
    """Put changed weeks in place of their old rows; only the years they lie in are written."""
    changed = materialize(changed, f"{work_root(warehouse.spark, 'changed-weeks')}/table")
    years = [r[0] for r in changed.select("year").distinct().collect()]
    stored = warehouse.read(WEEKLY_TABLE)
    if stored is not None:
        kept = stored.where(F.col("year").isin(years)).join(changed, "week_start", "left_anti")
        changed = changed.unionByName(kept)
    if years:
        warehouse.replace_partitions(WEEKLY_TABLE, changed, "year")


def read_weeks(warehouse: Warehouse) -> DataFrame | None:
    """The weekly counts as kept by ``run_weekly``, or None before its first week."""
    stored = warehouse.read(WEEKLY_TABLE)
    return None if stored is None else stored.select(*fires.WEEKLY_COLUMNS)


def run_weekly(spark: SparkSession, warehouse: Warehouse, raw_dir: str, schema,
               checkpoint_dir: str, threshold: int = params.WEEKLY_FIRE_THRESHOLD) -> None:
    """Bring the weekly counts up to date; each trigger passes on only the weeks it changed."""
    weeks = fires.weekly_counts(fires.stage(landed_stream(spark, raw_dir, schema)), threshold)
    query = (weeks.writeStream.outputMode("update")
             .foreachBatch(lambda df, _id: update_weeks(warehouse, df))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_trailing(spark: SparkSession, warehouse: Warehouse, raw_dir: str, schema,
                 checkpoint_dir: str, days: int = params.TRAILING_DAYS,
                 threshold: int = params.TRAILING_FIRE_THRESHOLD) -> None:
    """Bring the trailing alerts up to date.

    The stream counts each detection once, in its day. Windows are formed from the
    counts of all days when a trigger ends, so ``days`` and ``threshold`` may change
    between runs.
    """
    daily = fires.day_counts(landed_stream(spark, raw_dir, schema))
    query = (daily.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _id: warehouse.publish(
                 TRAILING_TABLE, fires.trailing_windows(df, days, threshold).where(F.col("total_fires") > F.lit(threshold))))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
