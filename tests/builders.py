"""Small landed-shape frames built inside tests (all feed fields as text)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

from terrapulse.sources.landed import FIRE_FIELDS

FIRE_LINE_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("delivery", T.StringType()),
     T.StructField("landed_at", T.TimestampType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in FIRE_FIELDS])

GOOD_FIRE = {
    "latitude": "-11.5", "longitude": "-47.2", "bright_ti4": "330.1", "scan": "0.5",
    "track": "0.4", "acq_date": "2024-09-05", "acq_time": "449", "satellite": "N20",
    "instrument": "VIIRS", "confidence": "n", "version": "2.0NRT", "bright_ti5": "290.2",
    "frp": "12.5", "daynight": "N",
}


def fire_lines(spark, rows):
    """rows: (record_id, delivery, landed_at, line_no, overrides of GOOD_FIRE)."""
    data = []
    for rid, delivery, landed_at, line_no, over in rows:
        fields = {**GOOD_FIRE, **over}
        data.append((rid, delivery, landed_at, line_no, *[fields[f] for f in FIRE_FIELDS]))
    return spark.createDataFrame(data, FIRE_LINE_SCHEMA)


def ts(day: int, month: int = 9, year: int = 2024, hour: int = 9) -> datetime:
    return datetime(year, month, day, hour)
