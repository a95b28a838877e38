"""The weather around fires: each detection with the day's readings of the nearest station."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.plans import fires, weather
from terrapulse.session import send_by_value

SHARES = 4  # tasks that can share the detections of one day
_MAX_DISTANCES = 1 << 20  # distances held at once
MEASURES = ("temp_max_c", "humidity_pct", "wind_speed_ms", "precipitation_mm")


def station_days(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of stations with a known place, each with that place and the station's last rain."""
    so_far = Window.partitionBy("station_code").orderBy("measure_date")
    rained = F.when(F.col("precipitation_mm") > 0, F.col("measure_date"))
    places = weather.small_side(stations.select("station_code", F.col("latitude").alias("station_lat"),
                                                F.col("longitude").alias("station_lon")).dropna())
    return observations.withColumn("last_rain", F.max(rained).over(so_far)).join(places, "station_code").select(
        "measure_date", "station_code", "station_lat", "station_lon", "last_rain", *MEASURES)


def nearest_places(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Index of the nearest place for each point, the first among equals; -1 without coordinates or places.

    Points are taken by square degree. A place is left out there if even the closest
    edge of the points' box is farther from it than the whole box is from another one.
    """
    found = np.full(len(lat), -1)
    known = np.flatnonzero(~np.isnan(lat + lon))
    if not len(known) or not len(to_lat):
        return found
    groups = [known]
    if len(known) * len(to_lat) > _MAX_DISTANCES:
        cell = np.floor(lat[known]) * 1000 + np.floor(lon[known])
        order = np.argsort(cell, kind="stable")
        groups = np.split(known[order], np.flatnonzero(np.diff(cell[order])) + 1)
    for rows in groups:
        south, north, west, east = lat[rows].min(), lat[rows].max(), lon[rows].min(), lon[rows].max()
        closest = (np.maximum(np.maximum(south - to_lat, to_lat - north), 0) ** 2
                   + np.maximum(np.maximum(west - to_lon, to_lon - east), 0) ** 2)
        farthest = np.maximum(north - to_lat, to_lat - south) ** 2 + np.maximum(east - to_lon, to_lon - west) ** 2
        near = np.flatnonzero(closest <= farthest.min() + 1e-9)  # the margin is for rounding
        for part in np.array_split(rows, len(rows) * len(near) // _MAX_DISTANCES + 1):
            square = (lat[part, None] - to_lat[near]) ** 2 + (lon[part, None] - to_lon[near]) ** 2
            found[part] = near[square.argmin(axis=1)]
    return found


def _add_readings(detections: pa.Table, readings: pa.Table) -> pa.Table:
    readings = readings.sort_by("station_code")
    lat, lon, to_lat, to_lon = (table[name].to_numpy().astype(float) for table, name in (
        (detections, "latitude"), (detections, "longitude"), (readings, "station_lat"), (readings, "station_lon")))
    found = nearest_places(lat, lon, to_lat, to_lon)
    near = readings.take(pa.array(found, mask=found < 0))
    return pa.table({name: detections[name] if name in detections.column_names else near[name]
                     for name in ("latitude", "longitude", "acq_date", "acq_time", *near.column_names)
                     if name not in ("measure_date", "share")})


def with_weather(raw_fires: DataFrame, observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Each detection with the readings of the nearest station that reported on its day.

    Distances are plain Euclidean in degrees, ties go to the smaller station code.
    ``days_since_rain`` counts from that station's last day with rain. Without any
    station on that day, and without coordinates, the added columns are NULL.
    """
    send_by_value(sys.modules[__name__])
    days = station_days(observations, stations)
    share = F.pmod(F.hash(F.floor("latitude"), F.floor("longitude")), F.lit(SHARES))
    detections = raw_fires.select(*fires.FIRE_KEY, share.alias("share"))
    readings = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    types = {f.name: f.dataType.simpleString() for f in (*detections.schema, *days.schema)}
    columns = [*fires.FIRE_KEY, *(c for c in days.columns if c != "measure_date")]
    nearest = detections.groupBy("acq_date", "share").cogroup(readings.groupBy("measure_date", "share")).applyInArrow(
        _add_readings, ", ".join(f"{c} {types[c]}" for c in columns))
    north, east = F.col("latitude") - F.col("station_lat"), F.col("longitude") - F.col("station_lon")
    return nearest.select(
        *fires.FIRE_KEY, "station_code", F.sqrt(north * north + east * east).alias("distance_deg"), *MEASURES,
        F.date_diff("acq_date", "last_rain").alias("days_since_rain"))


def fire_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_weather(fires.raw_columns(spark, tables_dir, ()), weather.stage_observations(spark, tables_dir),
                        weather.load_station_catalog(spark, tables_dir))
