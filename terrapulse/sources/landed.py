"""Landed feed tables: one Parquet table per feed under a folder.

Every feed column is text exactly as delivered; landing metadata (ids,
delivery name, landing time) is always present. Readers select only the
columns a job needs, so Parquet scans prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FIRE_DETECTIONS = "fire_detections"
CLEARING_FEATURES = "clearing_features"
STATION_CATALOG = "station_catalog"
WEATHER_READINGS = "weather_readings"
PRICE_SHEET_ROWS = "price_sheet_rows"
PRICE_FALLBACKS = "price_fallbacks"

FIRE_FIELDS = ("latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
               "satellite", "instrument", "confidence", "version", "bright_ti5", "frp",
               "daynight")
WEATHER_FIELDS = ("DT_MEDICAO", "TEM_MAX", "TEM_MIN", "TEM_INS", "CHUVA", "UMD_MED", "VEN_VEL")
STATION_FIELDS = ("CD_ESTACAO", "DC_NOME", "SG_ESTADO", "VL_LATITUDE", "VL_LONGITUDE",
                  "VL_ALTITUDE")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (Parquet) from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def fire_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FIRE_DETECTIONS).select(
        "record_id", "delivery", "landed_at", "line_no", *FIRE_FIELDS)


def clearing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    # geometry is never read: jobs ignore feature shapes.
    return read_table(spark, tables_dir, CLEARING_FEATURES).select(
        "feature_id", "delivery", "landed_at", "properties")


def station_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATION_CATALOG).select(
        "catalog_row_id", "delivery", "landed_at", *STATION_FIELDS)


def weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_READINGS).select(
        "reading_id", "delivery", "landed_at", "station_code", *WEATHER_FIELDS)


def price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICE_SHEET_ROWS).select(
        "sheet_row_id", "workbook", "product_label", "landed_at", "row_no", "header", "cells")


def price_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICE_FALLBACKS).select(
        "fallback_id", "product", "reference_date", "state", "price_per_sack", "unit")
