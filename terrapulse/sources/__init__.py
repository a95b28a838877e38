"""Inputs and outputs: landed Parquet tables, feed files (CSV, GeoJSON, JSON,
XLSX) and the versioned warehouse folder the jobs persist to."""
