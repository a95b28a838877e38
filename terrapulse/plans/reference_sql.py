"""Reference SQL of the jobs, for testing them against an independent engine.

Each ``sql/*.sql`` file is one SELECT, named for what it computes, over the
landed tables (registered as views under their table names) or over earlier
files. A query's reference statement chains the files it needs as common
table expressions and ends with a final projection. The SQL is written for
DuckDB and states each job's semantics directly (window ranking instead of
aggregates of structs, integer arithmetic for half-away-from-zero rounding),
so agreement is a real cross-check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> (fragments in dependency order, final SELECT over them).
FIRES = ("validated_fire_lines", "raw_fire_table")
STATIONS = ("validated_station_entries", "station_table")
WEEKLY = (*FIRES, "staged_fire_table", "weekly_fire_mart")
ANNUAL = ("resolved_states", "validated_clearing_features", "raw_clearing_table",
          "staged_clearing_table", "annual_clearing_mart")
CLIMATE = (*STATIONS, "validated_readings", "raw_observation_table", "staged_observation_table",
           "climate_monthly_mart")
MONTHLY = ("parsed_price_rows", "validated_price_rows", "raw_price_table", "staged_price_table",
           "monthly_price_mart")
KPIS = (*WEEKLY, *ANNUAL, *MONTHLY, "headline_indicators")

QUERIES: dict[str, tuple[tuple[str, ...], str]] = {
    "validate_fires": (
        ("validated_fire_lines",),
        "SELECT record_id, latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, "
        "satellite, instrument, confidence, version, bright_ti5, frp, daynight, errors, valid, "
        "in_box FROM validated_fire_lines"),
    "load_fire_detections": (
        ("validated_fire_lines", "raw_fire_table"),
        "SELECT * FROM raw_fire_table"),
    "stage_fires": (
        ("validated_fire_lines", "raw_fire_table", "staged_fire_table"),
        "SELECT * FROM staged_fire_table"),
    "fires_weekly": (
        ("validated_fire_lines", "raw_fire_table", "staged_fire_table", "weekly_fire_mart"),
        "SELECT * FROM weekly_fire_mart"),
    "canonical_state": (("resolved_states",), "SELECT * FROM resolved_states"),
    "validate_clearing": (
        ("resolved_states", "validated_clearing_features"),
        "SELECT feature_id, year, state, municipality, area_km2, biome, class_name, errors, "
        "valid, in_region FROM validated_clearing_features"),
    "load_clearing_features": (
        ("resolved_states", "validated_clearing_features", "raw_clearing_table"),
        "SELECT * FROM raw_clearing_table"),
    "stage_clearing": (
        ("resolved_states", "validated_clearing_features", "raw_clearing_table",
         "staged_clearing_table"),
        "SELECT * FROM staged_clearing_table"),
    "clearing_annual": (
        ("resolved_states", "validated_clearing_features", "raw_clearing_table",
         "staged_clearing_table", "annual_clearing_mart"),
        "SELECT * FROM annual_clearing_mart"),
    "validate_stations": (
        ("validated_station_entries",),
        "SELECT catalog_row_id, station_code, station_name, state, latitude, longitude, "
        "altitude_m, station_type, errors, valid, in_region FROM validated_station_entries"),
    "load_station_catalog": (
        ("validated_station_entries", "station_table"), "SELECT * FROM station_table"),
    "validate_observations": (
        ("validated_readings",),
        "SELECT reading_id, station_code, measure_date, temp_max_c, temp_min_c, temp_avg_c, "
        "precipitation_mm, humidity_pct, wind_speed_ms, errors, valid FROM validated_readings"),
    "load_weather_readings": (
        ("validated_station_entries", "station_table", "validated_readings",
         "raw_observation_table"),
        "SELECT * FROM raw_observation_table"),
    "weekly_weather_topup": (
        (*STATIONS, "validated_readings", "raw_observation_table"),
        "SELECT * FROM raw_observation_table "
        "WHERE ingested_at >= DATE '2024-09-04' AND ingested_at < DATE '2024-09-11' "
        "AND measure_date BETWEEN DATE '2024-08-03' AND DATE '2024-09-02'"),
    "stage_observations": (
        ("validated_station_entries", "station_table", "validated_readings",
         "raw_observation_table", "staged_observation_table"),
        "SELECT * FROM staged_observation_table"),
    "climate_monthly": (
        ("validated_station_entries", "station_table", "validated_readings",
         "raw_observation_table", "staged_observation_table", "climate_monthly_mart"),
        "SELECT * FROM climate_monthly_mart"),
    "parse_price_rows": (
        ("parsed_price_rows",),
        "SELECT sheet_row_id, product, state_text, date_text, price_text, source_url "
        "FROM parsed_price_rows"),
    "validate_prices": (
        ("parsed_price_rows", "validated_price_rows"),
        "SELECT sheet_row_id, product, reference_date, state, price_per_sack, price_per_ton, "
        "unit, source_url, errors, valid, in_region FROM validated_price_rows"),
    "load_price_workbooks": (
        ("parsed_price_rows", "validated_price_rows", "raw_price_table"),
        "SELECT * FROM raw_price_table"),
    "stage_prices": (
        ("parsed_price_rows", "validated_price_rows", "raw_price_table", "staged_price_table"),
        "SELECT * FROM staged_price_table"),
    "prices_monthly": (
        ("parsed_price_rows", "validated_price_rows", "raw_price_table", "staged_price_table",
         "monthly_price_mart"),
        "SELECT * FROM monthly_price_mart"),
    "delivery_load_counts": (
        ("validated_fire_lines", "fire_delivery_counts"), "SELECT * FROM fire_delivery_counts"),
    "fire_density_grid": ((*FIRES, "fire_density_cells"), "SELECT * FROM fire_density_cells"),
    "strongest_fires": ((*FIRES, "strongest_recent_fires"),
                        "SELECT * FROM strongest_recent_fires"),
    "trailing_fire_stats": ((*FIRES, "trailing_fire_window"),
                            "SELECT * FROM trailing_fire_window"),
    "clearing_merge_counts": (
        ("resolved_states", "validated_clearing_features", "clearing_release_counts"),
        "SELECT * FROM clearing_release_counts"),
    "weather_delivery_counts": (
        (*STATIONS, "validated_readings", "weather_delivery_tallies"),
        "SELECT * FROM weather_delivery_tallies"),
    "price_merge_counts": (
        ("parsed_price_rows", "validated_price_rows", "price_download_counts"),
        "SELECT * FROM price_download_counts"),
    "quarantine_summary": (
        ("validated_fire_lines", "resolved_states", "validated_clearing_features",
         "validated_station_entries", "validated_readings", "parsed_price_rows",
         "validated_price_rows", "rejected_rule_counts"),
        "SELECT * FROM rejected_rule_counts"),
    "recent_fire_weeks": ((*WEEKLY, "recent_week_listing"), "SELECT * FROM recent_week_listing"),
    "latest_fire_week": ((*WEEKLY, "newest_fire_week"), "SELECT * FROM newest_fire_week"),
    "fire_series": (WEEKLY, "SELECT * EXCLUDE (prev_week_fire_count) FROM weekly_fire_mart"),
    "region_clearing_totals": ((*ANNUAL, "region_total_changes"),
                               "SELECT * FROM region_total_changes"),
    "list_clearing": (ANNUAL, "SELECT year, state_code, area_km2, prev_year_area_km2, "
                              "yoy_change_pct, cumulative_area_km2, rank_within_year "
                              "FROM annual_clearing_mart"),
    "state_ranking": ((*ANNUAL, "clearing_state_ranking"), "SELECT * FROM clearing_state_ranking"),
    "clearing_series": (ANNUAL, "SELECT * FROM annual_clearing_mart"),
    "list_climate": ((*CLIMATE, "climate_listing"), "SELECT * FROM climate_listing"),
    "drought_months": ((*CLIMATE, "drought_month_listing"), "SELECT * FROM drought_month_listing"),
    "climate_series": (CLIMATE, "SELECT year_month, state_code, year, month, avg_temp_max_c, "
                                "avg_temp_min_c, avg_temp_c, total_precipitation_mm, "
                                "avg_humidity_pct, dry_days_count, drought_risk_flag, "
                                "station_count FROM climate_monthly_mart"),
    "latest_per_series": ((*MONTHLY, "newest_price_per_series"),
                          "SELECT * FROM newest_price_per_series"),
    "price_series": ((*MONTHLY, "price_series_with_fallbacks"),
                     "SELECT * FROM price_series_with_fallbacks"),
    "kpi_snapshot": (KPIS, "SELECT * FROM headline_indicators"),
    "kpi_trend_bands": ((*KPIS, "headline_trends"), "SELECT * FROM headline_trends"),
    "heat_fire_correlation": ((*CLIMATE, *FIRES, "staged_fire_table", "heat_fire_pairs"),
                              "SELECT * FROM heat_fire_pairs"),
    "price_clearing_correlation": ((*MONTHLY, *ANNUAL, "price_clearing_pairs"),
                                   "SELECT * FROM price_clearing_pairs"),
    "cap_stations": ((*STATIONS, "validated_readings", "raw_observation_table"),
                     "SELECT * FROM raw_observation_table"),
    "clearing_by_municipality": (
        ("resolved_states", "validated_clearing_features", "municipality_clearing"),
        "SELECT * FROM municipality_clearing"),
    "fire_weather": ((*FIRES, *CLIMATE[:-1], "fire_day_weather"), "SELECT * FROM fire_day_weather"),
    "clearing_release_changes": (
        ("resolved_states", "validated_clearing_features", "clearing_area_revisions"),
        "SELECT * FROM clearing_area_revisions"),
    "trailing_alert_history": ((*FIRES, "trailing_daily_alerts"),
                               "SELECT * FROM trailing_daily_alerts"),
    "station_coverage": ((*STATIONS, "validated_readings", "raw_observation_table",
                          "station_month_coverage"), "SELECT * FROM station_month_coverage"),
    "check_not_null": ((*KPIS, *CLIMATE, "declared_not_null_checks"),
                       "SELECT * FROM declared_not_null_checks"),
    "check_accepted_values": ((*KPIS, "declared_accepted_value_checks"),
                              "SELECT * FROM declared_accepted_value_checks"),
    "check_unique": ((*KPIS, *CLIMATE, "declared_unique_repeats"),
                     "SELECT * FROM declared_unique_repeats"),
}


def fragment(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.strip().rstrip(";")


def statement(name: str) -> str:
    parts, final = QUERIES[name]
    parts = tuple(dict.fromkeys(parts))
    ctes = ",\n".join(f"{p} AS (\n{fragment(p)}\n)" for p in parts)
    return f"WITH {ctes}\n{final}"


def reference_queries() -> dict[str, str]:
    return {name: statement(name) for name in QUERIES}
