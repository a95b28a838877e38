-- The hundred newest monthly climate rows.
SELECT year_month, state_code, year, month, avg_temp_max_c, avg_temp_min_c, avg_temp_c,
       peak_temp_max_c, total_precipitation_mm, dry_days_count, avg_humidity_pct,
       avg_wind_speed_ms, drought_risk_flag, station_count
FROM climate_monthly_mart ORDER BY year_month DESC, state_code LIMIT 100
