-- The hundred newest drought-flagged state-months.
SELECT year_month, state_code, avg_temp_max_c, total_precipitation_mm, avg_humidity_pct
FROM climate_monthly_mart WHERE drought_risk_flag = 1
ORDER BY year_month DESC, state_code LIMIT 100
