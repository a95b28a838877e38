-- Staged observations: physically implausible measures become NULL.
SELECT md5(concat_ws('-', station_code, CAST(measure_date AS VARCHAR))) AS observation_id,
       station_code, measure_date, upper(state) AS state_code,
       CASE WHEN temp_max_c BETWEEN -20 AND 55 THEN temp_max_c END AS temp_max_c,
       CASE WHEN temp_min_c BETWEEN -20 AND 55 THEN temp_min_c END AS temp_min_c,
       CASE WHEN temp_avg_c BETWEEN -20 AND 55 THEN temp_avg_c END AS temp_avg_c,
       CASE WHEN precipitation_mm >= 0 THEN precipitation_mm END AS precipitation_mm,
       CASE WHEN humidity_pct BETWEEN 0 AND 100 THEN humidity_pct END AS humidity_pct,
       CASE WHEN wind_speed_ms >= 0 THEN wind_speed_ms END AS wind_speed_ms,
       ingested_at
FROM raw_observation_table
