-- Monthly climate per state; means rounded to one place half away from zero
-- with integer arithmetic, the drought flag on unrounded exact values.
WITH sums AS (
  SELECT CAST(date_trunc('month', measure_date) AS DATE) AS year_month, state_code,
    count(DISTINCT station_code) AS station_count, count(*) AS observation_count,
    CAST(sum(CAST(temp_max_c AS DECIMAL(30,10))) * 10000000000 AS HUGEINT) AS s1, count(temp_max_c) AS n1,
    CAST(sum(CAST(temp_min_c AS DECIMAL(30,10))) * 10000000000 AS HUGEINT) AS s2, count(temp_min_c) AS n2,
    CAST(sum(CAST(temp_avg_c AS DECIMAL(30,10))) * 10000000000 AS HUGEINT) AS s3, count(temp_avg_c) AS n3,
    max(CAST(temp_max_c AS DECIMAL(30,10))) AS peak,
    sum(CAST(precipitation_mm AS DECIMAL(30,10))) AS rain,
    count(*) FILTER (WHERE coalesce(precipitation_mm, 0) = 0) AS dry_days_count,
    CAST(sum(CAST(humidity_pct AS DECIMAL(30,10))) * 10000000000 AS HUGEINT) AS s5, count(humidity_pct) AS n5,
    CAST(sum(CAST(wind_speed_ms AS DECIMAL(30,10))) * 10000000000 AS HUGEINT) AS s6, count(wind_speed_ms) AS n6
  FROM staged_observation_table
  WHERE state_code IS NOT NULL AND state_code <> ''
  GROUP BY ALL
)
SELECT year_month, state_code, station_count, observation_count,
  CASE WHEN n1 > 0 THEN sign(s1) * ((2 * abs(s1) + n1 * 1000000000) // (2 * n1 * 1000000000)) / 10.0 END AS avg_temp_max_c,
  CASE WHEN n2 > 0 THEN sign(s2) * ((2 * abs(s2) + n2 * 1000000000) // (2 * n2 * 1000000000)) / 10.0 END AS avg_temp_min_c,
  CASE WHEN n3 > 0 THEN sign(s3) * ((2 * abs(s3) + n3 * 1000000000) // (2 * n3 * 1000000000)) / 10.0 END AS avg_temp_c,
  CAST(round(peak, 1) AS DOUBLE) AS peak_temp_max_c,
  CAST(round(rain, 1) AS DOUBLE) AS total_precipitation_mm,
  dry_days_count,
  CASE WHEN n5 > 0 THEN sign(s5) * ((2 * abs(s5) + n5 * 1000000000) // (2 * n5 * 1000000000)) / 10.0 END AS avg_humidity_pct,
  CASE WHEN n6 > 0 THEN sign(s6) * ((2 * abs(s6) + n6 * 1000000000) // (2 * n6 * 1000000000)) / 10.0 END AS avg_wind_speed_ms,
  CAST((CASE WHEN n1 > 0 THEN s1 > 35 * n1 * 10000000000 ELSE false END)
       AND coalesce(rain, 0) < 30
       AND (CASE WHEN n5 > 0 THEN s5 < 40 * n5 * 10000000000 ELSE false END) AS INTEGER) AS drought_risk_flag,
  CAST(year(year_month) AS INTEGER) AS year, CAST(month(year_month) AS INTEGER) AS month
FROM sums
