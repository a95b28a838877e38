-- Drought-flagged state-months with the detections attributed to them.
SELECT c.year_month, c.state_code, coalesce(x.fire_count, 0) AS fire_count,
       coalesce(x.total_frp_mw, 0.0) AS total_frp_mw, c.avg_temp_max_c, c.total_precipitation_mm,
       c.avg_humidity_pct
FROM climate_monthly_mart c
LEFT JOIN (
  SELECT CAST(date_trunc('month', a.acq_date) AS DATE) AS year_month, a.state AS state_code,
         count(*) AS fire_count,
         CAST(round(sum(CAST(f.frp AS DECIMAL(30,10))), 2) AS DOUBLE) AS total_frp_mw
  FROM nearest_station_fires a JOIN raw_fire_table f
    ON a.latitude = f.latitude AND a.longitude = f.longitude AND a.acq_date = f.acq_date
   AND a.acq_time = f.acq_time
  WHERE a.state IS NOT NULL GROUP BY ALL
) x USING (year_month, state_code)
WHERE c.drought_risk_flag = 1
