-- Weekly detections and FRP per attributed state, ranked within the week.
SELECT week_start, state, fire_count, total_frp_mw,
       CAST(rank() OVER (PARTITION BY week_start ORDER BY fire_count DESC) AS INTEGER) AS rank_in_week
FROM (
  SELECT CAST(date_trunc('week', a.acq_date) AS DATE) AS week_start, a.state, count(*) AS fire_count,
         CAST(round(sum(CAST(f.frp AS DECIMAL(30,10))), 2) AS DOUBLE) AS total_frp_mw
  FROM nearest_station_fires a JOIN raw_fire_table f
    ON a.latitude = f.latitude AND a.longitude = f.longitude AND a.acq_date = f.acq_date
   AND a.acq_time = f.acq_time
  GROUP BY ALL
)
