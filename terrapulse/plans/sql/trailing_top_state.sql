-- The attributed state with most detections since 2024-09-03.
SELECT state, count(*) AS fire_count FROM nearest_station_fires
WHERE acq_date >= DATE '2024-09-03' AND state IS NOT NULL
GROUP BY state ORDER BY fire_count DESC, state LIMIT 1
