-- The 5,000 highest-FRP detections since 30 days before 2024-09-10.
SELECT latitude, longitude, frp, confidence, acq_date, acq_time, daynight
FROM raw_fire_table
WHERE acq_date >= DATE '2024-09-10' - INTERVAL 30 DAY
ORDER BY frp DESC, latitude, longitude, acq_date, acq_time
LIMIT 5000
