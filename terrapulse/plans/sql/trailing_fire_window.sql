-- One row of activity since seven days before 2024-09-10 (no upper bound).
SELECT DATE '2024-09-03' AS window_start, DATE '2024-09-10' AS window_end,
       count(*) AS total_fires, coalesce(max(frp), 0.0) AS max_frp_mw,
       count(*) FILTER (WHERE confidence = 'h') AS high_confidence_count
FROM raw_fire_table WHERE acq_date >= DATE '2024-09-03'
