-- Per date d, detections dated in [d - 7, d]; rows where more than 500.
SELECT d - 7 AS window_start, d AS window_end, count(*) AS total_fires, max(frp) AS max_frp_mw,
       count(*) FILTER (WHERE confidence = 'h') AS high_confidence_count,
       sign(1000 * (count(*) - 500)) * ((2 * abs(1000 * (count(*) - 500)) + 500) // 1000) / 10.0
         AS pct_over
FROM (SELECT acq_date + CAST(k AS INTEGER) AS d, frp, confidence
      FROM raw_fire_table, range(0, 8) AS t(k))
GROUP BY d HAVING count(*) > 500
