-- The alert row when trailing activity exceeds 500 detections.
SELECT window_start AS week_start, window_end AS week_end, total_fires, 500 AS threshold,
       (SELECT state FROM trailing_top_state) AS top_state, max_frp_mw, high_confidence_count,
       sign(1000 * (total_fires - 500)) * ((2 * abs(1000 * (total_fires - 500)) + 500) // 1000) / 10.0
         AS pct_over
FROM trailing_fire_window WHERE total_fires > 500
