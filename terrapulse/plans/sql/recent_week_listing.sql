-- The 52 newest weekly rows.
SELECT week_start, week_end, year, week_number, fire_count, high_confidence_count, day_fires,
       night_fires, avg_frp_mw, total_frp_mw, alert_threshold_exceeded, prev_week_fire_count,
       wow_change_pct
FROM weekly_fire_mart ORDER BY week_start DESC LIMIT 52
