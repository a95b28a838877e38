-- The newest weekly row's summary.
SELECT week_start, fire_count, wow_change_pct, alert_threshold_exceeded, total_frp_mw
FROM weekly_fire_mart ORDER BY week_start DESC LIMIT 1
