-- Weekly fire mart with counts, FRP statistics (exact, rounded half away from
-- zero), the threshold flag and the week-over-week change.
SELECT week_start, week_end, year, week_number, fire_count, high_confidence_count,
       nominal_confidence_count, day_fires, night_fires, avg_frp_mw, max_frp_mw, total_frp_mw,
       alert_threshold_exceeded, prev_week_fire_count,
       CASE WHEN prev_week_fire_count > 0 THEN
         sign(1000 * (fire_count - prev_week_fire_count))
         * ((2 * abs(1000 * (fire_count - prev_week_fire_count)) + prev_week_fire_count)
            // (2 * prev_week_fire_count)) / 10.0 END AS wow_change_pct
FROM (
  SELECT *, lag(fire_count) OVER (ORDER BY week_start) AS prev_week_fire_count
  FROM (
    SELECT CAST(date_trunc('week', acquired_date) AS DATE) AS week_start,
           CAST(date_trunc('week', acquired_date) AS DATE) + 6 AS week_end,
           CAST(isoyear(date_trunc('week', acquired_date)) AS INTEGER) AS year,
           CAST(week(date_trunc('week', acquired_date)) AS INTEGER) AS week_number,
           count(*) AS fire_count,
           count(*) FILTER (WHERE detection_confidence = 'high') AS high_confidence_count,
           count(*) FILTER (WHERE detection_confidence = 'nominal') AS nominal_confidence_count,
           count(*) FILTER (WHERE day_or_night = 'day') AS day_fires,
           count(*) FILTER (WHERE day_or_night = 'night') AS night_fires,
           sign(sum(CAST(fire_radiative_power_mw AS DECIMAL(30,10))) * 10000000000)
             * ((2 * abs(CAST(sum(CAST(fire_radiative_power_mw AS DECIMAL(30,10))) * 10000000000 AS HUGEINT))
                 + count(fire_radiative_power_mw) * 100000000)
                // (2 * count(fire_radiative_power_mw) * 100000000)) / 100.0 AS avg_frp_mw,
           CAST(round(max(CAST(fire_radiative_power_mw AS DECIMAL(30,10))), 2) AS DOUBLE) AS max_frp_mw,
           CAST(round(sum(CAST(fire_radiative_power_mw AS DECIMAL(30,10))), 2) AS DOUBLE) AS total_frp_mw,
           count(*) >= 1000 AS alert_threshold_exceeded
    FROM staged_fire_table GROUP BY ALL
  )
)
