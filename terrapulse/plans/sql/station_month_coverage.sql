-- Per month and state: catalog stations, reporting stations, kept station-days
-- against stations times days in month, and rejected landed readings.
WITH stations AS (SELECT station_code, state AS state_code FROM station_table),
per_state AS (SELECT state_code, count(*) AS stations FROM stations GROUP BY state_code),
landed AS (
  SELECT CAST(date_trunc('month', r.measure_date) AS DATE) AS year_month, s.state_code,
         count(*) FILTER (WHERE NOT r.valid) AS rejected_readings
  FROM validated_readings r JOIN stations s USING (station_code)
  WHERE r.measure_date IS NOT NULL GROUP BY ALL
), kept AS (
  SELECT CAST(date_trunc('month', measure_date) AS DATE) AS year_month, upper(state) AS state_code,
         count(DISTINCT station_code) AS reporting_stations, count(*) AS station_days
  FROM raw_observation_table GROUP BY ALL
)
SELECT l.year_month, l.state_code, p.stations,
       coalesce(k.reporting_stations, 0) AS reporting_stations,
       coalesce(k.station_days, 0) AS station_days,
       p.stations * day(last_day(l.year_month)) AS expected_station_days,
       sign(1000 * coalesce(k.station_days, 0))
         * ((2 * abs(1000 * coalesce(k.station_days, 0)) + p.stations * day(last_day(l.year_month)))
            // (2 * p.stations * day(last_day(l.year_month)))) / 10.0 AS coverage_pct,
       l.rejected_readings
FROM landed l LEFT JOIN kept k USING (year_month, state_code) JOIN per_state p USING (state_code)
