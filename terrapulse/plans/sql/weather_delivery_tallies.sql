-- Per weather delivery: readings, rejected, unknown stations, repeats, loaded.
WITH tagged AS (
  SELECT r.*, s.station_code IS NOT NULL AS known
  FROM validated_readings r LEFT JOIN station_table s ON r.station_code = s.station_code
), ranked AS (
  SELECT *, CASE WHEN valid AND known THEN row_number() OVER (
              PARTITION BY valid AND known, station_code, measure_date
              ORDER BY landed_at, delivery, reading_id) END AS copy_no
  FROM tagged
)
SELECT delivery, min(landed_at) AS landed_at, count(*) AS readings,
       count(*) FILTER (WHERE NOT valid) AS rejected,
       count(*) FILTER (WHERE valid AND NOT known) AS unknown_station,
       count(*) FILTER (WHERE copy_no > 1) AS repeats,
       count(*) FILTER (WHERE copy_no = 1) AS loaded
FROM ranked GROUP BY delivery
