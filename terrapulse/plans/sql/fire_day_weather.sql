-- Every raw detection with the readings of the nearest station that reported on
-- its day; a brute-force statement, for checking only.
WITH days AS (
  SELECT o.*, s.latitude, s.longitude,
         max(CASE WHEN precipitation_mm > 0 THEN measure_date END)
           OVER (PARTITION BY station_code ORDER BY measure_date) AS last_rain
  FROM staged_observation_table o JOIN station_table s USING (station_code)
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
), ranked AS (
  SELECT f.latitude, f.longitude, f.acq_date, f.acq_time, d.station_code, d.temp_max_c, d.humidity_pct, d.wind_speed_ms,
         d.precipitation_mm, d.last_rain,
         (f.latitude - d.latitude) * (f.latitude - d.latitude)
         + (f.longitude - d.longitude) * (f.longitude - d.longitude) AS square
  FROM raw_fire_table f LEFT JOIN days d ON f.acq_date = d.measure_date
  QUALIFY row_number() OVER (PARTITION BY f.latitude, f.longitude, f.acq_date, f.acq_time
                             ORDER BY square, d.station_code) = 1
)
SELECT latitude, longitude, acq_date, acq_time, station_code, sqrt(square) AS distance_deg, temp_max_c, humidity_pct,
       wind_speed_ms, precipitation_mm, CAST(acq_date - last_rain AS INTEGER) AS days_since_rain
FROM ranked
