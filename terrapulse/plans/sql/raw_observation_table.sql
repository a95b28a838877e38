-- Raw observations: valid readings of merged stations, the first per
-- station-day by (landed_at, delivery, reading_id), with the station's state.
SELECT reading_id, station_code, measure_date, state, temp_max_c, temp_min_c, temp_avg_c,
       precipitation_mm, humidity_pct, wind_speed_ms, landed_at AS ingested_at
FROM (
  SELECT r.*, s.state,
         row_number() OVER (PARTITION BY r.station_code, r.measure_date
                            ORDER BY r.landed_at, r.delivery, r.reading_id) AS copy_no
  FROM validated_readings r JOIN station_table s ON r.station_code = s.station_code
  WHERE r.valid
) WHERE copy_no = 1
