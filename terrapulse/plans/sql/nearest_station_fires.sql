-- Every raw detection with its nearest merged station (Euclidean degrees),
-- ties to the smaller code; a brute-force statement, for checking only.
SELECT f.latitude, f.longitude, f.acq_date, f.acq_time,
       arg_min(s.station_code, (s.d2, s.station_code)) AS station_code,
       arg_min(s.state, (s.d2, s.station_code)) AS state,
       sqrt(min(s.d2)) AS distance_deg
FROM raw_fire_table f
LEFT JOIN LATERAL (
  SELECT station_code, state,
         (f.latitude - latitude) * (f.latitude - latitude)
         + (f.longitude - longitude) * (f.longitude - longitude) AS d2
  FROM station_table WHERE latitude IS NOT NULL AND longitude IS NOT NULL
) s ON true
GROUP BY f.latitude, f.longitude, f.acq_date, f.acq_time
