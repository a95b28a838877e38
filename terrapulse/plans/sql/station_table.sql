-- Current station table: snapshots applied in (landed_at, delivery) order, the
-- greatest catalog_row_id winning within a snapshot; name and coordinates from
-- the newest snapshot, state, altitude and type from the first.
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code, landed_at, delivery
                                 ORDER BY catalog_row_id DESC) AS rn
    FROM validated_station_entries WHERE in_region
  ) WHERE rn = 1
), ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY station_code ORDER BY landed_at, delivery) AS first_rank,
    row_number() OVER (PARTITION BY station_code ORDER BY landed_at DESC, delivery DESC) AS last_rank
  FROM winners
)
SELECT f.station_code, l.station_name, f.state, l.latitude, l.longitude, f.altitude_m,
       f.station_type
FROM ordered f JOIN ordered l
  ON f.station_code = l.station_code AND f.first_rank = 1 AND l.last_rank = 1
