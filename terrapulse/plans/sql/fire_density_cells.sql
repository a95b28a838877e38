-- Detections per half-degree cell, floors toward minus infinity.
SELECT cell_lat, cell_lon, CAST(cell_lat * 0.5 AS DOUBLE) AS lat_min,
       CAST(cell_lon * 0.5 AS DOUBLE) AS lon_min, count(*) AS fire_count,
       CAST(round(sum(CAST(frp AS DECIMAL(30,10))), 2) AS DOUBLE) AS total_frp_mw,
       max(frp) AS max_frp_mw
FROM (
  SELECT *, CAST(floor(CAST(latitude AS DECIMAL(30,10)) / 0.5) AS BIGINT) AS cell_lat,
            CAST(floor(CAST(longitude AS DECIMAL(30,10)) / 0.5) AS BIGINT) AS cell_lon
  FROM raw_fire_table
) GROUP BY cell_lat, cell_lon
