-- Raw fire table: in-box detections, one per natural key, the first copy by
-- (landed_at, delivery, line_no) winning.
SELECT record_id, latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, satellite,
       instrument, confidence, version, bright_ti5, frp, daynight, landed_at AS ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, acq_date, acq_time
                               ORDER BY landed_at, delivery, line_no) AS copy_no
  FROM validated_fire_lines WHERE in_box
) WHERE copy_no = 1
