-- Staged detections: fixed-precision position, decoded labels, UTC time of day.
SELECT
  md5(concat_ws('-', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR),
                CAST(acq_date AS VARCHAR), CAST(acq_time AS VARCHAR))) AS fire_id,
  CAST(latitude AS DECIMAL(9,6)) AS latitude,
  CAST(longitude AS DECIMAL(9,6)) AS longitude,
  acq_date AS acquired_date,
  CASE WHEN acq_time BETWEEN 0 AND 9999 THEN lpad(CAST(acq_time AS VARCHAR), 4, '0') END AS acquired_time_utc,
  CASE WHEN acq_time >= 0 AND acq_time // 100 <= 23 AND acq_time % 100 <= 59
       THEN CAST(acq_date AS TIMESTAMP) + to_hours(acq_time // 100) + to_minutes(acq_time % 100) END
    AS acquired_at_utc,
  bright_ti4 AS brightness_ti4_kelvin, bright_ti5 AS brightness_ti5_kelvin,
  frp AS fire_radiative_power_mw, scan, track, satellite, instrument,
  CASE confidence WHEN 'l' THEN 'low' WHEN 'n' THEN 'nominal' WHEN 'h' THEN 'high' END AS detection_confidence,
  CASE daynight WHEN 'D' THEN 'day' WHEN 'N' THEN 'night' END AS day_or_night,
  version AS firms_version, ingested_at
FROM raw_fire_table
