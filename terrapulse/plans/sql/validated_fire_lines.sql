-- Every landed fire line typed and checked: parsed values, failed rules in
-- field order, validity and region-box membership.
WITH typed AS (
  SELECT record_id, delivery, landed_at, line_no,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isinf(TRY_CAST(trim(latitude) AS DOUBLE)) THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isinf(TRY_CAST(trim(longitude) AS DOUBLE)) THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trim(bright_ti4), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isinf(TRY_CAST(trim(bright_ti4) AS DOUBLE)) THEN TRY_CAST(trim(bright_ti4) AS DOUBLE) END AS bright_ti4,
    CASE WHEN regexp_full_match(trim(scan), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isinf(TRY_CAST(trim(scan) AS DOUBLE)) THEN TRY_CAST(trim(scan) AS DOUBLE) END AS scan,
    CASE WHEN regexp_full_match(trim(track), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isinf(TRY_CAST(trim(track) AS DOUBLE)) THEN TRY_CAST(trim(track) AS DOUBLE) END AS track,
    CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(acq_date, '%Y-%m-%d') AS DATE) END AS acq_date,
    CASE WHEN regexp_full_match(trim(acq_time), '[+-]?[0-9]+') THEN TRY_CAST(trim(acq_time) AS INTEGER) END AS acq_time,
    satellite, instrument, confidence, version,
    CASE WHEN regexp_full_match(trim(bright_ti5), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isinf(TRY_CAST(trim(bright_ti5) AS DOUBLE)) THEN TRY_CAST(trim(bright_ti5) AS DOUBLE) END AS bright_ti5,
    CASE WHEN regexp_full_match(trim(frp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isinf(TRY_CAST(trim(frp) AS DOUBLE)) THEN TRY_CAST(trim(frp) AS DOUBLE) END AS frp,
    daynight
  FROM fire_detections
), checked AS (
  SELECT *, list_filter([
      CASE WHEN latitude IS NULL OR latitude NOT BETWEEN -90 AND 90 THEN 'latitude' END,
      CASE WHEN longitude IS NULL OR longitude NOT BETWEEN -180 AND 180 THEN 'longitude' END,
      CASE WHEN bright_ti4 IS NULL THEN 'bright_ti4' END,
      CASE WHEN scan IS NULL OR scan <= 0 THEN 'scan' END,
      CASE WHEN track IS NULL OR track <= 0 THEN 'track' END,
      CASE WHEN acq_date IS NULL THEN 'acq_date' END,
      CASE WHEN acq_time IS NULL THEN 'acq_time' END,
      CASE WHEN satellite IS NULL OR length(satellite) > 10 THEN 'satellite' END,
      CASE WHEN instrument IS NULL OR instrument <> 'VIIRS' THEN 'instrument' END,
      CASE WHEN confidence IS NULL OR confidence NOT IN ('l', 'n', 'h') THEN 'confidence' END,
      CASE WHEN version IS NULL OR length(version) > 20 THEN 'version' END,
      CASE WHEN bright_ti5 IS NULL THEN 'bright_ti5' END,
      CASE WHEN frp IS NULL OR frp < 0 THEN 'frp' END,
      CASE WHEN daynight IS NULL OR daynight NOT IN ('D', 'N') THEN 'daynight' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM typed
)
SELECT *, len(errors) = 0 AS valid,
       len(errors) = 0 AND longitude BETWEEN -60 AND -41 AND latitude BETWEEN -24 AND -2 AS in_box
FROM checked
