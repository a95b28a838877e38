-- Every landed daily reading typed and checked; sentinels become NULL.
WITH parsed AS (
  SELECT reading_id, delivery, landed_at, station_code,
    CASE WHEN regexp_full_match(DT_MEDICAO, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(DT_MEDICAO, '%Y-%m-%d') AS DATE) END AS measure_date,
    TEM_MAX AS x1, TEM_MIN AS x2, TEM_INS AS x3, CHUVA AS x4, UMD_MED AS x5, VEN_VEL AS x6,
    CASE WHEN regexp_full_match(trim(TEM_MAX), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(TEM_MAX) AS DOUBLE) END AS p1,
    CASE WHEN regexp_full_match(trim(TEM_MIN), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(TEM_MIN) AS DOUBLE) END AS p2,
    CASE WHEN regexp_full_match(trim(TEM_INS), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(TEM_INS) AS DOUBLE) END AS p3,
    CASE WHEN regexp_full_match(trim(CHUVA), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CHUVA) AS DOUBLE) END AS p4,
    CASE WHEN regexp_full_match(trim(UMD_MED), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(UMD_MED) AS DOUBLE) END AS p5,
    CASE WHEN regexp_full_match(trim(VEN_VEL), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(VEN_VEL) AS DOUBLE) END AS p6
  FROM weather_readings
), measures AS (
  SELECT *,
    CASE WHEN p1 <> -9999 THEN p1 END AS temp_max_c,
    CASE WHEN p2 <> -9999 THEN p2 END AS temp_min_c,
    CASE WHEN p3 <> -9999 THEN p3 END AS temp_avg_c,
    CASE WHEN p4 <> -9999 THEN p4 END AS precipitation_mm,
    CASE WHEN p5 <> -9999 THEN p5 END AS humidity_pct,
    CASE WHEN p6 <> -9999 THEN p6 END AS wind_speed_ms
  FROM parsed
)
SELECT reading_id, delivery, landed_at, station_code, measure_date, temp_max_c, temp_min_c,
       temp_avg_c, precipitation_mm, humidity_pct, wind_speed_ms, errors, len(errors) = 0 AS valid
FROM (
  SELECT *, list_filter([
      CASE WHEN measure_date IS NULL THEN 'measure_date' END,
      CASE WHEN coalesce(x1, '') <> '' AND p1 IS NULL THEN 'temp_max_c' END,
      CASE WHEN coalesce(x2, '') <> '' AND p2 IS NULL THEN 'temp_min_c' END,
      CASE WHEN coalesce(x3, '') <> '' AND p3 IS NULL THEN 'temp_avg_c' END,
      CASE WHEN (coalesce(x4, '') <> '' AND p4 IS NULL) OR precipitation_mm < 0 THEN 'precipitation_mm' END,
      CASE WHEN (coalesce(x5, '') <> '' AND p5 IS NULL) OR humidity_pct NOT BETWEEN 0 AND 100 THEN 'humidity_pct' END,
      CASE WHEN (coalesce(x6, '') <> '' AND p6 IS NULL) OR wind_speed_ms < 0 THEN 'wind_speed_ms' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM measures
)
