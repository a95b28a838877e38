-- Every landed station catalog entry typed and checked, with region membership.
SELECT *, len(errors) = 0 AS valid,
       len(errors) = 0 AND state IN ('GO', 'MT', 'MS', 'MG', 'BA', 'TO', 'SP', 'PI', 'MA', 'DF')
         AS in_region
FROM (
  SELECT catalog_row_id, delivery, landed_at, station_code, station_name, state, latitude,
         longitude, altitude_m, station_type,
         list_filter([
           CASE WHEN station_code IS NULL OR station_code = '' THEN 'station_code' END,
           CASE WHEN latitude IS NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL THEN 'longitude' END,
           CASE WHEN alt_given AND altitude_m IS NULL THEN 'altitude_m' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM (
    SELECT catalog_row_id, delivery, landed_at, CD_ESTACAO AS station_code,
      coalesce(DC_NOME, '') AS station_name,
      upper(regexp_replace(SG_ESTADO, '^\s+|\s+$', '', 'g')) AS state,
      CASE WHEN VL_LATITUDE IS NULL OR VL_LATITUDE = '' THEN 0.0
           WHEN regexp_full_match(trim(VL_LATITUDE), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(VL_LATITUDE) AS DOUBLE) END AS latitude,
      CASE WHEN VL_LONGITUDE IS NULL OR VL_LONGITUDE = '' THEN 0.0
           WHEN regexp_full_match(trim(VL_LONGITUDE), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(VL_LONGITUDE) AS DOUBLE) END AS longitude,
      VL_ALTITUDE IS NOT NULL AND VL_ALTITUDE <> '' AS alt_given,
      CASE WHEN regexp_full_match(trim(VL_ALTITUDE), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(VL_ALTITUDE) AS DOUBLE) END AS altitude_m,
      'T' AS station_type
    FROM station_catalog
  )
)
