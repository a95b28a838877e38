-- Every landed clearing feature typed and checked, with region membership.
SELECT *, len(errors) = 0 AS valid,
       len(errors) = 0 AND state IN ('GO', 'MT', 'MS', 'MG', 'BA', 'TO', 'SP', 'PR', 'PI', 'MA', 'DF')
         AS in_region
FROM (
  SELECT *, list_filter([
      CASE WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2100 THEN 'year' END,
      CASE WHEN state IS NULL THEN 'state' END,
      CASE WHEN area_km2 IS NULL OR area_km2 < 0 THEN 'area_km2' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM (
    SELECT f.feature_id, f.delivery, f.landed_at,
      CASE WHEN regexp_full_match(trim(f.properties.year), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(f.properties.year) AS INTEGER) END AS year,
      s.state_code AS state,
      coalesce(f.properties.municipality, '') AS municipality,
      CASE WHEN f.properties.area_km IS NULL OR f.properties.area_km = '' THEN 0.0
           WHEN regexp_full_match(trim(f.properties.area_km), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND NOT isinf(TRY_CAST(trim(f.properties.area_km) AS DOUBLE))
           THEN TRY_CAST(trim(f.properties.area_km) AS DOUBLE) END AS area_km2,
      'Cerrado' AS biome, 'd' AS class_name
    FROM clearing_features f
    LEFT JOIN resolved_states s ON f.properties.state IS NOT DISTINCT FROM s.raw_state
  )
)
