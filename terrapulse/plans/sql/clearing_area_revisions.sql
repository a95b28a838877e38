-- Keys whose summed area a later release changed, with the area before and after.
SELECT delivery, landed_at, year, state, municipality,
       CAST(prev AS DOUBLE) AS previous_area_km2, CAST(area AS DOUBLE) AS area_km2
FROM (
  SELECT *, lag(area) OVER (PARTITION BY year, state, municipality ORDER BY landed_at, delivery) AS prev
  FROM (SELECT landed_at, delivery, year, state, municipality,
               sum(CAST(area_km2 AS DECIMAL(30,10))) AS area
        FROM validated_clearing_features
        WHERE in_region AND year BETWEEN 2010 AND 2024 GROUP BY ALL)
) WHERE prev IS NOT NULL AND prev <> area
