-- Region totals with the previous year's total and a filled change.
SELECT year, area_km2, prev_year_area_km2,
  CASE WHEN prev_year_area_km2 > 0 THEN
    sign(CAST(100000 * (CAST(area_km2 AS DECIMAL(20,2)) - CAST(prev_year_area_km2 AS DECIMAL(20,2))) AS HUGEINT))
    * ((2 * abs(CAST(100000 * (CAST(area_km2 AS DECIMAL(20,2)) - CAST(prev_year_area_km2 AS DECIMAL(20,2))) AS HUGEINT))
        + CAST(100 * CAST(prev_year_area_km2 AS DECIMAL(20,2)) AS HUGEINT))
       // (2 * CAST(100 * CAST(prev_year_area_km2 AS DECIMAL(20,2)) AS HUGEINT))) / 10.0 END AS yoy_change_pct
FROM (SELECT year, area_km2, lag(area_km2) OVER (ORDER BY year) AS prev_year_area_km2
      FROM annual_clearing_mart WHERE state_code = 'BR_CERRADO')
