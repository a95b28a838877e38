-- Cleared area per municipality (one spelling) and year: the last release's sum,
-- its running total, and rank and share within the state.
WITH named AS (
  SELECT landed_at, delivery, year, state AS state_code, area_km2,
         coalesce(nullif(trim(regexp_replace(strip_accents(upper(municipality)), '[\s\p{Z}]+', ' ', 'g')), ''),
                  'ESTADO') AS municipality_name
  FROM validated_clearing_features WHERE in_region AND year BETWEEN 2010 AND 2024
), latest AS (
  SELECT year, state_code, municipality_name, round(last(area ORDER BY landed_at, delivery), 4) AS area
  FROM (SELECT landed_at, delivery, year, state_code, municipality_name, sum(CAST(area_km2 AS DECIMAL(30,10))) AS area
        FROM named GROUP BY ALL)
  GROUP BY ALL
), totals AS (
  SELECT *, sum(area) OVER (PARTITION BY year, state_code) AS total,
         sum(area) OVER (PARTITION BY state_code, municipality_name ORDER BY year) AS so_far FROM latest
)
SELECT year, state_code, municipality_name, CAST(area AS DOUBLE) AS area_km2, CAST(so_far AS DOUBLE) AS cumulative_area_km2,
       CAST(rank() OVER (PARTITION BY year, state_code ORDER BY area DESC) AS INTEGER) AS rank_in_state,
       CASE WHEN total > 0 THEN (CAST(area * 10000 AS HUGEINT) * 2000 + CAST(total * 10000 AS HUGEINT))
                                // (2 * CAST(total * 10000 AS HUGEINT)) / 10.0 END AS share_pct
FROM totals
