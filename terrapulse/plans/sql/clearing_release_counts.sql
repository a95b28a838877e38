-- Per clearing release: features, rejected, out of scope, keys and how the
-- merge treated them.
WITH totals AS (
  SELECT landed_at, delivery, year, state, municipality,
         sum(CAST(area_km2 AS DECIMAL(30,10))) AS area
  FROM validated_clearing_features
  WHERE in_region AND year BETWEEN 2010 AND 2024 GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER w AS n, lag(area) OVER w AS prev
  FROM totals WINDOW w AS (PARTITION BY year, state, municipality ORDER BY landed_at, delivery)
), per_key AS (
  SELECT landed_at, delivery, count(*) AS keys, count(*) FILTER (WHERE n = 1) AS inserted,
         count(*) FILTER (WHERE n > 1 AND area <> prev) AS changed,
         count(*) FILTER (WHERE n > 1 AND area = prev) AS unchanged
  FROM marked GROUP BY ALL
), per_release AS (
  SELECT landed_at, delivery, count(*) AS features, count(*) FILTER (WHERE NOT valid) AS rejected,
         count(*) FILTER (WHERE valid AND NOT (in_region AND year BETWEEN 2010 AND 2024)) AS out_of_scope
  FROM validated_clearing_features GROUP BY ALL
)
SELECT r.delivery, r.landed_at, r.features, r.rejected, r.out_of_scope,
       coalesce(k.keys, 0) AS keys, coalesce(k.inserted, 0) AS inserted,
       coalesce(k.changed, 0) AS changed, coalesce(k.unchanged, 0) AS unchanged
FROM per_release r LEFT JOIN per_key k USING (landed_at, delivery)
