-- Per date d over the threshold: detections dated in [d - 7, d] and the
-- attributed state with most of them (ties to the smaller code).
WITH per_state AS (
  SELECT acq_date + CAST(k AS INTEGER) AS d, state, count(*) AS n
  FROM nearest_station_fires, range(0, 8) AS t(k)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d ORDER BY (state IS NULL), n DESC, state) AS r,
         CAST(sum(n) OVER (PARTITION BY d) AS BIGINT) AS total
  FROM per_state
)
SELECT d - 7 AS window_start, d AS window_end, total AS total_fires,
       CASE WHEN state IS NOT NULL THEN state END AS top_state,
       CASE WHEN state IS NOT NULL THEN n END AS top_state_fires,
       sign(1000 * (total - 500)) * ((2 * abs(1000 * (total - 500)) + 500) // 1000) / 10.0 AS pct_over
FROM ranked WHERE r = 1 AND total > 500
