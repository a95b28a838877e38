-- Raw price table: in-region rows replayed in (landed_at, source_url, row_no)
-- order, last prices winning, unit and source from the first row, stamped when
-- a row inserted the key or changed a price; then flagged fallback rows for
-- products with no candidate at all.
WITH cand AS (
  SELECT *, lag(price_per_sack) OVER w AS prev_sack, lag(price_per_ton) OVER w AS prev_ton,
         row_number() OVER w AS n
  FROM validated_price_rows WHERE in_region
  WINDOW w AS (PARTITION BY product, reference_date, state ORDER BY landed_at, source_url, row_no)
), merged AS (
  SELECT product, reference_date, state,
    last(price_per_sack ORDER BY landed_at, source_url, row_no) AS price_per_sack,
    last(price_per_ton ORDER BY landed_at, source_url, row_no) AS price_per_ton,
    first(unit ORDER BY landed_at, source_url, row_no) AS unit,
    first(source_url ORDER BY landed_at, source_url, row_no) AS source_url,
    false AS is_fallback,
    max(CASE WHEN n = 1 OR price_per_sack IS DISTINCT FROM prev_sack
                  OR price_per_ton IS DISTINCT FROM prev_ton THEN landed_at END) AS ingested_at
  FROM cand GROUP BY product, reference_date, state
)
SELECT * FROM merged
UNION ALL
SELECT product, reference_date, state, price_per_sack, CAST(NULL AS DOUBLE), unit,
       CAST(NULL AS VARCHAR), true, (SELECT max(landed_at) FROM price_sheet_rows)
FROM price_fallbacks
WHERE product NOT IN (SELECT product FROM validated_price_rows WHERE in_region)
