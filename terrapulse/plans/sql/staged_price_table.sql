-- Staged prices with fixed precision; the tonne price derived from the
-- unrounded sack price when absent.
SELECT md5(concat_ws('-', product, CAST(reference_date AS VARCHAR), state)) AS price_id,
  product, reference_date, upper(state) AS state_code,
  CAST(price_per_sack AS DECIMAL(10,2)) AS price_per_sack_brl,
  CAST(coalesce(CAST(price_per_ton AS DECIMAL(10,2)),
                CAST(sign(s) * ((2 * abs(s) + 6000000) // 12000000) AS DECIMAL(12,0)) * 0.01)
       AS DECIMAL(10,2)) AS price_per_ton_brl,
  unit, source_url, is_fallback, ingested_at
FROM (
  SELECT *, CAST(CAST(price_per_sack AS DECIMAL(30,10)) * 10000000000 AS HUGEINT) AS s
  FROM raw_price_table
) WHERE price_per_sack IS NOT NULL OR price_per_ton IS NOT NULL
