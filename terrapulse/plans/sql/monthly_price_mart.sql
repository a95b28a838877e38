-- Monthly mean prices per product and state with the month-over-month change
-- of the sack price (previous row of the series, gaps skipped).
WITH months AS (
  SELECT CAST(date_trunc('month', reference_date) AS DATE) AS reference_month, product, state_code,
    CAST(sum(price_per_sack_brl) * 100 AS HUGEINT) AS s1, count(price_per_sack_brl) AS n1,
    CAST(sum(price_per_ton_brl) * 100 AS HUGEINT) AS s2, count(price_per_ton_brl) AS n2,
    count(*) AS record_count
  FROM staged_price_table GROUP BY ALL
), rounded AS (
  SELECT reference_month, product, state_code,
    CASE WHEN n1 > 0 THEN sign(s1) * ((2 * abs(s1) + n1) // (2 * n1)) END AS sack_cents,
    CASE WHEN n2 > 0 THEN sign(s2) * ((2 * abs(s2) + n2) // (2 * n2)) END AS ton_cents,
    record_count
  FROM months
), lagged AS (
  SELECT *, lag(sack_cents) OVER (PARTITION BY product, state_code ORDER BY reference_month) AS prev_cents
  FROM rounded
)
SELECT reference_month, product, state_code, sack_cents / 100.0 AS avg_price_per_sack_brl,
  ton_cents / 100.0 AS avg_price_per_ton_brl, record_count, prev_cents / 100.0 AS prev_month_price,
  CASE WHEN prev_cents > 0 THEN
    sign(1000 * (sack_cents - prev_cents))
    * ((2 * abs(1000 * (sack_cents - prev_cents)) + prev_cents) // (2 * prev_cents)) / 10.0 END
    AS mom_change_pct,
  CAST(year(reference_month) AS INTEGER) AS year, CAST(month(reference_month) AS INTEGER) AS month
FROM lagged
