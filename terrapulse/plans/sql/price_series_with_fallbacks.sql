-- Monthly price series plus flagged fallback rows for expected products
-- (soja, milho, algodao) that have no monthly row.
SELECT reference_month, product, state_code, year, month, avg_price_per_sack_brl,
       avg_price_per_ton_brl, mom_change_pct, prev_month_price, false AS is_fallback
FROM monthly_price_mart
UNION ALL
SELECT CAST(date_trunc('month', reference_date) AS DATE), product, state,
       CAST(year(reference_date) AS INTEGER), CAST(month(reference_date) AS INTEGER), price_per_sack,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), true
FROM price_fallbacks
WHERE product IN ('soja', 'milho', 'algodao')
  AND product NOT IN (SELECT product FROM monthly_price_mart)
