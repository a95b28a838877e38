-- The newest monthly row of every product and state series.
SELECT product, state_code, reference_month, avg_price_per_sack_brl, mom_change_pct
FROM (SELECT *, row_number() OVER (PARTITION BY product, state_code ORDER BY reference_month DESC) AS r
      FROM monthly_price_mart) WHERE r = 1
