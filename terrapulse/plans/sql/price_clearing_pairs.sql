-- Per product, Pearson correlation of yearly mean sack price and cleared area
-- by (year, state).
SELECT product, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN y IS NOT NULL THEN x END) > 0
        AND stddev_samp(CASE WHEN x IS NOT NULL THEN y END) > 0
       THEN covar_samp(x, y) / (stddev_samp(CASE WHEN y IS NOT NULL THEN x END)
                                * stddev_samp(CASE WHEN x IS NOT NULL THEN y END)) END AS r
FROM (SELECT product, year, state_code, avg(avg_price_per_sack_brl) AS x
      FROM monthly_price_mart GROUP BY ALL) p
LEFT JOIN (SELECT year, state_code, area_km2 AS y FROM annual_clearing_mart
           WHERE state_code <> 'BR_CERRADO') c USING (year, state_code)
GROUP BY product
