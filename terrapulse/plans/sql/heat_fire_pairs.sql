-- Pearson correlation of monthly mean max temperature across states and
-- monthly staged detections.
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM (SELECT year_month, avg(avg_temp_max_c) AS x FROM climate_monthly_mart GROUP BY year_month
      HAVING avg(avg_temp_max_c) IS NOT NULL) t
JOIN (SELECT CAST(date_trunc('month', acquired_date) AS DATE) AS year_month,
             CAST(count(*) AS DOUBLE) AS y
      FROM staged_fire_table GROUP BY ALL) f USING (year_month)
