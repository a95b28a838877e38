-- One row of headline indicators; none without a fire week or a region row.
WITH f AS (SELECT * FROM weekly_fire_mart ORDER BY week_start DESC LIMIT 1),
c AS (SELECT * FROM annual_clearing_mart WHERE state_code = 'BR_CERRADO' ORDER BY year DESC LIMIT 1),
s AS (SELECT * FROM monthly_price_mart WHERE product = 'soja' AND state_code = 'GO'
      ORDER BY reference_month DESC LIMIT 1),
m AS (SELECT * FROM monthly_price_mart WHERE product = 'milho' AND state_code = 'GO'
      ORDER BY reference_month DESC LIMIT 1)
SELECT f.week_start AS latest_fire_week, f.fire_count AS latest_week_fires,
  f.prev_week_fire_count, f.wow_change_pct AS fires_wow_pct,
  f.alert_threshold_exceeded AS fire_alert_active, f.total_frp_mw AS latest_week_total_frp,
  c.year AS latest_deforestation_year, c.area_km2 AS latest_year_deforestation_km2,
  c.prev_year_area_km2 AS prev_year_deforestation_km2,
  CASE WHEN c.prev_year_area_km2 > 0 THEN
    sign(CAST(100000 * (CAST(c.area_km2 AS DECIMAL(20,2)) - CAST(c.prev_year_area_km2 AS DECIMAL(20,2))) AS HUGEINT))
    * ((2 * abs(CAST(100000 * (CAST(c.area_km2 AS DECIMAL(20,2)) - CAST(c.prev_year_area_km2 AS DECIMAL(20,2))) AS HUGEINT))
        + CAST(100 * CAST(c.prev_year_area_km2 AS DECIMAL(20,2)) AS HUGEINT))
       // (2 * CAST(100 * CAST(c.prev_year_area_km2 AS DECIMAL(20,2)) AS HUGEINT))) / 10.0 END
    AS deforestation_yoy_pct,
  s.avg_price_per_sack_brl AS soja_price_brl_sc, s.mom_change_pct AS soja_mom_pct,
  m.avg_price_per_sack_brl AS milho_price_brl_sc, m.mom_change_pct AS milho_mom_pct,
  TIMESTAMP '2024-09-10 00:00:00' AS generated_at
FROM f CROSS JOIN c LEFT JOIN s ON true LEFT JOIN m ON true
