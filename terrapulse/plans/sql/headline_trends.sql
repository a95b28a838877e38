-- Trend labels of the headline changes and the area-to-yardstick ratio.
SELECT
  CASE WHEN coalesce(fires_wow_pct, 0) > 10 THEN 'rising'
       WHEN coalesce(fires_wow_pct, 0) < -5 THEN 'falling' ELSE 'steady' END AS fires_trend,
  CASE WHEN coalesce(deforestation_yoy_pct, 0) > 0 THEN 'rising' ELSE 'falling' END AS clearing_trend,
  CASE WHEN coalesce(soja_mom_pct, 0) > 5 THEN 'rising'
       WHEN coalesce(soja_mom_pct, 0) < -5 THEN 'falling' ELSE 'steady' END AS soja_trend,
  CASE WHEN coalesce(milho_mom_pct, 0) > 5 THEN 'rising'
       WHEN coalesce(milho_mom_pct, 0) < -5 THEN 'falling' ELSE 'steady' END AS milho_trend,
  latest_year_deforestation_km2 / 5765.0 AS clearing_vs_yardstick
FROM headline_indicators
