-- Values outside the declared accepted sets (NULLs never fail).
SELECT table_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'load_fire_detections' AS table_name, 'confidence' AS column_name,
         count(*) FILTER (WHERE confidence NOT IN ('l', 'n', 'h')) AS failures FROM raw_fire_table
  UNION ALL SELECT 'load_fire_detections', 'daynight',
         count(*) FILTER (WHERE daynight NOT IN ('D', 'N')) FROM raw_fire_table
  UNION ALL SELECT 'stage_fires', 'detection_confidence',
         count(*) FILTER (WHERE detection_confidence NOT IN ('low', 'nominal', 'high')) FROM staged_fire_table
  UNION ALL SELECT 'stage_fires', 'day_or_night',
         count(*) FILTER (WHERE day_or_night NOT IN ('day', 'night')) FROM staged_fire_table
  UNION ALL SELECT 'stage_clearing', 'class_label',
         count(*) FILTER (WHERE class_label NOT IN ('Desmatamento', 'Regeneração', 'Outros')) FROM staged_clearing_table
  UNION ALL SELECT 'stage_prices', 'product',
         count(*) FILTER (WHERE product NOT IN ('soja', 'milho', 'algodao', 'sorgo', 'cana_de_acucar')) FROM staged_price_table
  UNION ALL SELECT 'prices_monthly', 'product',
         count(*) FILTER (WHERE product NOT IN ('soja', 'milho', 'algodao', 'sorgo', 'cana_de_acucar')) FROM monthly_price_mart
)
