-- Rejected landed rows per feed and failed rule.
SELECT source, rule, count(*) AS rejected_rows FROM (
  SELECT 'fires' AS source, unnest(errors) AS rule FROM validated_fire_lines
  UNION ALL SELECT 'clearing', unnest(errors) FROM validated_clearing_features
  UNION ALL SELECT 'stations', unnest(errors) FROM validated_station_entries
  UNION ALL SELECT 'weather', unnest(errors) FROM validated_readings
  UNION ALL SELECT 'prices', unnest(errors) FROM validated_price_rows
) GROUP BY source, rule
