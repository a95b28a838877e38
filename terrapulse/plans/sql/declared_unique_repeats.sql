-- Values repeated in the columns declared unique.
SELECT table_name, column_name, value, occurrences FROM (
  SELECT 'stage_fires' AS table_name, 'fire_id' AS column_name, fire_id AS value, count(*) AS occurrences
  FROM staged_fire_table WHERE fire_id IS NOT NULL GROUP BY fire_id
  UNION ALL SELECT 'stage_clearing', 'deforestation_id', deforestation_id, count(*)
  FROM staged_clearing_table WHERE deforestation_id IS NOT NULL GROUP BY deforestation_id
  UNION ALL SELECT 'stage_observations', 'observation_id', observation_id, count(*)
  FROM staged_observation_table WHERE observation_id IS NOT NULL GROUP BY observation_id
  UNION ALL SELECT 'stage_prices', 'price_id', price_id, count(*)
  FROM staged_price_table WHERE price_id IS NOT NULL GROUP BY price_id
  UNION ALL SELECT 'fires_weekly', 'week_start', CAST(week_start AS VARCHAR), count(*)
  FROM weekly_fire_mart WHERE week_start IS NOT NULL GROUP BY week_start
) WHERE occurrences > 1
