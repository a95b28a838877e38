-- NULL counts of the columns declared never NULL.
SELECT table_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'load_fire_detections' AS table_name, c AS column_name, f AS failures FROM (
    SELECT unnest(['latitude', 'longitude', 'acq_date', 'acq_time', 'frp']) AS c,
           unnest([count(*) FILTER (WHERE latitude IS NULL), count(*) FILTER (WHERE longitude IS NULL),
                   count(*) FILTER (WHERE acq_date IS NULL), count(*) FILTER (WHERE acq_time IS NULL),
                   count(*) FILTER (WHERE frp IS NULL)]) AS f FROM raw_fire_table)
  UNION ALL SELECT 'stage_fires', c, f FROM (
    SELECT unnest(['fire_id', 'acquired_date', 'latitude', 'longitude']) AS c,
           unnest([count(*) FILTER (WHERE fire_id IS NULL), count(*) FILTER (WHERE acquired_date IS NULL),
                   count(*) FILTER (WHERE latitude IS NULL), count(*) FILTER (WHERE longitude IS NULL)]) AS f
    FROM staged_fire_table)
  UNION ALL SELECT 'fires_weekly', c, f FROM (
    SELECT unnest(['week_start', 'fire_count']) AS c,
           unnest([count(*) FILTER (WHERE week_start IS NULL), count(*) FILTER (WHERE fire_count IS NULL)]) AS f
    FROM weekly_fire_mart)
  UNION ALL SELECT 'stage_clearing', c, f FROM (
    SELECT unnest(['deforestation_id', 'deforestation_year', 'state_code', 'area_km2']) AS c,
           unnest([count(*) FILTER (WHERE deforestation_id IS NULL), count(*) FILTER (WHERE deforestation_year IS NULL),
                   count(*) FILTER (WHERE state_code IS NULL), count(*) FILTER (WHERE area_km2 IS NULL)]) AS f
    FROM staged_clearing_table)
  UNION ALL SELECT 'clearing_annual', c, f FROM (
    SELECT unnest(['year', 'state_code', 'area_km2']) AS c,
           unnest([count(*) FILTER (WHERE year IS NULL), count(*) FILTER (WHERE state_code IS NULL),
                   count(*) FILTER (WHERE area_km2 IS NULL)]) AS f FROM annual_clearing_mart)
  UNION ALL SELECT 'stage_observations', c, f FROM (
    SELECT unnest(['observation_id', 'station_code', 'measure_date']) AS c,
           unnest([count(*) FILTER (WHERE observation_id IS NULL), count(*) FILTER (WHERE station_code IS NULL),
                   count(*) FILTER (WHERE measure_date IS NULL)]) AS f FROM staged_observation_table)
  UNION ALL SELECT 'climate_monthly', c, f FROM (
    SELECT unnest(['year_month', 'state_code', 'observation_count']) AS c,
           unnest([count(*) FILTER (WHERE year_month IS NULL), count(*) FILTER (WHERE state_code IS NULL),
                   count(*) FILTER (WHERE observation_count IS NULL)]) AS f FROM climate_monthly_mart)
  UNION ALL SELECT 'stage_prices', c, f FROM (
    SELECT unnest(['price_id', 'product', 'reference_date', 'state_code']) AS c,
           unnest([count(*) FILTER (WHERE price_id IS NULL), count(*) FILTER (WHERE product IS NULL),
                   count(*) FILTER (WHERE reference_date IS NULL), count(*) FILTER (WHERE state_code IS NULL)]) AS f
    FROM staged_price_table)
  UNION ALL SELECT 'prices_monthly', c, f FROM (
    SELECT unnest(['reference_month', 'product', 'state_code']) AS c,
           unnest([count(*) FILTER (WHERE reference_month IS NULL), count(*) FILTER (WHERE product IS NULL),
                   count(*) FILTER (WHERE state_code IS NULL)]) AS f FROM monthly_price_mart)
)
