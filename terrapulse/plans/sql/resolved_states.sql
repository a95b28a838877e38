-- Each distinct raw clearing state text with the state code it resolves to.
SELECT raw_state,
  CASE
    WHEN folded IN ('goias', 'mato grosso', 'mato grosso do sul', 'minas gerais', 'bahia',
                    'tocantins', 'sao paulo', 'parana', 'piaui', 'maranhao', 'distrito federal')
    THEN CASE folded WHEN 'goias' THEN 'GO' WHEN 'mato grosso' THEN 'MT'
                     WHEN 'mato grosso do sul' THEN 'MS' WHEN 'minas gerais' THEN 'MG'
                     WHEN 'bahia' THEN 'BA' WHEN 'tocantins' THEN 'TO' WHEN 'sao paulo' THEN 'SP'
                     WHEN 'parana' THEN 'PR' WHEN 'piaui' THEN 'PI' WHEN 'maranhao' THEN 'MA'
                     WHEN 'distrito federal' THEN 'DF' END
    WHEN regexp_full_match(folded, '[a-z]{2}') THEN upper(folded)
  END AS state_code
FROM (
  SELECT raw_state, strip_accents(lower(regexp_replace(raw_state, '^\s+|\s+$', '', 'g'))) AS folded
  FROM (SELECT DISTINCT properties.state AS raw_state FROM clearing_features)
)
