-- Non-blank workbook rows as product, state, date and price text, matched by
-- trimmed lower-case header names.
WITH rows AS (
  SELECT sheet_row_id, landed_at, row_no, workbook, product_label, cells,
         list_transform(header, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h
  FROM price_sheet_rows
  WHERE list_bool_or(list_transform(cells, lambda c: c IS NOT NULL
                                    AND regexp_replace(c, '^\s+|\s+$', '', 'g') <> ''))
), cells AS (
  SELECT *,
    CASE WHEN coalesce(list_position(h, 'preco'), 0) > 0 THEN cells[list_position(h, 'preco')] END AS c1,
    CASE WHEN coalesce(list_position(h, 'preco_medio'), 0) > 0 THEN cells[list_position(h, 'preco_medio')] END AS c2,
    CASE WHEN coalesce(list_position(h, 'preco_sc_60kg'), 0) > 0 THEN cells[list_position(h, 'preco_sc_60kg')] END AS c3
  FROM rows
)
SELECT sheet_row_id, landed_at, row_no,
  translate(lower(regexp_replace(product_label, '^\s+|\s+$', '', 'g')), ' -', '__') AS product,
  CASE WHEN coalesce(list_position(h, 'uf'), 0) > 0 THEN cells[list_position(h, 'uf')]
       WHEN coalesce(list_position(h, 'estado'), 0) > 0 THEN cells[list_position(h, 'estado')] END
    AS state_text,
  CASE WHEN coalesce(list_position(h, 'data'), 0) > 0 THEN cells[list_position(h, 'data')]
       WHEN coalesce(list_position(h, 'mes'), 0) > 0 THEN cells[list_position(h, 'mes')]
       WHEN coalesce(list_position(h, 'ano'), 0) > 0 THEN cells[list_position(h, 'ano')] END
    AS date_text,
  CASE
    WHEN c1 IS NOT NULL AND regexp_replace(c1, '^\s+|\s+$', '', 'g') <> ''
         AND coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(translate(c1, ',', '.')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(translate(c1, ',', '.')) END AS DOUBLE) <> 0, true) THEN c1
    WHEN c2 IS NOT NULL AND regexp_replace(c2, '^\s+|\s+$', '', 'g') <> ''
         AND coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(translate(c2, ',', '.')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(translate(c2, ',', '.')) END AS DOUBLE) <> 0, true) THEN c2
    WHEN c3 IS NOT NULL AND regexp_replace(c3, '^\s+|\s+$', '', 'g') <> ''
         AND coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(translate(c3, ',', '.')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(translate(c3, ',', '.')) END AS DOUBLE) <> 0, true) THEN c3
  END AS price_text,
  workbook AS source_url
FROM cells
