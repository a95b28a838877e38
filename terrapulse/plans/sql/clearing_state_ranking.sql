-- The first fifty state rows, newest year first, by rank then state.
SELECT year, state_code, area_km2, yoy_change_pct, rank_within_year
FROM annual_clearing_mart WHERE state_code <> 'BR_CERRADO'
ORDER BY year DESC, rank_within_year, state_code LIMIT 50
