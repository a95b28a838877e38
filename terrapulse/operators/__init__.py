"""Generic DataFrame operators: validation, first/last-wins selection, replays,
incremental staging, period series, size-checked joins, nearest-site attribution
and data-quality checks. They take column names and know nothing of the feeds."""
