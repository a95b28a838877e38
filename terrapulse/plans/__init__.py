"""Domain jobs: one module per feed (fires, clearing, weather, prices) plus the
headline indicators, attribution, analyses, quality checks, persisted loads,
audit and the weekly run. Job functions take (spark, tables_dir, **parameters)
and return DataFrames; DataFrame-level functions compose freely."""
