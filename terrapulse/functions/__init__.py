"""Column-level building blocks: parsing, labels, calendar, exact arithmetic, keys."""

from terrapulse.functions.calendar import (hhmm_text, hhmm_timestamp, iso_week_number,
                                           iso_week_year, month_start, week_end, week_start)
from terrapulse.functions.keys import surrogate_key
from terrapulse.functions.labels import (canonical_state, decode, normalize_product,
                                         normalize_state)
from terrapulse.functions.numeric import (exact, exact_avg, exact_max, exact_sum, pct_change,
                                          pct_over, pearson, rounded)
from terrapulse.functions.parsing import (is_blank, parse_comma_decimal, parse_decimal,
                                          parse_integer, parse_iso_date, parse_sheet_date,
                                          strip_space)

__all__ = [
    "canonical_state", "decode", "exact", "exact_avg", "exact_max", "exact_sum",
    "hhmm_text", "hhmm_timestamp", "is_blank", "iso_week_number", "iso_week_year",
    "month_start", "normalize_product", "normalize_state", "parse_comma_decimal",
    "parse_decimal", "parse_integer", "parse_iso_date", "parse_sheet_date", "pct_change",
    "pct_over", "pearson", "rounded", "strip_space", "surrogate_key", "week_end", "week_start",
]
