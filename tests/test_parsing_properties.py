"""Generated text against plain-Python parsers of the same rules."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrapulse.functions import canonical_state, parse_decimal, parse_sheet_date
from terrapulse.functions.labels import STATE_NAME_CODES

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return None if math.isinf(v) or math.isnan(v) else v


def python_sheet_date(text):
    if text is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
                         (r"\d{1,2}/\d{4}", "%m/%Y")):
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+-eE ,na", max_size=10),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10**6, 10**6).map(str))
date_text = st.one_of(
    st.none(),
    st.dates(date(1990, 1, 1), date(2030, 12, 31)).map(lambda d: d.strftime("%Y-%m-%d")),
    st.dates(date(1990, 1, 1), date(2030, 12, 31)).map(lambda d: f"{d.day}/{d.month}/{d.year}"),
    st.dates(date(1990, 1, 1), date(2030, 12, 31)).map(lambda d: f"{d.month:02d}/{d.year}"),
    st.text(alphabet="0123456789/-", max_size=10))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_text, min_size=1, max_size=200))
def test_decimal_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()]
    want = [python_decimal(v) for v in values]
    assert [None if g is None else round(g, 9) for g in got] == \
        [None if w is None else round(w, 9) for w in want]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text, min_size=1, max_size=200))
def test_sheet_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_sheet_date(F.col("v"))).collect()]
    assert got == [python_sheet_date(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(sorted(STATE_NAME_CODES)), min_size=1, max_size=50),
       st.lists(st.sampled_from(["", " ", "\t"]), min_size=2, max_size=2))
def test_state_names_ignore_case_space_and_accents(spark, names, pads):
    accented = {"goias": "Goiás", "sao paulo": "São Paulo", "parana": "Paraná", "piaui": "Piauí",
                "maranhao": "Maranhão"}
    texts = [pads[0] + accented.get(n, n).upper() + pads[1] for n in names]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(canonical_state(F.col("v"))).collect()]
    assert got == [STATE_NAME_CODES[n] for n in names]
