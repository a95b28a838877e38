"""Column functions: strict parsing, labels, calendar buckets, exact rounding."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from terrapulse.functions import (canonical_state, hhmm_text, hhmm_timestamp, iso_week_number,
                                  iso_week_year, normalize_product, parse_comma_decimal,
                                  parse_decimal, parse_integer, parse_iso_date, parse_sheet_date,
                                  pct_change, surrogate_key, week_start)
from terrapulse.functions.parsing import null_sentinel


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def _apply(spark, values, fn, kind="string"):
    df = _one_col(spark, values, kind)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_decimal_is_strict(spark):
    got = _apply(spark, ["1.5", " 2 ", "1e3", "-.5", "nan", "1d", "1,5", "", None, "inf",
                         "1e999", "+3."], parse_decimal)
    assert got == [1.5, 2.0, 1000.0, -0.5, None, None, None, None, None, None, None, 3.0]


def test_parse_integer_and_dates(spark):
    assert _apply(spark, ["449", " 17 ", "12:30", "-5", "x", None], parse_integer) == \
        [449, 17, None, -5, None, None]
    assert _apply(spark, ["2024-02-29", "2023-02-29", "2024-1-5", "20240105", None],
                  parse_iso_date) == [date(2024, 2, 29), None, None, None, None]


def test_sheet_dates(spark):
    got = _apply(spark, ["5/3/2024", "03/2024", "2024", "31/02/2024", "2024-07-11", "x"],
                 parse_sheet_date)
    assert got == [date(2024, 3, 5), date(2024, 3, 1), None, None, date(2024, 7, 11), None]


def test_comma_prices_and_sentinels(spark):
    assert _apply(spark, ["58,30", "0,00", "1.234,56", "60"], parse_comma_decimal) == \
        [58.3, 0.0, None, 60.0]
    got = _apply(spark, ["-9999", "-9999.0", "0", ""], lambda c: null_sentinel(parse_decimal(c)))
    assert got == [None, None, 0.0, None]


def test_canonical_state(spark):
    raw = ["São Paulo", "Paraná", " go", "Manaus", "GOIÁS", "mato grosso do sul", "am", "",
           None, "Mato  Grosso", "Distrito Federal ", "\tbahia"]
    got = _apply(spark, raw, canonical_state)
    assert got == ["SP", "PR", "GO", None, "GO", "MS", "AM", None, None, None, "DF", "BA"]


def test_product_labels(spark):
    assert _apply(spark, ["Soja Grão", " Cana-de-Açúcar ", "MILHO"], normalize_product) == \
        ["soja_grão", "cana_de_açúcar", "milho"]


def test_hhmm(spark):
    df = spark.createDataFrame([(date(2026, 5, 8), t) for t in (449, 1722, 0, 2575, -1, 9999)],
                               "d date, t int")
    rows = df.select(hhmm_text(F.col("t")), hhmm_timestamp(F.col("d"), F.col("t"))).collect()
    assert [r[0] for r in rows] == ["0449", "1722", "0000", "2575", None, "9999"]
    assert [r[1] for r in rows] == [datetime(2026, 5, 8, 4, 49), datetime(2026, 5, 8, 17, 22),
                                    datetime(2026, 5, 8, 0, 0), None, None, None]


def test_week_buckets_span_new_year(spark):
    df = spark.createDataFrame([(date(2024, 12, 30),), (date(2025, 1, 1),)], "d date")
    rows = df.select(week_start(F.col("d")).alias("w")).select(
        "w", iso_week_year(F.col("w")), iso_week_number(F.col("w"))).distinct().collect()
    assert [tuple(r) for r in rows] == [(date(2024, 12, 30), 2025, 1)]


def test_pct_change_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(800.0, 500.0), (1.0, 0.0), (110.0, 100.0), (0.0, 200.0),
                                (100.5, 100.0), (99.5, 100.0)], "c double, p double")
    got = [r[0] for r in df.select(pct_change(F.col("c"), F.col("p"))).collect()]
    assert got == [60.0, None, 10.0, -100.0, 0.5, -0.5]


def test_surrogate_key_separates_null_and_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", "b")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    assert len(set(keys)) == 3
