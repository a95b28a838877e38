"""Price jobs: header matching, cleaning, last-row merge, fallbacks, staging, mart."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from terrapulse.plans import prices

ROW_SCHEMA = ("sheet_row_id long, workbook string, product_label string, landed_at timestamp, "
              "row_no int, header array<string>, cells array<string>")
FALLBACK_SCHEMA = ("fallback_id long, product string, reference_date date, state string, "
                   "price_per_sack double, unit string")


def sheet(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_header_matching_and_blank_rows(spark):
    t = datetime(2024, 1, 10)
    rows = sheet(spark, [
        (1, "a.xlsx", "Soja Grão", t, 2, [" UF", "Data", "Preco", "preco_medio"], ["mt", "5/3/2024", "0", "58,30"]),
        (2, "a.xlsx", "Soja Grão", t, 3, [" UF", "Data", "Preco", "preco_medio"], [None, " ", None, ""]),
        (3, "b.xlsx", "Milho", t, 2, ["Estado", "Mes", "preco_sc_60kg"], ["GO", "03/2024"]),
        (4, "b.xlsx", "Milho", t, 3, ["Estado", "Mes", "preco_sc_60kg"], ["GO", "2024", "1.234,56"]),
    ])
    parsed = {r.sheet_row_id: (r.product, r.state_text, r.date_text, r.price_text)
              for r in prices.parse_rows(rows).collect()}
    assert parsed == {1: ("soja_grão", "mt", "5/3/2024", "58,30"),
                      3: ("milho", "GO", "03/2024", None),
                      4: ("milho", "GO", "2024", "1.234,56")}
    valid = {r.sheet_row_id: (r.reference_date, r.state, r.price_per_sack, r.errors)
             for r in prices.validate_parsed(prices.parse_rows(rows)).collect()}
    assert valid == {1: (date(2024, 3, 5), "MT", 58.3, []),
                     3: (date(2024, 3, 1), "GO", None, []),
                     4: (None, "GO", None, ["reference_date"])}


def test_last_row_wins_even_with_null_and_fallbacks_are_flagged(spark):
    t1, t2 = datetime(2024, 1, 10), datetime(2024, 2, 10)
    hdr = ["uf", "data", "preco"]
    rows = sheet(spark, [
        (1, "s.xlsx", "soja", t1, 2, hdr, ["GO", "2024-01-01", "100"]),
        (2, "s.xlsx", "soja", t2, 2, hdr, ["GO", "2024-01-01", "0"]),
        (3, "s.xlsx", "soja", t2, 3, hdr, ["MT", "2024-01-01", "90"]),
        (4, "m.xlsx", "milho", t1, 2, hdr, ["AM", "2024-01-01", "50"]),
    ])
    fallbacks = spark.createDataFrame([
        (1, "milho", date(2024, 1, 1), "GO", 55.0, "R$/sc 60kg"),
        (2, "soja", date(2024, 1, 1), "GO", 1.0, "R$/sc 60kg"),
    ], FALLBACK_SCHEMA)
    raw = prices.merge_rows(prices.validate_parsed(prices.parse_rows(rows)), fallbacks, rows)
    got = {(r.product, r.state): (r.price_per_sack, r.source_url, r.is_fallback, r.ingested_at)
           for r in raw.collect()}
    assert got == {("soja", "GO"): (None, "s.xlsx", False, t2),
                   ("soja", "MT"): (90.0, "s.xlsx", False, t2),
                   ("milho", "GO"): (55.0, None, True, t2)}
    staged = prices.stage(raw)
    assert {(r.product, r.state_code) for r in staged.collect()} == {("soja", "MT"), ("milho", "GO")}


def test_tonne_price_from_unrounded_sack_price(spark):
    raw = spark.createDataFrame(
        [("soja", date(2024, 1, 1), "go", 60.0, None), ("soja", date(2024, 1, 2), "go", 58.3, None),
         ("soja", date(2024, 1, 3), "go", None, 900.0)],
        "product string, reference_date date, state string, price_per_sack double, "
        "price_per_ton double").withColumns({
            "unit": F.lit("R$/sc 60kg"), "source_url": F.lit("x"), "is_fallback": F.lit(False),
            "ingested_at": F.lit(datetime(2024, 1, 5))})
    tons = sorted((r.reference_date.day, float(r.price_per_ton_brl), r.price_per_sack_brl)
                  for r in prices.stage(raw).collect())
    assert tons[0][:2] == (1, 1000.0) and tons[1][:2] == (2, 971.67)
    assert tons[2][1] == 900.0 and tons[2][2] is None


def test_month_over_month_skips_gaps(spark):
    from decimal import Decimal
    staged = spark.createDataFrame(
        [(date(2024, 1, 5), "soja", "GO", Decimal("100.00"), None),
         (date(2024, 3, 5), "soja", "GO", Decimal("110.00"), None)],
        "reference_date date, product string, state_code string, price_per_sack_brl decimal(10,2), "
        "price_per_ton_brl decimal(10,2)")
    rows = {r.month: (r.prev_month_price, r.mom_change_pct, r.record_count)
            for r in prices.monthly_mart(staged).collect()}
    assert rows == {1: (None, None, 1), 3: (100.0, 10.0, 1)}


def test_series_fills_expected_products(spark, sf001):
    mart = prices.prices_monthly(spark, sf001)
    fallbacks = spark.createDataFrame([(1, "cana_de_acucar", date(2024, 5, 20), "SP", 120.0, "u")],
                                      FALLBACK_SCHEMA)
    series = prices.series_with_fallbacks(spark, mart, fallbacks, product="cana_de_acucar").collect()
    assert [(r.reference_month, r.is_fallback, r.avg_price_per_sack_brl) for r in series] == \
        [(date(2024, 5, 1), True, 120.0)]
    none_missing = prices.series_with_fallbacks(spark, mart, fallbacks, product="soja")
    assert none_missing.where(F.col("is_fallback")).count() == 0


def test_change_counts_do_not_depend_on_bucket_size(spark, sf001):
    from terrapulse.operators.history import change_counts
    validated = prices.validate_price_rows(spark, sf001).where(F.col("in_region"))
    big = change_counts(validated, prices.PRICE_KEY, prices.DOWNLOAD, "row_no", prices.PRICES)
    tiny = change_counts(validated, prices.PRICE_KEY, prices.DOWNLOAD, "row_no", prices.PRICES,
                         bucket_rows=2)
    assert big.exceptAll(tiny).count() == 0 and tiny.exceptAll(big).count() == 0


def test_changes_inside_one_download_are_counted_per_row(spark):
    t = datetime(2024, 1, 10)
    hdr = ["uf", "data", "preco"]
    rows = sheet(spark, [(i, "s.xlsx", "soja", t, i + 2, hdr, ["GO", "2024-01-01", p])
                         for i, p in enumerate(["100", "100", "110", "100", "100", "0"])])
    counts = prices.merge_counts(prices.validate_parsed(prices.parse_rows(rows))).first()
    assert (counts.rows, counts.inserted, counts.changed, counts.unchanged) == (6, 1, 3, 2)
