"""Generated deliveries: replaying them in any grouping of runs equals one merge,
and replaying a delivery again changes nothing."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from terrapulse.plans import clearing, loads, prices
from terrapulse.sources.warehouse import Warehouse

ROW_SCHEMA = ("sheet_row_id long, workbook string, product_label string, landed_at timestamp, "
              "row_no int, header array<string>, cells array<string>")
FEATURE_SCHEMA = ("feature_id long, delivery string, landed_at timestamp, "
                  "properties struct<year:string, state:string, area_km:string, municipality:string>")
FALLBACK_SCHEMA = ("fallback_id long, product string, reference_date date, state string, "
                   "price_per_sack double, unit string")
START = datetime(2024, 1, 1)

price_cell = st.sampled_from(["100", "100,00", "90", "0", "", None, "x"])
price_row = st.tuples(st.integers(0, 3), st.sampled_from(["GO", "MT", "AM"]),
                      st.sampled_from(["2024-01-01", "2024-02-01"]), price_cell,
                      st.sampled_from(["soja", "milho"]))
area = st.sampled_from(["1.5", "2.5", "0", "", None, "-1"])
feature = st.tuples(st.integers(0, 3), st.sampled_from(["GO", "mt", "Paraná", "AM"]),
                    st.sampled_from(["A", "B"]), area)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(price_row, min_size=1, max_size=25), st.integers(1, 3))
def test_price_runs_equal_one_merge(spark, rows, split):
    data = [(i, f"{product}.xlsx", product, START + timedelta(days=download), i + 2,
             ["uf", "data", "preco"], [state, day, cell])
            for i, (download, state, day, cell, product) in enumerate(rows)]
    sheet = spark.createDataFrame(data, ROW_SCHEMA)
    fallbacks = spark.createDataFrame([(1, "milho", START.date(), "GO", 55.0, "u")], FALLBACK_SCHEMA)
    whole = prices.merge_rows(prices.validate_parsed(prices.parse_rows(sheet)), fallbacks, sheet)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="terrapulse-prop-"))
    cut = START + timedelta(days=split)
    loads.load_price_batch(wh, sheet.where(sheet.landed_at < cut), fallbacks)
    loads.load_price_batch(wh, sheet.where(sheet.landed_at >= cut), fallbacks)
    assert _same(wh.latest(loads.RAW_PRICES).select(*whole.columns), whole)
    loads.load_price_batch(wh, sheet.where(sheet.landed_at >= cut), fallbacks)
    assert _same(wh.latest(loads.RAW_PRICES).select(*whole.columns), whole)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(feature, min_size=1, max_size=25), st.integers(1, 3))
def test_clearing_runs_equal_one_merge(spark, features, split):
    data = [(i, f"release_{release}.geojson", START + timedelta(days=release),
             ("2020", state, a, municipality))
            for i, (release, state, municipality, a) in enumerate(features)]
    df = spark.createDataFrame(data, FEATURE_SCHEMA)
    whole = clearing.merge_releases(clearing.validate_features(df))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="terrapulse-prop-"))
    cut = START + timedelta(days=split)
    loads.load_clearing_batch(wh, df.where(df.landed_at < cut))
    loads.load_clearing_batch(wh, df.where(df.landed_at >= cut))
    assert _same(wh.latest(loads.RAW_CLEARING).select(*whole.columns), whole)
    loads.load_clearing_batch(wh, df)
    assert _same(wh.latest(loads.RAW_CLEARING).select(*whole.columns), whole)
