"""Clearing jobs: state resolution, release replay, rounding, ranks and changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from terrapulse.plans import clearing, kpis

FEATURE_SCHEMA = ("feature_id long, delivery string, landed_at timestamp, "
                  "properties struct<year:string, state:string, area_km:string, municipality:string>")


def features(spark, rows):
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_validation_defaults_and_reasons(spark):
    t = datetime(2020, 11, 20)
    df = features(spark, [
        (1, "r.geojson", t, (" 2019 ", "go", "1.5", None)),
        (2, "r.geojson", t, ("1990", "GO", "1.0", "X")),
        (3, "r.geojson", t, ("invalid", "Manaus", "-2", "Y")),
        (4, "r.geojson", t, ("2019", "Amazonas", None, "Z")),
        (5, "r.geojson", t, ("2019", "am", "", "Z")),
        (6, "r.geojson", t, ("2019", "Paraná", "1,5", "W")),
    ])
    got = {r.feature_id: (r.year, r.state, r.municipality, r.area_km2, r.errors, r.in_region)
           for r in clearing.validate_features(df).collect()}
    assert got[1] == (2019, "GO", "", 1.5, [], True)
    assert got[2][4] == ["year"]
    assert got[3][4] == ["year", "state", "area_km2"]
    assert got[4][4] == ["state"]
    assert got[5] == (2019, "AM", "Z", 0.0, [], False)
    assert got[6][1] == "PR" and got[6][4] == ["area_km2"]


def test_release_replay_sums_keys_and_keeps_stamps(spark):
    first, replay_at, revision = datetime(2021, 11, 20), datetime(2022, 3, 1), datetime(2022, 6, 1)
    rows = [
        (1, "r2020.geojson", first, ("2020", "GO", "1.5", "A")),
        (2, "r2020.geojson", first, ("2020", "GO", "2.5", "A")),
        (3, "r2020.geojson", first, ("2020", "MT", "3.0", "B")),
        (4, "r2020.geojson", replay_at, ("2020", "GO", "1.5", "A")),
        (5, "r2020.geojson", replay_at, ("2020", "GO", "2.5", "A")),
        (6, "r2020.geojson", replay_at, ("2020", "MT", "3.0", "B")),
        (7, "r2020_rev1.geojson", revision, ("2020", "MT", "3.5", "B")),
    ]
    validated = clearing.validate_features(features(spark, rows))
    raw = {(r.state, r.municipality): (r.area_km2, r.ingested_at)
           for r in clearing.merge_releases(validated, 2010, 2024).collect()}
    assert raw == {("GO", "A"): (4.0, first), ("MT", "B"): (3.5, revision)}
    counts = {r.landed_at: (r.keys, r.inserted, r.changed, r.unchanged)
              for r in clearing.merge_counts(validated, 2010, 2024).collect()}
    assert counts == {first: (2, 2, 0, 0), replay_at: (2, 0, 0, 2), revision: (1, 0, 1, 0)}


def _annual(spark, rows):
    staged = spark.createDataFrame(
        [(y, s, a, "d") for y, s, a in rows],
        "deforestation_year int, state_code string, area_km2 decimal(12,4), class_name string")
    return clearing.annual_mart(staged)


def test_region_total_sums_rounded_state_areas(spark):
    from decimal import Decimal
    annual = _annual(spark, [(2020, "GO", Decimal("1.004")), (2020, "MT", Decimal("1.004"))])
    got = {r.state_code: r.area_km2 for r in annual.collect()}
    assert got == {"GO": 1.0, "MT": 1.0, "BR_CERRADO": 2.0}


def test_ranks_share_and_leave_gaps(spark):
    from decimal import Decimal
    annual = _annual(spark, [(2020, "GO", Decimal(10)), (2020, "MT", Decimal(10)),
                             (2020, "BA", Decimal(5))])
    ranks = {r.state_code: r.rank_within_year for r in annual.collect()}
    assert ranks == {"GO": 1, "MT": 1, "BA": 3, "BR_CERRADO": 0}


def test_change_after_zero_is_null_and_running_total(spark):
    from decimal import Decimal
    annual = _annual(spark, [(2019, "GO", Decimal(0)), (2020, "GO", Decimal(5)),
                             (2022, "GO", Decimal("7.5"))])
    rows = {r.year: (r.prev_year_area_km2, r.yoy_change_pct, r.cumulative_area_km2)
            for r in annual.where(F.col("state_code") == "GO").collect()}
    assert rows == {2019: (None, None, 0.0), 2020: (0.0, None, 5.0), 2022: (5.0, 50.0, 12.5)}
    region = annual.where(F.col("state_code") == "BR_CERRADO").collect()
    assert all(r.yoy_change_pct is None and r.cumulative_area_km2 is None for r in region)


def test_region_change_is_filled_for_headlines(spark):
    from decimal import Decimal
    annual = _annual(spark, [(2020, "GO", Decimal(200)), (2021, "GO", Decimal(210))])
    totals = {r.year: r.yoy_change_pct for r in clearing.region_totals(annual).collect()}
    assert totals == {2020: None, 2021: 5.0}
    weekly = spark.createDataFrame([], "week_start date, fire_count long, "
                                   "prev_week_fire_count long, wow_change_pct double, "
                                   "alert_threshold_exceeded boolean, total_frp_mw double")
    monthly = spark.createDataFrame([], "reference_month date, product string, state_code string, "
                                    "avg_price_per_sack_brl double, mom_change_pct double")
    assert kpis.snapshot(spark, weekly, annual, monthly).count() == 0


def test_listing_filters_and_ranking_limit(spark, sf001):
    annual = clearing.clearing_annual(spark, sf001)
    only_total = clearing.listing(annual, state_code="br_cerrado").collect()
    assert only_total and all(r.state_code == "BR_CERRADO" for r in only_total)
    assert clearing.listing(annual, state_code="", year=0).count() == annual.count()
    assert clearing.ranking(annual).count() == 50
    series = clearing.series(annual).collect()
    first_year = [r for r in series if r.year == series[0].year]
    assert first_year[0].state_code == "BR_CERRADO"


def test_headline_row_keeps_missing_prices_as_null(spark):
    from datetime import date
    from decimal import Decimal
    annual = _annual(spark, [(2020, "GO", Decimal(200)), (2021, "GO", Decimal(210))])
    weekly = spark.createDataFrame([(date(2024, 9, 2), 10, 8, 25.0, False, 12.5)],
                                   "week_start date, fire_count long, prev_week_fire_count long, "
                                   "wow_change_pct double, alert_threshold_exceeded boolean, "
                                   "total_frp_mw double")
    monthly = spark.createDataFrame([], "reference_month date, product string, state_code string, "
                                    "avg_price_per_sack_brl double, mom_change_pct double")
    rows = kpis.snapshot(spark, weekly, annual, monthly).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.latest_deforestation_year, r.deforestation_yoy_pct, r.soja_price_brl_sc,
            r.milho_mom_pct) == (2021, 5.0, None, None)
    bands = kpis.trend_bands(kpis.snapshot(spark, weekly, annual, monthly)).first()
    assert (bands.fires_trend, bands.clearing_trend, bands.soja_trend) == ("rising", "rising", "steady")
    assert abs(bands.clearing_vs_yardstick - 210 / 5765) < 1e-12


def test_municipalities_have_one_spelling(spark):
    names = ["São  Félix", "são félix", " SAO FELIX\t", "", None]
    rows = [(i, f"release-{i}", i, 2020, "MT", n, 10.0 * (i + 1), True) for i, n in enumerate(names)]
    validated = spark.createDataFrame(rows, "feature_id long, delivery string, landed_at int, year int, state string, "
                                            "municipality string, area_km2 double, in_region boolean")
    found = clearing.municipality_years(validated).orderBy("rank_in_state").collect()
    assert [tuple(r)[2:] for r in found] == [("ESTADO", 50.0, 50.0, 1, 62.5), ("SAO FELIX", 30.0, 30.0, 2, 37.5)]
