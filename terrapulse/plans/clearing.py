"""Yearly clearing (deforestation) releases: validation, merge, staging, annual mart.

Releases are replayed in (landed_at, delivery) order. Each release's features
are summed per (year, state, municipality); a key's stored area is the area of
the last release holding it, and its ingested_at the landing time of the
release that inserted it or last changed its area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.functions import (canonical_state, decode, exact, parse_decimal, parse_integer,
                                  pct_change, strip_space, surrogate_key)
from terrapulse.functions.numeric import pct_share
from terrapulse.functions.labels import CLEARING_CLASS_LABELS, CLEARING_STATES, blank_default, place_name
from terrapulse.operators.history import mark_changes, replay
from terrapulse.operators.timeseries import (with_previous, with_rank_desc,
                                             with_running_total)
from terrapulse.operators.validation import with_errors
from terrapulse.plans import params
from terrapulse.sources import landed

CLEARING_KEY = ("year", "state", "municipality")
RELEASE = ("landed_at", "delivery")
REGION_TOTAL = "BR_CERRADO"


# ---------------------------------------------------------------- validation

def canonical_states(features: DataFrame) -> DataFrame:
    """Every distinct raw state text (NULL once) with its resolved code."""
    return (features.select(F.col("properties.state").alias("raw_state")).distinct()
            .select("raw_state", canonical_state(F.col("raw_state")).alias("state_code")))


def canonical_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_states(landed.clearing_features(spark, tables_dir))


def validate_features(features: DataFrame) -> DataFrame:
    """Type and check clearing features; keeps landing metadata."""
    p = "properties"
    year_text = F.col(f"{p}.year")
    area_text = F.col(f"{p}.area_km")
    year = parse_integer(strip_space(year_text))
    area_given = area_text.isNotNull() & (area_text != F.lit(""))
    area = F.when(area_given, parse_decimal(area_text)).otherwise(F.lit(0.0))
    df = features.select(
        "feature_id", "delivery", "landed_at",
        year.alias("year"),
        canonical_state(F.col(f"{p}.state")).alias("state"),
        F.coalesce(F.col(f"{p}.municipality"), F.lit("")).alias("municipality"),
        area.alias("area_km2"),
        F.lit("Cerrado").alias("biome"),
        F.lit("d").alias("class_name"))
    rules = [
        ("year", F.col("year").isNull() | ~F.col("year").between(2000, 2100)),
        ("state", F.col("state").isNull()),
        ("area_km2", F.col("area_km2").isNull() | (F.col("area_km2") < 0)),
    ]
    out = with_errors(df, rules)
    return out.withColumn("in_region", F.col("valid") & F.col("state").isin(*CLEARING_STATES))


def validate_clearing(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = validate_features(landed.clearing_features(spark, tables_dir))
    return v.select("feature_id", "year", "state", "municipality", "area_km2", "biome",
                    "class_name", "errors", "valid", "in_region")


# --------------------------------------------------------------------- merge

def release_totals(validated: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """In-scope features summed per release and key (exact decimal sums)."""
    in_scope = F.col("in_region") & F.col("year").between(start_year, end_year)
    totals = validated.groupBy(*RELEASE, *CLEARING_KEY).agg(
        F.sum(F.when(in_scope, exact(F.col("area_km2")))).alias("area"),
        F.count_if(in_scope).alias("_in_scope"))
    return totals.where(F.col("_in_scope") > 0).drop("_in_scope")


def _marked_releases(validated: DataFrame, start_year: int, end_year: int) -> DataFrame:
    return mark_changes(release_totals(validated, start_year, end_year),
                        CLEARING_KEY, RELEASE, ["area"])


def merge_releases(validated: DataFrame, start_year: int = params.CLEARING_START_YEAR,
                   end_year: int = params.CLEARING_END_YEAR,
                   stored: DataFrame | None = None) -> DataFrame:
    """Raw clearing table after replaying every release in landing order.

    ``stored`` is the raw table of earlier runs: each stored row enters the
    replay as the first version of its key, so its stamp survives unless a
    release changes the area.
    """
    order = ("_seq", *RELEASE)
    versions = release_totals(validated, start_year, end_year).withColumn("_seq", F.lit(1))
    if stored is not None:
        old = stored.select(F.lit(0).alias("_seq"), F.col("ingested_at").alias("landed_at"),
                            F.lit("").alias("delivery"), *CLEARING_KEY,
                            exact(F.col("area_km2")).alias("area"))
        versions = old.unionByName(versions)
    marked = mark_changes(versions, CLEARING_KEY, order, ["area"])
    merged = replay(marked, CLEARING_KEY, order, replaced=["area"], kept=[], stamp="landed_at")
    return merged.select(*CLEARING_KEY, F.col("area").cast("double").alias("area_km2"),
                         F.lit("Cerrado").alias("biome"), F.lit("d").alias("class_name"),
                         "ingested_at")


def load_clearing_features(spark: SparkSession, tables_dir: str,
                           start_year: int = params.CLEARING_START_YEAR,
                           end_year: int = params.CLEARING_END_YEAR) -> DataFrame:
    return merge_releases(validate_features(landed.clearing_features(spark, tables_dir)),
                          start_year, end_year)


def merge_counts(validated: DataFrame, start_year: int = params.CLEARING_START_YEAR,
                 end_year: int = params.CLEARING_END_YEAR) -> DataFrame:
    """Per release: features, rejected, out_of_scope, keys, inserted, changed, unchanged."""
    in_scope = F.col("in_region") & F.col("year").between(start_year, end_year)
    per_release = validated.groupBy(*RELEASE).agg(
        F.count(F.lit(1)).alias("features"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") & ~F.coalesce(in_scope, F.lit(False))).alias("out_of_scope"))
    marked = _marked_releases(validated, start_year, end_year)
    key_counts = marked.groupBy(*RELEASE).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("is_insert")).alias("inserted"),
        F.count_if(F.col("is_change")).alias("changed"),
        F.count_if(~F.col("is_insert") & ~F.col("is_change")).alias("unchanged"))
    zero = F.lit(0).cast("long")
    return (per_release.join(key_counts, list(RELEASE), "left")
            .select("delivery", "landed_at", "features", "rejected", "out_of_scope",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("keys", "inserted", "changed", "unchanged")]))


def clearing_merge_counts(spark: SparkSession, tables_dir: str,
                          start_year: int = params.CLEARING_START_YEAR,
                          end_year: int = params.CLEARING_END_YEAR) -> DataFrame:
    return merge_counts(validate_features(landed.clearing_features(spark, tables_dir)),
                        start_year, end_year)


def release_changes(validated: DataFrame, start_year: int = params.CLEARING_START_YEAR,
                    end_year: int = params.CLEARING_END_YEAR) -> DataFrame:
    """Every key whose area a release changed, with the area before and after."""
    totals = release_totals(validated, start_year, end_year)
    w = Window.partitionBy(*CLEARING_KEY).orderBy(*RELEASE)
    versions = totals.withColumn("_prev", F.lag("area").over(w))
    return (versions.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("area")))
            .select("delivery", "landed_at", *CLEARING_KEY,
                    F.col("_prev").cast("double").alias("previous_area_km2"),
                    F.col("area").cast("double").alias("area_km2")))


def clearing_release_changes(spark: SparkSession, tables_dir: str,
                             start_year: int = params.CLEARING_START_YEAR,
                             end_year: int = params.CLEARING_END_YEAR) -> DataFrame:
    return release_changes(validate_features(landed.clearing_features(spark, tables_dir)),
                           start_year, end_year)


# ------------------------------------------------------------------- staging

def stage(raw: DataFrame) -> DataFrame:
    """Staged clearing rows; an area too large for the column becomes NULL."""
    return raw.select(
        surrogate_key(*[F.col(c) for c in CLEARING_KEY]).alias("deforestation_id"),
        F.col("year").alias("deforestation_year"),
        F.upper(F.col("state")).alias("state_code"),
        blank_default(F.col("municipality"), "ESTADO").alias("municipality_name"),
        F.col("area_km2").try_cast("decimal(12,4)").alias("area_km2"),
        "biome", "class_name",
        decode(F.col("class_name"), CLEARING_CLASS_LABELS, "Outros").alias("class_label"),
        "ingested_at")


def stage_clearing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(load_clearing_features(spark, tables_dir))


# ---------------------------------------------------------------------- mart

ANNUAL_COLUMNS = ("year", "state_code", "area_km2", "prev_year_area_km2", "cumulative_area_km2",
                  "yoy_change_pct", "rank_within_year")


def state_years(staged: DataFrame) -> DataFrame:
    """Cleared area per (year, state), exact sum rounded to 2 places."""
    return (staged.where(F.col("class_name") == "d")
            .groupBy(F.col("deforestation_year").alias("year"), "state_code")
            .agg(F.round(F.sum("area_km2"), 2).cast("double").alias("area_km2")))


def annual_mart(staged: DataFrame) -> DataFrame:
    return annual_rows(state_years(staged))


def annual_rows(base: DataFrame) -> DataFrame:
    """State rows with change, running total and rank, plus one region row per year.

    One ``rollup(year, state_code)`` over the rounded state-year areas yields
    both the state rows (a sum of one rounded value) and the region totals (the
    sum of the already rounded state areas), so the clearing chain runs once.
    The windows then work per state series, the region being its own series.
    """
    rolled = (base.rollup("year", "state_code")
              .agg(F.sum(exact(F.col("area_km2"))).alias("_area"),
                   F.grouping("state_code").alias("_region"))
              .where(F.col("year").isNotNull() & (F.grouping_id() < 3)))
    rows = rolled.select(
        "year",
        F.when(F.col("_region") == 1, F.lit(REGION_TOTAL)).otherwise(F.col("state_code"))
        .alias("state_code"),
        F.round(F.col("_area"), 2).cast("double").alias("area_km2"),
        (F.col("_region") == 1).alias("_is_region"))
    rows = with_previous(rows, ["state_code"], "year", "area_km2", "prev_year_area_km2",
                         "yoy_change_pct")
    rows = with_running_total(rows, ["state_code"], "year", "area_km2", "cumulative_area_km2")
    rows = with_rank_desc(rows, ["year", "_is_region"], "area_km2", "rank_within_year")
    region = F.col("_is_region")
    return rows.select(
        "year", "state_code", "area_km2", "prev_year_area_km2",
        F.when(~region, F.col("cumulative_area_km2")).alias("cumulative_area_km2"),
        F.when(~region, F.col("yoy_change_pct")).alias("yoy_change_pct"),
        F.when(region, F.lit(0)).otherwise(F.col("rank_within_year")).alias("rank_within_year"))


def clearing_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_mart(stage_clearing(spark, tables_dir))


def region_totals(annual: DataFrame) -> DataFrame:
    """Region rows with their previous total and a filled year-over-year change."""
    region = annual.where(F.col("state_code") == REGION_TOTAL).select("year", "area_km2")
    out = with_previous(region, [], "year", "area_km2", "prev_year_area_km2")
    return out.withColumn("yoy_change_pct",
                          pct_change(F.col("area_km2"), F.col("prev_year_area_km2")))


def region_clearing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_totals(clearing_annual(spark, tables_dir))


# -------------------------------------------------------------- municipalities

def municipality_years(validated: DataFrame, start_year: int = params.CLEARING_START_YEAR,
                       end_year: int = params.CLEARING_END_YEAR) -> DataFrame:
    """Cleared area per municipality and year, with its running total, rank and share in the state.

    Spellings of a name are joined before a release's areas are summed, so a correction
    that also changes the spelling replaces the old area instead of adding to it.
    """
    named = validated.withColumn("municipality", blank_default(place_name(F.col("municipality")), "ESTADO"))
    last = release_totals(named, start_year, end_year).groupBy(*CLEARING_KEY).agg(
        F.max(F.struct(*RELEASE, "area")).alias("last"))
    rows = last.select("year", F.col("state").alias("state_code"), F.col("municipality").alias("municipality_name"),
                       F.round("last.area", 4).alias("area"))
    rows = with_running_total(rows, ["state_code", "municipality_name"], "year", "area", "cumulative_area_km2", 4)
    rows = with_rank_desc(rows, ["year", "state_code"], "area", "rank_in_state")
    total = F.sum("area").over(Window.partitionBy("year", "state_code"))
    return rows.select("year", "state_code", "municipality_name", F.col("area").cast("double").alias("area_km2"),
                       "cumulative_area_km2", "rank_in_state", pct_share(F.col("area"), total).alias("share_pct"))


def clearing_by_municipality(spark: SparkSession, tables_dir: str, start_year: int = params.CLEARING_START_YEAR,
                             end_year: int = 2024) -> DataFrame:
    return municipality_years(validate_features(landed.clearing_features(spark, tables_dir)), start_year, end_year)


# --------------------------------------------------------------------- reads

def _given(v) -> bool:
    return v is not None and v != "" and v != 0


def listing(annual: DataFrame, state_code: str | None = None, year: int | None = None) -> DataFrame:
    df = annual
    if _given(state_code):
        df = df.where(F.col("state_code") == F.lit(state_code.upper()))
    if _given(year):
        df = df.where(F.col("year") == F.lit(year))
    return (df.orderBy(F.desc("year"), F.desc("area_km2"), F.asc("state_code"))
            .select("year", "state_code", "area_km2", "prev_year_area_km2", "yoy_change_pct",
                    "cumulative_area_km2", "rank_within_year"))


def list_clearing(spark: SparkSession, tables_dir: str, state_code: str | None = None,
                  year: int | None = None) -> DataFrame:
    return listing(clearing_annual(spark, tables_dir), state_code, year)


def ranking(annual: DataFrame, year: int | None = None, limit: int = 50) -> DataFrame:
    df = annual.where(F.col("state_code") != REGION_TOTAL)
    if _given(year):
        df = df.where(F.col("year") == F.lit(year))
    return (df.orderBy(F.desc("year"), F.asc("rank_within_year"), F.asc("state_code"))
            .limit(limit)
            .select("year", "state_code", "area_km2", "yoy_change_pct", "rank_within_year"))


def state_ranking(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    return ranking(clearing_annual(spark, tables_dir), year)


def series(annual: DataFrame) -> DataFrame:
    return annual.orderBy("year", "rank_within_year", "state_code").select(*ANNUAL_COLUMNS)


def clearing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series(clearing_annual(spark, tables_dir))
