"""Crop-price workbook rows: header matching, validation, last-wins merge,
staging, monthly mart, reads and fallbacks.

Workbooks are downloaded again with revised prices; rows are replayed in
(landed_at, workbook, row_no) order, the last row of a key setting its prices
and the first one its unit and source. Products whose workbooks yield no
usable row take caller-supplied fallback rows, which stay flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions import (exact, is_blank, month_start, normalize_product,
                                  normalize_state, parse_comma_decimal, parse_sheet_date,
                                  rounded, surrogate_key)
from terrapulse.functions.labels import EXPECTED_PRODUCTS, REGION_STATES
from terrapulse.functions.parsing import strip_space
from terrapulse.operators.history import (change_counts, collapse_groups, mark_group_changes,
                                          replay)
from terrapulse.operators.timeseries import latest_per_series, with_previous
from terrapulse.operators.validation import with_errors
from terrapulse.sources import landed

PRICE_KEY = ("product", "reference_date", "state")
RAW_COLUMNS = ("product", "reference_date", "state", "price_per_sack", "price_per_ton", "unit",
               "source_url", "is_fallback", "ingested_at")
SACK_UNIT = "R$/sc 60kg"
# Header names, in priority order, for each field of a price row.
STATE_HEADERS = ("uf", "estado")
DATE_HEADERS = ("data", "mes", "ano")
PRICE_HEADERS = ("preco", "preco_medio", "preco_sc_60kg")


# ------------------------------------------------------------------- parsing

def _cell_under(headers: Column, cells: Column, name: str) -> Column:
    """The cell under header ``name``; NULL when absent or past the row's end."""
    pos = F.array_position(headers, F.lit(name))
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def _first_header_cell(headers: Column, cells: Column, names) -> Column:
    """Cell under the first of ``names`` present in the header."""
    pos = F.lit(0).cast("long")
    for name in reversed(names):
        p = F.array_position(headers, F.lit(name))
        pos = F.when(p > 0, p).otherwise(pos)
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def _usable_price(v: Column) -> Column:
    parsed = parse_comma_decimal(v)
    return ~is_blank(v) & ~F.coalesce(parsed == 0, F.lit(False))


def parse_rows(rows: DataFrame) -> DataFrame:
    """Non-blank workbook rows as product, state, date and price text.

    Header names are trimmed and lower-cased; cells pair with headers by
    position. All matching runs as array expressions inside the JVM.
    """
    headers = F.transform(F.col("header"), lambda h: F.lower(strip_space(h)))
    df = rows.where(F.exists(F.col("cells"), lambda c: ~is_blank(c))).select(
        "sheet_row_id", "landed_at", "row_no", "product_label", "workbook",
        headers.alias("_h"), F.col("cells").alias("_c"))
    h, c = F.col("_h"), F.col("_c")
    price = None
    for name in reversed(PRICE_HEADERS):
        cell = _cell_under(h, c, name)
        price = F.when(_usable_price(cell), cell) if price is None \
            else F.when(_usable_price(cell), cell).otherwise(price)
    return df.select(
        "sheet_row_id", "landed_at", "row_no",
        normalize_product(F.col("product_label")).alias("product"),
        _first_header_cell(h, c, STATE_HEADERS).alias("state_text"),
        _first_header_cell(h, c, DATE_HEADERS).alias("date_text"),
        price.alias("price_text"),
        F.col("workbook").alias("source_url"))


def parse_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rows(landed.price_rows(spark, tables_dir)).select(
        "sheet_row_id", "product", "state_text", "date_text", "price_text", "source_url")


# ---------------------------------------------------------------- validation

def validate_parsed(parsed: DataFrame) -> DataFrame:
    price = parse_comma_decimal(F.col("price_text"))
    df = parsed.select(
        "sheet_row_id", "landed_at", "row_no", "product",
        parse_sheet_date(F.col("date_text")).alias("reference_date"),
        F.nullif(normalize_state(F.col("state_text")), F.lit("")).alias("state"),
        F.when(price != 0, price).alias("price_per_sack"),
        F.lit(None).cast("double").alias("price_per_ton"),
        F.lit(SACK_UNIT).alias("unit"),
        "source_url")
    rules = [
        ("reference_date", F.col("reference_date").isNull()),
        ("state", F.col("state").isNull()),
        ("price_per_sack", F.col("price_per_sack") < 0),
    ]
    out = with_errors(df, rules)
    return out.withColumn("in_region", F.col("valid") & F.col("state").isin(*REGION_STATES))


def validate_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_parsed(parse_rows(landed.price_rows(spark, tables_dir)))


def validate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_price_rows(spark, tables_dir).select(
        "sheet_row_id", "product", "reference_date", "state", "price_per_sack", "price_per_ton",
        "unit", "source_url", "errors", "valid", "in_region")


# --------------------------------------------------------------------- merge


DOWNLOAD = ("landed_at", "source_url")
PRICES = ("price_per_sack", "price_per_ton")


def download_versions(validated: DataFrame) -> DataFrame:
    """In-region rows collapsed to one version per (key, download)."""
    in_region = validated.where(F.col("in_region"))
    return collapse_groups(in_region, PRICE_KEY, DOWNLOAD, "row_no", PRICES, ["unit"])


def replay_downloads(versions: DataFrame) -> DataFrame:
    """Final price rows from download versions: last prices, first unit and source,
    stamped by the last download that inserted the key or changed a price."""
    order = ("_seq", *DOWNLOAD)
    marked = mark_group_changes(versions, PRICE_KEY, order, PRICES)
    merged = replay(marked, PRICE_KEY, order, replaced=list(PRICES),
                    kept=["unit", "source_url"], stamp="landed_at")
    return merged.select(*PRICE_KEY, *PRICES, "unit", "source_url",
                         F.lit(False).alias("is_fallback"), "ingested_at")


def merge_downloads(versions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Workbook rows of the raw table after new downloads; stored rows come before them."""
    versions = versions.withColumn("_seq", F.lit(1))
    if stored is not None:
        old = stored.where(~F.col("is_fallback")).select(
            *PRICE_KEY, F.col("ingested_at").alias("landed_at"), "source_url",
            *[F.col(c).alias(f"first_{c}") for c in PRICES], "unit", *PRICES,
            F.lit(False).alias("changed_inside"), F.lit(0).alias("_seq"))
        versions = old.unionByName(versions)
    return replay_downloads(versions)


def with_fallbacks(merged: DataFrame, fallbacks: DataFrame, latest_landing) -> DataFrame:
    """Append flagged fallback rows for products with no workbook row at all."""
    have = merged.select("product").distinct()
    extra = (fallbacks.join(have, "product", "left_anti")
             .select("product", "reference_date", "state", "price_per_sack",
                     F.lit(None).cast("double").alias("price_per_ton"), "unit",
                     F.lit(None).cast("string").alias("source_url"),
                     F.lit(True).alias("is_fallback"), latest_landing.alias("ingested_at")))
    return merged.unionByName(extra)


def merge_rows(validated: DataFrame, fallbacks: DataFrame, landed_rows: DataFrame,
               stored: DataFrame | None = None) -> DataFrame:
    """Raw price table: replayed workbook rows plus flagged fallback rows.

    ``stored`` is the raw table of earlier runs: its workbook rows enter the
    replay as the first download version of their key. Fallback rows are
    rebuilt for products with no workbook row at all; they carry the latest
    landing time seen so far.
    """
    landing = landed_rows.select("landed_at")
    if stored is not None:
        landing = landing.unionByName(stored.select(F.col("ingested_at").alias("landed_at")))
    merged = merge_downloads(download_versions(validated), stored)
    return with_fallbacks(merged, fallbacks, landing.agg(F.max("landed_at")).scalar())


def load_price_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = landed.price_rows(spark, tables_dir)
    return merge_rows(validate_parsed(parse_rows(rows)),
                      landed.price_fallbacks(spark, tables_dir), rows)


def merge_counts(validated: DataFrame) -> DataFrame:
    """Per download (workbook, landed_at): rows, rejected, out_of_region, inserted,
    changed and unchanged.

    Row-level changes are counted by ``change_counts``, which splits a key's
    rows in one download into bounded buckets, so a hot key never lands whole
    in one window partition.
    """
    per_download = validated.groupBy("source_url", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") & ~F.col("in_region")).alias("out_of_region"))
    in_region = validated.where(F.col("in_region"))
    outcomes = (change_counts(in_region, PRICE_KEY, DOWNLOAD, "row_no", PRICES)
                .groupBy("source_url", "landed_at")
                .agg(F.sum("rows").alias("_rows"), F.sum("inserted").alias("inserted"),
                     F.sum("changed").alias("changed")))
    zero = F.lit(0).cast("long")
    joined = per_download.join(outcomes, ["source_url", "landed_at"], "left")
    inserted = F.coalesce(F.col("inserted"), zero).cast("long")
    changed = F.coalesce(F.col("changed"), zero).cast("long")
    return joined.select(
        F.col("source_url").alias("workbook"), "landed_at", "rows", "rejected", "out_of_region",
        inserted.alias("inserted"), changed.alias("changed"),
        (F.coalesce(F.col("_rows"), zero) - inserted - changed).cast("long").alias("unchanged"))


def price_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_counts(validate_price_rows(spark, tables_dir))


# ------------------------------------------------------------------- staging

def stage(raw: DataFrame) -> DataFrame:
    """Staged prices: fixed precision, tonne price derived from the sack price.

    A price too large for its column becomes NULL; the row stays.
    """
    return staged_columns(raw.where(has_price()))


def has_price() -> Column:
    return F.col("price_per_sack").isNotNull() | F.col("price_per_ton").isNotNull()


def staged_columns(raw: DataFrame, *extra: Column) -> DataFrame:
    sack = F.col("price_per_sack")
    derived_ton = F.round(exact(sack) * F.lit(1000) / F.lit(60), 2)
    return raw.select(
        surrogate_key(*[F.col(c) for c in PRICE_KEY]).alias("price_id"),
        "product", "reference_date",
        F.upper(F.col("state")).alias("state_code"),
        sack.try_cast("decimal(10,2)").alias("price_per_sack_brl"),
        F.coalesce(F.col("price_per_ton").try_cast("decimal(10,2)"),
                   derived_ton.try_cast("decimal(10,2)")).alias("price_per_ton_brl"),
        "unit", "source_url", "is_fallback", "ingested_at", *extra)


def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(load_price_workbooks(spark, tables_dir))


# ---------------------------------------------------------------------- mart

MONTHLY_COLUMNS = ("reference_month", "product", "state_code", "avg_price_per_sack_brl",
                   "avg_price_per_ton_brl", "record_count", "prev_month_price",
                   "mom_change_pct", "year", "month")


def monthly_mart(staged: DataFrame) -> DataFrame:
    return with_month_change(monthly_means(staged))


def monthly_means(staged: DataFrame) -> DataFrame:
    return staged.groupBy(month_start(F.col("reference_date")).alias("reference_month"),
                         "product", "state_code").agg(
        rounded(F.avg("price_per_sack_brl"), 2).alias("avg_price_per_sack_brl"),
        rounded(F.avg("price_per_ton_brl"), 2).alias("avg_price_per_ton_brl"),
        F.count(F.lit(1)).alias("record_count"))


def with_month_change(means: DataFrame) -> DataFrame:
    """The monthly mart from its means: adds the previous row's price and the change."""
    out = with_previous(means, ["product", "state_code"], "reference_month",
                        "avg_price_per_sack_brl", "prev_month_price", "mom_change_pct")
    return out.select(*MONTHLY_COLUMNS[:-2], F.year("reference_month").alias("year"),
                      F.month("reference_month").alias("month"))


def prices_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_mart(stage_prices(spark, tables_dir))


# --------------------------------------------------------------------- reads

SERIES_COLUMNS = ("reference_month", "product", "state_code", "year", "month",
                  "avg_price_per_sack_brl", "avg_price_per_ton_brl", "mom_change_pct",
                  "prev_month_price", "is_fallback")


def series_with_fallbacks(spark: SparkSession, mart: DataFrame, fallbacks: DataFrame,
                          product: str | None = None) -> DataFrame:
    """Mart rows plus flagged fallback rows for expected products without data."""
    rows = mart.where(F.col("product") == F.lit(product)) if product else mart
    rows = rows.select(*[c for c in SERIES_COLUMNS if c != "is_fallback"],
                       F.lit(False).alias("is_fallback"))
    expected = spark.createDataFrame([(p,) for p in ([product] if product else EXPECTED_PRODUCTS)],
                                     "product string")
    missing = expected.join(rows.select("product").distinct(), "product", "left_anti")
    month = month_start(F.col("reference_date"))
    extra = fallbacks.join(missing, "product", "left_semi").select(
        month.alias("reference_month"), "product", F.col("state").alias("state_code"),
        F.year(month).alias("year"), F.month(month).alias("month"),
        F.col("price_per_sack").alias("avg_price_per_sack_brl"),
        F.lit(None).cast("double").alias("avg_price_per_ton_brl"),
        F.lit(None).cast("double").alias("mom_change_pct"),
        F.lit(None).cast("double").alias("prev_month_price"),
        F.lit(True).alias("is_fallback"))
    return rows.unionByName(extra).orderBy("reference_month", "product", "state_code")


def price_series(spark: SparkSession, tables_dir: str, product: str | None = None) -> DataFrame:
    return series_with_fallbacks(spark, prices_monthly(spark, tables_dir),
                                 landed.price_fallbacks(spark, tables_dir), product)


def latest_prices(mart: DataFrame) -> DataFrame:
    return latest_per_series(mart, ["product", "state_code"], "reference_month",
                             ["reference_month", "avg_price_per_sack_brl", "mom_change_pct"])


def latest_per_series_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest monthly row of every (product, state) price series."""
    return latest_prices(prices_monthly(spark, tables_dir))
