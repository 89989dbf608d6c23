"""Cleaning and feature jobs over the raw listing zone.

``transform_listings`` types raw rows and derives the price metrics: the
13-column transformed zone. ``prepare_features`` encodes the 15 most listed
titles, fills missing measures and renames: the 28-column processed zone that
the products table and the price models use. Both are single projections
over the scan, so Catalyst prunes the raw columns they do not read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.casting import clean_double, clean_float, double_to_int, flag_to_int
from shelfprice.functions.pricing import price_metrics
from shelfprice.functions.sales import parse_sales_volume
from shelfprice.operators.encoding import OTHERS, Vocabulary, bucket_rare, fit_vocabulary, one_hot
from shelfprice.operators.imputation import FillValue, apply_fills, fill_values
from shelfprice.session import job_home
from shelfprice.sources.tables import raw_listings
from shelfprice.sources.zones import read_snapshot, write_snapshot

TRANSFORMED_COLUMNS = [
    "is_best_seller", "is_prime", "offers_count", "product_num_ratings", "product_original_price",
    "product_price", "product_star_rating", "product_title", "sales_volume",
    "discount", "profit", "discount_percentage", "profit_percentage",
]

MEASURES = [
    "is_best_seller", "is_prime", "offers_count", "num_ratings", "original_price", "price", "star_rating",
    "sales_volume", "discount", "profit", "discount_percentage", "profit_percentage",
]
TITLE_RANK_COLUMNS = [f"product_title_{r:02d}" for r in range(1, 16)]
PROCESSED_COLUMNS = [*MEASURES, *TITLE_RANK_COLUMNS, "product_title_others"]

# Measures filled with a rounded mean and with a rounded exact median (transformed names).
MEAN_FILLED = ["product_num_ratings", "sales_volume", "product_star_rating"]
MEDIAN_FILLED = ["product_original_price", "product_price"]
RENAMES = {
    "product_num_ratings": "num_ratings",
    "product_original_price": "original_price",
    "product_price": "price",
    "product_star_rating": "star_rating",
}
VOCABULARY_SIZE = 15


def transform_columns(raw: DataFrame | None = None) -> list:
    """The 13 transformed columns as expressions over raw listing columns."""
    o = clean_double(F.col("product_original_price"))
    p = clean_double(F.col("product_price"))
    return [
        flag_to_int(F.col("is_best_seller")).alias("is_best_seller"),
        flag_to_int(F.col("is_prime")).alias("is_prime"),
        F.col("offers_count"),
        double_to_int(F.col("product_num_ratings")).alias("product_num_ratings"),
        o.alias("product_original_price"),
        p.alias("product_price"),
        clean_float(F.col("product_star_rating")).alias("product_star_rating"),
        F.col("product_title"),
        parse_sales_volume(F.col("sales_volume"), "digits").alias("sales_volume"),
        *price_metrics(o, p),
    ]


def transform_listings(raw: DataFrame, keep: list | None = None) -> DataFrame:
    """Raw listings to the 13-column transformed zone; ``keep`` adds raw columns in front."""
    return raw.select(*[F.col(c) if isinstance(c, str) else c for c in keep or []], *transform_columns())


@dataclass(frozen=True)
class FeatureState:
    """What ``prepare_features`` learns from its input and a scorer must reuse."""

    vocabulary: Vocabulary
    fills: tuple[FillValue, ...]

    def fill_map(self) -> dict[str, float | None]:
        return {f.column: f.value for f in self.fills}


def fit_feature_state(transformed: DataFrame, exact: bool = True) -> FeatureState:
    vocabulary = fit_vocabulary(transformed, "product_title", VOCABULARY_SIZE)
    fills = fill_values(transformed, MEAN_FILLED, MEDIAN_FILLED, scale=0, exact=exact)
    return FeatureState(vocabulary, tuple(fills))


def apply_feature_state(transformed: DataFrame, state: FeatureState, keep: list[str] | None = None) -> DataFrame:
    """Encode, fill and rename with learned state; one row out per row in."""
    filled = apply_fills(transformed, state.fill_map())
    title = F.col("product_title")
    return filled.select(
        *[F.col(c) for c in keep or []],
        "is_best_seller", "is_prime", "offers_count",
        F.col("product_num_ratings").alias("num_ratings"),
        F.col("product_original_price").alias("original_price"),
        F.col("product_price").alias("price"),
        F.col("product_star_rating").alias("star_rating"),
        "sales_volume", "discount", "profit", "discount_percentage", "profit_percentage",
        *one_hot(title, state.vocabulary, by_rank=True),
    )


def prepare_features(transformed: DataFrame, state: FeatureState | None = None) -> tuple[DataFrame, FeatureState]:
    """Transformed rows to the 28-column processed zone, plus the state learned."""
    state = state or fit_feature_state(transformed)
    return apply_feature_state(transformed, state), state


def save_feature_state(spark: SparkSession, state: FeatureState, path: str) -> None:
    """Writes the vocabulary (rank, title, column) and the fill values under ``path``."""
    state.vocabulary.to_frame(spark).write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
    spark.createDataFrame([(f.column, f.method, f.value, f.nulls) for f in state.fills],
                          "column_name string, method string, fill_value double, filled bigint") \
        .write.mode("overwrite").parquet(os.path.join(path, "fills"))


def build_transformed_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the raw zone with its declared schema and replaces the 13-column transformed zone."""
    path = os.path.join(job_home(spark, "transformed", folder), "transformed_zone")
    write_snapshot(transform_listings(raw_listings(spark, folder)), path)
    return read_snapshot(spark, path)


def build_processed_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the 28-column processed zone and the vocabulary and fill values beside it.

    The rows are cleaned once and written; what is learned from them then reads only its own columns.
    """
    base = job_home(spark, "processed", folder)
    write_snapshot(transform_listings(raw_listings(spark, folder)), os.path.join(base, "transformed_zone"))
    processed, state = prepare_features(read_snapshot(spark, os.path.join(base, "transformed_zone")))
    write_snapshot(processed, os.path.join(base, "processed_zone"))
    save_feature_state(spark, state, os.path.join(base, "feature_state"))
    return read_snapshot(spark, os.path.join(base, "processed_zone"))


def processed_listings(spark: SparkSession, folder: str) -> DataFrame:
    processed, _ = prepare_features(transform_listings(raw_listings(spark, folder)))
    return processed


# ---------------------------------------------------------------- reports


def price_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Discount, profit and both percentages for every raw row."""
    raw = raw_listings(spark, folder)
    o = clean_double(F.col("product_original_price"))
    p = clean_double(F.col("product_price"))
    return raw.select("asin", "run_id", "product_original_price", "product_price", *price_metrics(o, p))


def _sales_volume_report(spark: SparkSession, folder: str, mode: str, with_rows: bool) -> DataFrame:
    raw = raw_listings(spark, folder).select("sales_volume")
    counts = raw.groupBy("sales_volume").agg(F.count(F.lit(1)).alias("rows"))
    volume = parse_sales_volume(F.col("sales_volume"), mode).alias("volume")
    cols = ["sales_volume", volume] + (["rows"] if with_rows else [])
    return counts.select(*cols)


def sales_volume_digits_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sales text with its digits reading and row count."""
    return _sales_volume_report(spark, folder, "digits", True)


def sales_volume_scaled_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sales text with the number it states."""
    return _sales_volume_report(spark, folder, "scaled", False)


def cast_listing_types(spark: SparkSession, folder: str) -> DataFrame:
    """Flags and measures in model-table types; never raises on bad values."""
    return raw_listings(spark, folder).select(
        "asin",
        flag_to_int(F.col("is_best_seller")).alias("is_best_seller"),
        flag_to_int(F.col("is_prime")).alias("is_prime"),
        double_to_int(F.col("product_num_ratings")).alias("num_ratings"),
        clean_double(F.col("product_original_price")).alias("original_price"),
        clean_float(F.col("product_star_rating")).alias("star_rating"),
    )


def title_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most listed titles with rank and safe column name, plus 'others'."""
    raw = raw_listings(spark, folder).select("product_title")
    vocabulary = fit_vocabulary(raw, "product_title", VOCABULARY_SIZE)
    total = raw.count()
    return vocabulary.to_frame(spark, total - sum(vocabulary.listings))


def bucket_rare_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct title with its bucket (itself or 'others') and row count."""
    raw = raw_listings(spark, folder).select("product_title")
    counts = raw.groupBy("product_title").agg(F.count(F.lit(1)).alias("rows"))
    vocabulary = _vocabulary_from_counts(counts, "rows")
    return counts.select("product_title", bucket_rare(F.col("product_title"), vocabulary).alias("bucket"), "rows")


def _vocabulary_from_counts(counts: DataFrame, count_col: str) -> tuple[str, ...]:
    """Top titles from an already aggregated (title, count) frame."""
    rows = (counts.where(F.col("product_title").isNotNull() & (F.col("product_title") != OTHERS))
            .orderBy(F.col(count_col).desc(), F.col("product_title").asc())
            .limit(VOCABULARY_SIZE).select("product_title").collect())
    return tuple(r[0] for r in rows)


def title_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, mean discount percentage and total sales volume per title bucket.

    One scan: rows are first reduced to one partial aggregate per title
    (map-side combined, so a title holding a large share of rows does not
    load one task), the top 15 titles are taken from those partials, and the
    partials are rolled up into at most 16 buckets. The per-title aggregate
    is computed once and reused by both branches.
    """
    transformed = transform_listings(raw_listings(spark, folder))
    per_title = transformed.groupBy("product_title").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("discount_percentage").cast("double")).alias("pct_sum"),
        F.count("discount_percentage").alias("pct_n"),
        F.sum(F.col("sales_volume").cast("bigint")).alias("sales"),
    )
    top = (per_title.where(F.col("product_title").isNotNull() & (F.col("product_title") != OTHERS))
           .orderBy(F.col("n").desc(), F.col("product_title").asc())
           .limit(VOCABULARY_SIZE)
           .select(F.col("product_title").alias("top_title")))
    # The top side holds at most VOCABULARY_SIZE rows, so broadcasting it is bounded.
    joined = per_title.join(F.broadcast(top), per_title["product_title"] == top["top_title"], "left")
    bucket = F.coalesce(F.col("top_title"), F.lit(OTHERS)).alias("bucket")
    return joined.groupBy(bucket).agg(
        F.sum("n").alias("listings"),
        F.try_divide(F.sum("pct_sum"), F.sum("pct_n")).alias("mean_discount_pct"),
        F.sum("sales").alias("total_sales_volume"),
    )


def _fill_report(spark: SparkSession, folder: str, columns: list[str], method: str, exact: bool = True,
                 with_estimate: bool = False) -> DataFrame:
    transformed = transform_listings(raw_listings(spark, folder))
    if method == "mean":
        fills = fill_values(transformed, columns, [], exact=exact)
    else:
        fills = fill_values(transformed, [], columns, exact=exact)
    if with_estimate:
        rows = [(f.column, f.estimate, f.value, f.nulls) for f in fills]
        schema = "column_name string, approx_median double, fill_value double, filled bigint"
    else:
        rows = [(f.column, f.value, f.nulls) for f in fills]
        schema = "column_name string, fill_value double, filled bigint"
    return spark.createDataFrame(rows, schema)


def mean_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded means filling rating counts, sales volumes and stars, with rows filled."""
    return _fill_report(spark, folder, MEAN_FILLED, "mean")


def median_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded exact medians filling both prices, with rows filled."""
    return _fill_report(spark, folder, MEDIAN_FILLED, "median")


def approx_median_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Price medians from a bounded quantile sketch, for zones too large for exact medians."""
    return _fill_report(spark, folder, MEDIAN_FILLED, "median", exact=False, with_estimate=True)


def remaining_nulls_after_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Processed columns that still hold NULLs after filling, with their NULL counts."""
    processed = processed_listings(spark, folder)
    counts = processed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in PROCESSED_COLUMNS])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in PROCESSED_COLUMNS
    ])))
    return stacked.where(F.col("nulls") > 0)


FEATURE_COLUMNS = [
    "is_best_seller", "is_prime", "offers_count", "num_ratings", "original_price", "star_rating",
    "sales_volume", *TITLE_RANK_COLUMNS, "product_title_others",
]


def complete_features(df: DataFrame, features: list[str] = FEATURE_COLUMNS, label: str | None = "price") -> Column:
    """True when no feature (and the label) is NULL or NaN."""
    cols = [*features, *([label] if label else [])]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def zone_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each refresh stage: raw, transformed, processed, deduplicated, complete."""
    raw = raw_listings(spark, folder)
    processed = processed_listings(spark, folder)
    raw_n = raw.count()
    transformed_n = transform_listings(raw).count()
    processed_n = processed.count()
    dedup = processed.dropDuplicates()
    counts = dedup.agg(F.count(F.lit(1)).alias("d"), F.count_if(complete_features(dedup, label=None)).alias("c")).first()
    rows = [("raw", raw_n), ("transformed", transformed_n), ("processed", processed_n),
            ("deduplicated", counts["d"]), ("complete", counts["c"])]
    return spark.createDataFrame(rows, "stage string, row_count bigint")
