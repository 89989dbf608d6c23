"""How far the records sent for scoring have moved from the listings the price model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.distances import distribution_distances
from shelfprice.plans.listings import FEATURE_COLUMNS, prepare_features, transform_listings
from shelfprice.session import shared_dir
from shelfprice.sources.records import decode, distinct_requests
from shelfprice.sources.tables import raw_listings, score_requests


def _comparable(value: Column, feature: str) -> Column:
    """Stars are held as 32-bit numbers in the listings."""
    return (value.cast("float") if feature == "star_rating" else value).cast("double")


def _counts(df: DataFrame, values: dict[str, Column], keep: list[str]) -> DataFrame:
    """How many rows hold each value of each feature."""
    each = df.select(*keep, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), _comparable(v, f).alias("value")) for f, v in values.items()])))
    return each.groupBy(*each.columns).agg(F.count(F.lit(1)).alias("n"))


def monitor_scoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of receipt and model feature: records, missing values and the distance from the learned listings.

    Title indicators carry the names under which records send them; one that a record lacks counts as 0.
    """
    shared_dir(spark)
    processed, state = prepare_features(transform_listings(raw_listings(spark, folder)))
    sent_as = dict(zip(state.vocabulary.rank_columns, [*state.vocabulary.safe_columns, *[None] * state.vocabulary.size]))
    names = {f: sent_as.get(f, f) for f in FEATURE_COLUMNS if sent_as.get(f, f)}
    indicators = {name for f, name in names.items() if f.startswith(state.vocabulary.prefix)}

    learned = _counts(processed.distinct(), {name: F.col(f) for f, name in names.items()}, [])
    month = F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()), "month").alias("month")
    records = decode(distinct_requests(score_requests(spark, folder)), keep=("received_at",))
    held = F.col("indicators")
    sent = {name: F.when(F.map_contains_key(held, F.lit(name)), held[name]).otherwise(F.lit(0)) if name in indicators else F.col(name) for name in names.values()}
    sent = _counts(records.select("*", month), sent, ["month"]).checkpoint()
    counts = sent.groupBy("month", "feature").agg(F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"))
    return counts.join(distribution_distances(learned, sent, "month"), ["month", "feature"], "left").select("month", "feature", "records", "missing", "distance")
