"""Frequent-value vocabulary, rare-value bucketing and one-hot indicators.

The vocabulary is the ``k`` most frequent non-NULL values of a column, ties
broken by value in binary order so that reruns agree. It is computed with a
distributed partial aggregation and a top-k (``TakeOrderedAndProject``); only
the ``k`` winners reach the driver, where they become literals of the encoding
projection. Indicator columns are named by rank (``<prefix>01`` ...), which
keeps the table schema stable when the data changes; the vocabulary records
the value-based safe name of each rank for callers that need it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.functions.names import unique_safe_names

OTHERS = "others"

VOCABULARY_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("listings", T.LongType()),
])


def value_counts(df: DataFrame, column: str, name: str = "listings") -> DataFrame:
    """Rows per value, NULL being one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int = 15, exclude: tuple[str, ...] = (OTHERS,)) -> DataFrame:
    """The ``k`` most frequent non-NULL values outside ``exclude``, as (value, listings)."""
    candidates = df.where(F.col(column).isNotNull())
    if exclude:
        candidates = candidates.where(~F.col(column).isin(*exclude))
    counts = value_counts(candidates, column)
    return counts.orderBy(F.col("listings").desc(), F.col(column).asc()).limit(k)


@dataclass(frozen=True)
class Vocabulary:
    """Ranked frequent values with their safe indicator names."""

    values: tuple[str, ...]
    listings: tuple[int, ...]
    size: int = 15
    prefix: str = "product_title_"

    @property
    def safe_columns(self) -> list[str]:
        return unique_safe_names(list(self.values), self.prefix)

    @property
    def rank_columns(self) -> list[str]:
        return [f"{self.prefix}{rank:02d}" for rank in range(1, self.size + 1)]

    @property
    def others_column(self) -> str:
        return f"{self.prefix}{OTHERS}"

    def to_frame(self, spark: SparkSession, others_listings: int | None = None) -> DataFrame:
        rows = [(rank, value, name, count) for rank, (value, name, count)
                in enumerate(zip(self.values, self.safe_columns, self.listings), start=1)]
        rows.append((self.size + 1, OTHERS, self.others_column, others_listings))
        return spark.createDataFrame(rows, VOCABULARY_SCHEMA)

    @staticmethod
    def from_frame(frame: DataFrame, size: int = 15, prefix: str = "product_title_") -> Vocabulary:
        rows = frame.where(F.col("rank") <= size).orderBy("rank").collect()
        return Vocabulary(tuple(r["product_title"] for r in rows), tuple(r["listings"] for r in rows), size, prefix)


def fit_vocabulary(df: DataFrame, column: str, k: int = 15, prefix: str = "product_title_") -> Vocabulary:
    """Collects the (at most ``k``) winners of :func:`top_values`."""
    rows = top_values(df, column, k).collect()
    return Vocabulary(tuple(r[column] for r in rows), tuple(r["listings"] for r in rows), k, prefix)


def bucket_rare(column: Column, values: tuple[str, ...] | list[str], other: str = OTHERS) -> Column:
    """The value itself when it is in ``values`` (exact match), else ``other``; NULL goes to ``other``."""
    if not values:
        return F.lit(other)
    return F.when(column.isin(*values), column).otherwise(F.lit(other))


def one_hot(column: Column, vocabulary: Vocabulary, by_rank: bool = True) -> list[Column]:
    """One 0/1 int column per rank plus the others column; no level is dropped."""
    names = vocabulary.rank_columns if by_rank else vocabulary.safe_columns
    out = []
    for i, name in enumerate(names):
        if i < len(vocabulary.values):
            out.append(F.when(column == F.lit(vocabulary.values[i]), F.lit(1)).otherwise(F.lit(0)).alias(name))
        elif by_rank:
            out.append(F.lit(0).alias(name))
    in_vocab = column.isin(*vocabulary.values) if vocabulary.values else F.lit(False)
    out.append(F.when(in_vocab, F.lit(0)).otherwise(F.lit(1)).alias(vocabulary.others_column))
    return out
