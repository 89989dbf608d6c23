"""Drawing documents that resemble a target text collection.

Words and runs of words are features, counted in hash buckets. A bucket's gain is
the logarithm of how much more often the target uses it than the corpus does. A
document weighs the mean gain of its features. Adding Gumbel noise to the weights
and taking the highest sums draws documents without replacement, each with a
chance in proportion to the exponential of its weight.

Texts are cut by an untrained regular-expression split of the ``tokenizers`` library, once;
histograms and weights are then summed over the bucket numbers it leaves.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import shared_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of texts in which A-Z are lower case
_PIECE = 1 << 16  # characters split at once, up to the next space


def word_spans(splitter, text: str) -> list[tuple[int, int]]:
    """Where each word of a whole text starts and ends."""
    if len(text) <= _PIECE:
        return [span for _, span in splitter.pre_tokenize_str(text)]
    spans, start = [], 0
    while start < len(text):
        cut = text.find(" ", start + _PIECE)
        end = len(text) if cut < 0 else cut
        spans += [(start + a, start + b) for _, (a, b) in splitter.pre_tokenize_str(text[start:end])]
        start = end
    return spans


def features_of(text: str, spans: list[tuple[int, int]], longest_run: int) -> Iterator[str]:
    """Every run of up to so many neighbouring words, joined by one space."""
    for first, last in spans:
        yield text[first:last]
    for size in range(2, longest_run + 1):
        for window in zip(*(spans[i:] for i in range(size))):
            yield " ".join(text[first:last] for first, last in window)


def feature_buckets(docs: DataFrame, buckets: int, longest_run: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of every feature of each whole text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex, pre_tokenizers

        splitter = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            sizes, found = [], []
            for text in pc.ascii_lower(batch.column(1).fill_null("")).to_pylist():
                spans = word_spans(splitter, text)
                sizes.append(len(spans))
                found.append(np.array([zlib.crc32(f.encode()) for f in features_of(text, spans, longest_run)], np.int64) % buckets)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int64), *found]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                  ["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, "doc_id long, n_words long, buckets array<int>")


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; each task sends at most one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    out = np.zeros(buckets, np.int64)
    for bucket, features_there in features.select("buckets").mapInArrow(count, "bucket long, features long").groupBy("bucket").sum("features").collect():
        out[bucket] = features_there
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _mean_gain(gains: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def mean(buckets: pa.Array) -> pa.Array:
        sums = np.concatenate((np.zeros(1, np.int64), np.cumsum(gains[buckets.flatten().to_numpy()])))
        sizes = pc.list_value_length(buckets).to_numpy()
        ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))
        return pa.array((sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(sizes, 1), pa.int64())

    return mean("buckets")


def _gumbel(seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the id only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def draw_towards_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
                        longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns
    are ignored. Features are all runs of up to ``longest_run`` words of whole texts,
    repeats included. Of the documents with at least ``least_words`` words the given
    percentage with the highest scores has a rank from 1 on; equal scores go by the smaller id.
    All other ranks are null.

    Null and empty texts have no features and weigh 0. A null id counts as an
    empty one and ranks first among equals. Repeated rows are documents of their own, with equal scores.
    """
    shared_dir(docs.sparkSession)
    features = feature_buckets(docs, buckets, longest_run).checkpoint()
    wanted = feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest_run)
    gains = bucket_gains(histogram(features, buckets), histogram(wanted, buckets))
    scored = (features.withColumn("weight", _mean_gain(gains)).withColumn("score", F.col("weight") + _gumbel(seed))
              .select("doc_id", F.size("buckets").cast("long").alias("n_features"), "weight", "score",
                      (F.col("n_words") >= least_words).alias("eligible")).checkpoint())

    # Scores are whole numbers in a range that does not grow with the corpus, so counts per score fit the driver.
    counts = sorted(scored.where("eligible").groupBy("score").count().collect(), reverse=True)
    drawn, above, better = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if above < drawn:
            better.append((score, above))
        above += n
    better = F.broadcast(docs.sparkSession.createDataFrame(better, "score long, better long"))
    reached = scored.join(better, "score", "left").withColumn("may_rank", F.col("eligible") & F.col("better").isNotNull())
    place = (F.col("better") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))).cast("long")
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = reached.where("may_rank").select(*columns, place.alias("place"))
    return (ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
            .union(reached.where("not may_rank").select(*columns, F.lit(None).cast("long").alias("rank"))))
