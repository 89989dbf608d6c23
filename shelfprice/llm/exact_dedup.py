"""Exact deduplication of texts that arrive in batches.

Each batch becomes an immutable snapshot: its digests in buckets, and one
binary fuse filter per bucket. The digests of the next batch are screened by
the filters of the snapshots before it. Only positives are joined with the
snapshots' exact buckets, and repeats within the batch are grouped apart.
Digests that repeat are then checked on the bytes of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.fuse_filter import FuseFilter
from shelfprice.llm.text import utf8
from shelfprice.session import run_dir

BUCKET_DIGESTS = 50_000  # digests per bucket, on average
SCREENED_DIGESTS = 20_000_000  # repeated digests whose filters, of about a byte each, are sent to every task


def _plain(text: pa.StringScalar) -> bytes:
    return utf8(text.as_py()).lower()


def _digests(docs: DataFrame) -> DataFrame:
    """Every row's id and SHA-256 of its text with A-Z read as a-z; null counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(_plain(t)).hexdigest() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], ["doc_id", "text_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, text_sha256 string")


def _keys(digests: list[str]) -> np.ndarray:
    return np.array([int(d[16:32], 16) for d in digests], np.uint64)


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), F.lit(buckets))


def build_filters(snapshot: DataFrame) -> DataFrame:
    """One filter per bucket of a snapshot's ``bucket`` and ``text_sha256``."""

    def build(table: pa.Table) -> pa.Table:
        made = FuseFilter.build(_keys(table.column("text_sha256").to_pylist()))
        return pa.table({"bucket": table.column("bucket")[:1], "seed": [made.seed], "segment": [made.segment],
                         "slots": pa.array([made.slots.tobytes()], pa.binary())})

    return (snapshot.select("bucket", "text_sha256").distinct().groupBy("bucket")
            .applyInArrow(build, "bucket long, seed long, segment long, slots binary"))


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """The distinct incoming digests that a snapshot may hold."""

    def test(digests: pa.Table, made: pa.Table) -> pa.Table:
        digests = digests.select(["bucket", "text_sha256"])
        if not made.num_rows or not digests.num_rows:
            return digests.slice(0, 0)
        row = made.slice(0, 1).to_pylist()[0]
        found = FuseFilter(row["seed"], row["segment"], np.frombuffer(row["slots"], np.uint8))
        return digests.filter(pa.array(found.may_hold(_keys(digests.column("text_sha256").to_pylist()))))

    return (incoming.select("bucket", "text_sha256").distinct().groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInArrow(test, "bucket long, text_sha256 string"))


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null and empty texts
    are equal. Of equal texts the row with the largest ``doc_id`` stays, and of
    repeated rows with that id one; a null id counts as smallest. ``docs`` needs
    ``doc_id`` and ``text`` and is taken in as ``batches`` arrivals.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-dedup")
    _digests(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    buckets = 1 + rows.count() // (batches * BUCKET_DIGESTS)
    rows = (rows.withColumn("bucket", _bucket(F.col("text_sha256"), buckets))
            .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))))

    repeated = []
    for n in range(batches):
        batch = rows.where(F.col("batch") == n)
        repeated.append(batch.groupBy("text_sha256").count().where("count > 1").select("text_sha256"))
        for earlier in range(n):
            snapshot = spark.read.parquet(f"{folder}/snapshot-{earlier}")
            positive = screen(batch, spark.read.parquet(f"{folder}/filters-{earlier}"))
            repeated.append(positive.join(snapshot, ["bucket", "text_sha256"], "left_semi").select("text_sha256"))
        if n < batches - 1:
            batch.select("bucket", "text_sha256").distinct().write.parquet(f"{folder}/snapshot-{n}")
            build_filters(spark.read.parquet(f"{folder}/snapshot-{n}")).write.parquet(f"{folder}/filters-{n}")
    several = repeated[0]
    for more in repeated[1:]:
        several = several.union(more)
    several.distinct().write.parquet(f"{folder}/repeated")
    several = spark.read.parquet(f"{folder}/repeated")
    _check_bytes(docs, several)

    order = F.struct(F.coalesce("doc_id", F.lit(-2**63)), "row")
    groups = (rows.join(several, "text_sha256", "left_semi").groupBy("text_sha256")
              .agg(F.max("doc_id").alias("top"), F.max(order).getField("row").alias("top_row"), F.count("*").alias("size")))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", F.coalesce("top", "doc_id").alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("top_row", "row") == F.col("row")).alias("kept"), "text_sha256")


def _repeated_test(several: DataFrame) -> Callable[[list[str]], np.ndarray]:
    """Tells for digests whether they may be repeated ones; always yes if these are too many to send filters of them to all tasks."""
    count = several.count()
    if count > SCREENED_DIGESTS:
        return lambda digests: np.ones(len(digests), bool)
    buckets = 1 + count // BUCKET_DIGESTS
    made = build_filters(several.withColumn("bucket", _bucket(F.col("text_sha256"), buckets))).collect()
    sent = several.sparkSession.sparkContext.broadcast({r["bucket"]: (r["seed"], r["segment"], bytes(r["slots"])) for r in made})

    def test(digests: list[str]) -> np.ndarray:
        places = np.array([int(d[:12], 16) % buckets for d in digests], np.int64)
        keys, found = _keys(digests), np.zeros(len(digests), bool)
        for bucket in np.unique(places).tolist():
            if bucket in sent.value:
                seed, segment, slots = sent.value[bucket]
                here = places == bucket
                found[here] = FuseFilter(seed, segment, np.frombuffer(slots, np.uint8)).may_hold(keys[here])
        return found

    return test


def _check_bytes(docs: DataFrame, several: DataFrame) -> None:
    """Fails if two different texts share a repeated digest, instead of dropping one of them.

    Texts are screened by filters over the repeated digests, so the others do not leave their tasks.
    """
    may_repeat = _repeated_test(several)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list({_plain(t) for t in batch.column(0)})  # copies meet here before they are sent
            found = [hashlib.sha256(t).hexdigest() for t in texts]
            sent = pa.record_batch([pa.array(found, pa.string()), pa.array(texts, pa.binary())], ["text_sha256", "bytes"])
            yield sent.filter(pa.array(may_repeat(found)))

    texts = docs.select("text").mapInArrow(distinct, "text_sha256 string, bytes binary")
    differ = (texts.join(several, "text_sha256", "left_semi").distinct()
              .groupBy("text_sha256").count().where("count > 1"))
    if found := differ.head(1):
        raise ValueError(f"different texts share the SHA-256 digest {found[0]['text_sha256']}")
