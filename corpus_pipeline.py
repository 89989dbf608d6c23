"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents kept so far and the folder of the
tables. Its result is written as Parquet and read again by the next one, so a
lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import decontamination, line_dedup, ngram_join, packing, quality_rules, queries
from shelfprice.session import run_dir
from shelfprice.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the rule ensemble takes for junk."""
    scored = quality_rules.with_quality(docs, queries.quality_model(spark, docs, folder), "__score")
    return scored.where(F.col("__score") >= queries.ACCEPTED_SCORE).drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out passages that an earlier document has. Documents of which nothing else is left go."""
    cleaned = line_dedup.drop_repeated_lines(docs, removed="__removed")
    kept = cleaned.where((F.col("__removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.drop("__removed").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group."""
    others = ngram_join.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    leaks = decontamination.find_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.pack(docs, queries.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    home = run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{home}/{number}")
        docs = spark.read.parquet(f"{home}/{number}")
    return docs
