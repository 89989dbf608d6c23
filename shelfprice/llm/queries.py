"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes a session and the folder and returns its result for every row.
Ids are unique in these tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import (
    decontamination,
    exact_dedup,
    katz,
    main_text,
    ngram_join,
    packing,
    quality_rules,
    target_sampling,
    vector_codes,
    warc,
)
from shelfprice.session import run_dir
from shelfprice.sources.tables import read_table

ACCEPTED_SCORE = 0.3


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold_of(column: str, folds: int) -> Column:
    """A stable fold number from an id's text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by shared word shingles."""
    return ngram_join.near_duplicate_groups(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences, with checksums instead of their tokens."""
    return packing.pack(read_table(spark, folder, "documents"), default_tokenizer(), with_ids=False)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; one fold in seven is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("fold", fold_of("doc_id", 7))
    return katz.score_texts(docs, "coalesce(fold = 2, false)")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold items of the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.mark_contaminated(docs, read_table(spark, folder, "benchmark")).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives, stores repeated payloads once, and lists the records read back."""
    home = run_dir(spark, "archives")
    warc.write_archives(warc.page_records(read_table(spark, folder, "pages")), f"{home}/crawl")
    warc.deduplicate_archives(spark, f"{home}/crawl", f"{home}/deduplicated")
    # Both sides of the join come from one reading of the archives.
    (warc.read_archives(spark, f"{home}/deduplicated", with_payload=False)
     .select("record_id", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").write.parquet(f"{home}/records"))
    records = spark.read.parquet(f"{home}/records")
    pages = records.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"))
    return (records.join(pages.join(records.select("refers_to").distinct(), "refers_to", "left_semi"), "refers_to", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("original").alias("refers_to")))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality_rules.RuleModel:
    """Rules learnt from the labelled documents of four folds in five."""
    labels = read_table(spark, folder, "labels").where(fold_of("doc_id", 5) != 0)
    return quality_rules.fit_rules(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; one fold in five is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_rules.with_quality(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words resemble the benchmark's."""
    return target_sampling.draw_towards_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every usable embedding, and how far it is from the vector."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
