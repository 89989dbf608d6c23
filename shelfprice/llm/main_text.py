"""Extracting the main text of web pages with the trained block labeller."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.block_labeller import Labeller, features
from shelfprice.llm.html_blocks import blocks
from shelfprice.llm.page_layouts import layout

SENTENCE_PAGES = 200  # pages whose sentences fill the training layouts
LAYOUTS = 1500


def train_labeller(sentences: list[str], layouts: int = LAYOUTS, seed: int = 7) -> Labeller:
    rng = random.Random(seed)
    pages = [layout(rng, sentences) for _ in range(layouts)]
    return Labeller().fit([(features([b for b, _ in p]), np.array([main for _, main in p], float)) for p in pages])


def _sentences(pages: DataFrame) -> list[str]:
    """Sentences of a bounded number of pages, chosen by a hash of their address."""
    chosen = pages.select("page_id", "url").distinct().orderBy(F.xxhash64("page_id", "url")).limit(SENTENCE_PAGES)
    rows = pages.join(F.broadcast(chosen), ["page_id", "url"]).select("html").where("html is not null").limit(SENTENCE_PAGES).collect()
    found = [s.strip() for r in rows for b in blocks(r["html"][:100_000]) for s in b.text.split(". ") if len(s) < 400]
    return sorted({s if s.endswith(".") else s + "." for s in found if len(s) > 1}) or ["Some words stand here."]


def extract_main_text(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``text`` joins the page's main blocks by one space; it is empty for pages
    that are null, empty or without main text. Whole pages are read. Without a
    ``labeller`` one is trained on layouts filled from ``pages``.
    """
    trained = pages.sparkSession.sparkContext.broadcast((labeller or train_labeller(_sentences(pages))).weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Labeller()
        reader.weights = trained.value
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                found = [blocks(h.as_py()) for h in batch.column(2)]
                texts = [""] * len(found)
                for n, main in reader.main_text(found):
                    texts[n] = " ".join(b.text for b, m in zip(found[n], main) if m)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                      ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
