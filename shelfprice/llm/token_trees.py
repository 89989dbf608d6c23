"""Token counts that follow edits without encoding whole texts again.

A text is cut at white space into segments, and a binary tree sums their
characters and tokens. An edit finds its segments by descending the character
sums, encodes them and their neighbours anew, and updates the sums above them.
Neighbours belong to it because an edit can join two words at a segment's end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.packing import tokenizer_of

SEGMENT_CHARS = 400
_SPACE = re.compile(r"[ \t\n\r\f\v]")

Count = Callable[[list[str]], list[int]]


def cut(text: str, pieces: int | None = None) -> list[str]:
    """Segments that end in white space; about ``SEGMENT_CHARS`` long, or a given number of them, empty ones last."""
    size = SEGMENT_CHARS if pieces is None else -(-len(text) // pieces)
    out, start = [], 0
    while start < len(text) and (pieces is None or len(out) < pieces - 1):
        end = _SPACE.search(text, start + max(size, 1) - 1)
        out.append(text[start:end.end() if end else None])
        start += len(out[-1])
    rest = [text[start:]] if start < len(text) or not out else []
    return out + rest + [""] * ((pieces or 0) - len(out) - len(rest))


class SegmentTree:
    """Sums of characters and tokens; node n has the children 2n and 2n + 1, leaves come last."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, count: Count) -> SegmentTree:
        return cls.of(parts := cut(text), count(parts))

    @classmethod
    def of(cls, parts: list[str], counts: list[int]) -> SegmentTree:
        width = max(2, 1 << (len(parts) - 1).bit_length())
        both = []
        for leaves in (list(map(len, parts)), counts):
            sums = [0] * width + leaves + [0] * (width - len(leaves))
            for n in range(width - 1, 0, -1):
                sums[n] = sums[2 * n] + sums[2 * n + 1]
            both.append(sums)
        return cls(*both)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the end of the text is in the last leaf with text."""
        at, node, start, width = min(at, max(self.chars[1] - 1, 0)), 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, deleted: int, inserted: str, count: Count) -> tuple[str, int]:
        """Replaces characters of the tree's ``text``. Returns the new text and how many characters were encoded."""
        width = len(self.chars) // 2
        start = min(max(start, 0), len(text))
        end = min(start + max(deleted, 0), len(text))
        first, begin = self.find(max(start - 1, 0))
        last, stop = self.find(end)
        stop += self.chars[last]
        if last + 1 < 2 * width:
            last += 1
            stop += self.chars[last]
        while last + 1 < 2 * width and self.chars[last] == 0:  # an emptied segment is no boundary
            last += 1
            stop += self.chars[last]
        region = text[begin:start] + inserted + text[end:stop]
        parts = cut(region, last - first + 1)
        for node, part, tokens in zip(range(first, last + 1), parts, count(parts)):
            more = (len(part) - self.chars[node], tokens - self.tokens[node])
            while node:
                self.chars[node] += more[0]
                self.tokens[node] += more[1]
                node //= 2
        return text[:begin] + region + text[stop:], len(region)


def _counter(definition: str) -> Count:
    tokenizer = tokenizer_of(definition)
    return lambda parts: [len(ids) // 4 for ids in tokenizer.encode(pa.array(parts, pa.string()))]


def _definition(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def build_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The tree of each row's whole text: ``doc_id``, ``chars``, ``tokens``; a null text counts as empty."""
    definition = _definition(docs, tokenizer_file)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(definition.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                parts = [cut(t.as_py() or "") for t in batch.column(1)]
                counts = iter(count([p for text in parts for p in text]))
                trees = [SegmentTree.of(text, [next(counts) for _ in text]) for text in parts]
                yield pa.record_batch([batch.column(0), *[pa.array([getattr(t, n) for t in trees], pa.list_(pa.int64())) for n in ("chars", "tokens")]],
                                      ["doc_id", "chars", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        build, "doc_id long, chars array<long>, tokens array<long>")


def apply_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer_file: str) -> DataFrame:
    """Edited texts with their trees and token counts.

    ``edits`` has ``doc_id``, ``step`` (order within a text), ``start``,
    ``deleted`` (characters) and ``inserted``; positions refer to the text after
    earlier steps, those past its end mean the end, and nulls mean 0 or nothing.
    Returns a row per document: ``doc_id``, ``text``, ``chars``, ``tokens``,
    ``tokens_before``, ``tokens_after``, ``encoded_chars``. ``doc_id`` must be
    unique in ``docs`` and ``trees``; rows without it are left out.
    """
    definition = _definition(docs, tokenizer_file)
    steps = edits.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("step", "start", "deleted", "inserted"))).alias("edits"))
    joined = docs.select("doc_id", F.col("text").cast("string")).join(trees, "doc_id").join(steps, "doc_id", "left")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        count = lambda parts: [tokenizer.count(p) for p in parts]  # an edit encodes a few short segments
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                rows = []
                for row in whole.slice(first, 500).to_pylist():
                    text, tree, encoded = row["text"] or "", SegmentTree(row["chars"], row["tokens"]), 0
                    before = tree.tokens[1]
                    for e in row["edits"] or []:
                        text, size = tree.edit(text, e["start"] or 0, e["deleted"] or 0, e["inserted"] or "", count)
                        encoded += size
                    rows.append((row["doc_id"], text, tree.chars, tree.tokens, before, tree.tokens[1], encoded))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "text", "chars", "tokens", "tokens_before", "tokens_after", "encoded_chars"]
    types = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()]
    return joined.select(F.col("doc_id").cast("long"), "text", "chars", "tokens", "edits").mapInArrow(
        apply, "doc_id long, text string, chars array<long>, tokens array<long>, tokens_before long, tokens_after long, encoded_chars long")
