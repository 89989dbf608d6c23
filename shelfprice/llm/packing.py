"""Packing tokenised documents into training sequences of power-of-two lengths.

Every document is cut into pieces whose lengths are the powers of two that add
up to its number of tokens, with full sequences first. A piece is a sequence of
its own, so no sequence crosses documents and none needs padding. Batches are
made of sequences of one ``length``.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.text import slices_of

SEQUENCE_TOKENS = 4096
END_ID = 2
_SLICE = 1 << 23  # bytes of text tokenised at once, or a single longer text
_KNOWN_WORDS = 1 << 19  # words whose tokens a worker remembers
_ENCODED_AT_ONCE = 256  # new words that the tokenizer gets as one text
_WORD = re.compile(r"[^ \t\n\r\f\v]+")
_MARKED = re.compile(r"""(.*[a-z0-9])([!"#$%&)*,.:;?]+)""", re.DOTALL)  # a word and the marks after it


class WordTokenizer:
    """Tokenises whole texts word by word, remembering words.

    Gives the ids of the tokenizer itself for tokenizers that ignore case,
    split at white space and between letters and marks before they merge, and
    drop the white space.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.stop = self._ids(".")
        self.words: dict[str, bytes] = {}  # little-endian 32-bit ids of words as they stand in texts

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _remember(self, words: list[str]) -> None:
        """Encodes words without full stops, many as one text with a full stop after each."""
        for first in range(0, len(words), _ENCODED_AT_ONCE):
            some = words[first:first + _ENCODED_AT_ONCE]
            ids = self._ids(" . ".join([*some, ""]))
            stops = np.flatnonzero(np.frombuffer(ids, "<u4") == int.from_bytes(self.stop, "little")) * 4
            self.words.update(zip(some, [ids[a:b] for a, b in zip([0, *(stops + 4).tolist()], stops.tolist())], strict=True))

    def _learn(self, words: list[str]) -> None:
        """Sees to it that all of these words are remembered; a full memory is emptied first."""
        if len(self.words) > _KNOWN_WORDS:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        # Tokens never cross from a letter or digit to a mark, so "word," has those of "word" and of ",".
        marked = {m[0]: m.groups() for m in map(_MARKED.fullmatch, new) if m}
        parts = {part for both in marked.values() for part in both}.union(w for w in new if w not in marked)
        parts = [p for p in parts if p not in self.words]  # looks up the few parts, not all remembered words
        self._remember([p for p in parts if "." not in p])
        self.words.update((p, self._ids(p)) for p in parts if "." in p)
        self.words.update((w, self.words[stem] + self.words[marks]) for w, (stem, marks) in marked.items())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers; null counts as empty."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
        self._learn(words)
        tokens = [self.words[w] for w in words]
        ids = np.frombuffer(b"".join(tokens), "<u4")
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        starts, codes = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes[codes])))
        laid = ids[np.repeat(starts[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [laid[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def count(self, text: str) -> int:
        """How many ids a text has; faster than ``encode`` for short ones."""
        words = _WORD.findall(text)
        self._learn(words)
        return sum(len(self.words[w]) for w in words) // 4


_LOADED: dict[int, WordTokenizer] = {}


def tokenizer_of(definition: str) -> WordTokenizer:
    """This worker's tokenizer, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _LOADED:
        _LOADED[key] = WordTokenizer(definition)
    return _LOADED[key]


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences first, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document's tokens are those of its whole text and an end token, so a null
    or empty text is one piece of one token. ``start`` counts the document's
    tokens before the piece and ``offset`` the sequence's. ``docs`` needs
    ``doc_id`` and ``text``; repeated rows are packed as often as they occur.
    ``ids`` is left out unless ``with_ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        for whole in batches:
            for batch in slices_of(whole, 1, _SLICE):
                rows: list[tuple] = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                    ids, start = ids + end, 0
                    for length in piece_lengths(len(ids) // 4):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append((doc_id, start, length, piece, zlib.crc32(piece), len(ids) // 4))
                        start += length
                columns = list(zip(*rows))
                made = [pa.array(columns[i], pa.int64()) for i in (0, 1, 2, 4, 5)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    flat = np.frombuffer(b"".join(columns[3]), "<u4").astype(np.int32)
                    ends = np.cumsum([0, *columns[2]]).astype(np.int32)
                    made.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
                    names.append("ids")
                yield pa.record_batch(made, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
