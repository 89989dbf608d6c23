"""Packed pieces give back every document's tokens exactly."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfprice.llm import packing
from shelfprice.llm.packing import END_ID, pack, piece_lengths
from tests.llm.texts import prose

ODD = [None, "", " ", "a", "It's l'été, DON'T stop now!", "é ́x Å ẛ̣", "a<|endoftext|>b <|startoftext|> c",
       "x" * 9000, "word " * 5000, "tab\tline\nfeed\x0b\x0c\r\x1c\x85end", "日本語 テキスト 123 456", "﻿​🙂🙂 🙂"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, tokenizer_file):
    rng = random.Random(1)
    texts = ODD + [prose(rng, rng.randrange(1, 3000)) for _ in range(30)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    rows = pack(df, tokenizer_file).collect()
    reference = Tokenizer.from_file(tokenizer_file)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids) and r.offset == 0
        assert r.length <= 4096 and r.length & (r.length - 1) == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert found[i] == reference.encode(text or "", add_special_tokens=False).ids + [END_ID], repr(text)[:60]
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_lengths():
    assert piece_lengths(1) == [1]
    assert piece_lengths(2 * 4096 + 11) == [4096, 4096, 8, 2, 1]
    assert piece_lengths(4096) == [4096]


def test_empty_table(spark, tokenizer_file):
    df = pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, with_ids=False)
    assert df.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] and df.count() == 0


def test_a_full_memory_of_words_loses_none(monkeypatch, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    monkeypatch.setattr(packing, "_KNOWN_WORDS", 2)
    for text in ("one two three four.", "two five", "one two six, seven", " two\n\teight "):
        ids = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(pa.array([text]))[0], "<u4").tolist() == ids
        assert tokenizer.count(text) == len(ids)


def test_new_words_are_encoded_together_and_once(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    real, seen = tokenizer.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return real.encode_batch_fast(texts, **options)

    tokenizer.tokenizer = Recorder()
    rng = random.Random(4)
    # Made-up words, each also with marks after it, and some that hold a full stop or the name of a special token.
    words = ["".join(rng.choices("abcdeé19", k=9)) for _ in range(500)]
    text = " ".join([w + mark for w in words for mark in ("", ",", ".", "!?", "'s.")] + ["3.14.", "...", "a.'s", "<|endoftext|>."])
    found = np.frombuffer(tokenizer.encode(pa.array([text]))[0], "<u4").tolist()
    assert found == real.encode(text, add_special_tokens=False).ids
    assert len(seen) < 250 and sum(t.count(words[0]) for t in seen) <= 5


def test_new_words_do_not_walk_through_the_memory(tokenizer_file):
    class Memory(dict):
        def __iter__(self):
            raise AssertionError("reads all remembered words")

    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    tokenizer.words = Memory(tokenizer.words)
    text = "one two, three. e.g. four!"
    assert tokenizer.count(text) == len(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids)
