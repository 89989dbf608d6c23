"""Counts after edits equal those of encoding the edited text whole."""

import os
import random

import pytest

from shelfprice.llm import token_trees
from shelfprice.llm.packing import WordTokenizer
from shelfprice.llm.token_trees import SegmentTree, apply_edits, build_trees, cut
from tests.llm.texts import prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_random_edits(tokenizer_file):
    rng = random.Random(12)
    with open(tokenizer_file) as file:
        tokenizer = WordTokenizer(file.read()).tokenizer
    count = lambda parts: [len(e.ids) for e in tokenizer.encode_batch(parts, add_special_tokens=False)]
    for text in ["", "a", "x" * 3000, prose(rng, 700), "\n".join(prose(rng, 30) for _ in range(40))]:
        tree = SegmentTree.build(text, count)
        for _ in range(150):
            start, deleted = rng.randrange(len(text) + 2), rng.choice([0, 0, 1, 3, 50, 2000])
            inserted = rng.choice(["", "b", " ", "joined", " two words ", prose(rng, 200)])
            want = text[:start] + inserted + text[start + deleted:]
            text, encoded = tree.edit(text, start, deleted, inserted, count)
            assert text == want and tree.chars[1] == len(text)
            assert tree.tokens[1] == count([text])[0]


def test_small_part_is_encoded(tokenizer_file):
    rng = random.Random(2)
    text = prose(rng, 20_000)
    tree = SegmentTree.build(text, lambda parts: [len(p.split()) for p in parts])
    _, encoded = tree.edit(text, 50_000, 4, "new", lambda parts: [len(p.split()) for p in parts])
    assert encoded < 5 * token_trees.SEGMENT_CHARS < len(text) / 20


def test_segments_join_to_the_text():
    for text in ("", " ", "a b", "x" * 2000 + " y", " " * 900):
        for pieces in (None, 1, 2, 7):
            assert "".join(cut(text, pieces)) == text and (pieces is None or len(cut(text, pieces)) == pieces)


def test_tables(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "one two three", 1), (2, None, 1), (3, "stay", 1)], "doc_id long, text string, chars int")
    edits = spark.createDataFrame([(1, 2, 3, 1, None), (1, 1, 0, 0, "zero "), (2, 1, 99, 99, "made now"), (9, 1, 0, 0, "no text")],
                                  "doc_id long, step int, start int, deleted int, inserted string")
    got = {r.doc_id: r for r in apply_edits(docs, build_trees(docs, tokenizer_file), edits, tokenizer_file).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "zer one two three", 2: "made now", 3: "stay"}
    after = {r.doc_id: r.tokens[1] for r in build_trees(spark.createDataFrame([(i, r.text) for i, r in got.items()], "doc_id long, text string"), tokenizer_file).collect()}
    assert {i: r.tokens_after for i, r in got.items()} == after and got[1].tokens_before == 3 and got[3].encoded_chars == 0
    assert build_trees(docs.limit(0), tokenizer_file).count() == 0
