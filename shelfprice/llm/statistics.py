"""Statistics of whole texts that tell prose from junk: repetition, symbols, case and layout."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.llm.text import utf8, word_hashes

NAMES = ["log_words", "mean_word_bytes", "distinct_words", "repeated_in_place", "most_common_word", "letters", "capitals",
         "digits", "sentence_marks", "other_marks", "words_with_marks_inside", "worst_run_marks", "worst_run_capitals",
         "worst_run_distinct", "words_per_line", "repeated_lines"]

_RUN = 40  # words of a run; the worst one shows junk inside a longer text


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CAPITAL = _class(bytes(range(65, 91)))
_LETTER = _CAPITAL | _class(bytes(range(97, 123)) + bytes(range(128, 256)))
_DIGIT = _class(b"0123456789")
_SENTENCE = _class(b".,;:?'\"()-")
_BLANK = _class(b" \t\n\v\f\r")


def measure(text: str | None) -> list[float]:
    """The statistics in the order of ``NAMES``; all zero without words."""
    data = utf8(text)
    words = word_hashes(data)
    if not len(words):
        return [0.0] * len(NAMES)
    codes = np.frombuffer(data, np.uint8)
    blank = _BLANK[codes]
    size = len(codes) - int(blank.sum())
    letter, capital, digit, sentence = (_t[codes] for _t in (_LETTER, _CAPITAL, _DIGIT, _SENTENCE))
    other = ~(letter | digit | sentence | blank)
    _, counts = np.unique(words, return_counts=True)
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    per_word = lambda mask: np.add.reduceat(mask.astype(np.int32), starts)
    marks, capitals, letters = per_word(other), per_word(capital), per_word(letter)
    runs = np.arange(0, max(1, len(words) - _RUN // 2), _RUN)
    run_words = np.diff(np.append(runs, len(words)))
    full = np.sort(words[:len(words) // _RUN * _RUN].reshape(-1, _RUN), axis=1)
    run_distinct = 1 + (full[:, 1:] != full[:, :-1]).sum(axis=1) if len(full) else np.array([len(counts) * _RUN / len(words)])
    lines = [line for line in data.split(b"\n") if line]
    return [np.log(len(words)), size / len(words), len(counts) / len(words), float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0,
            counts.max() / len(words), letter.sum() / size, capital.sum() / size, digit.sum() / size, sentence.sum() / size,
            other.sum() / size, float((marks > 0).mean()), float((np.add.reduceat(marks > 0, runs, dtype=np.int64) / run_words).max()),
            float((np.add.reduceat(capitals, runs) / np.maximum(np.add.reduceat(letters, runs), 1)).max()), float(run_distinct.min()) / _RUN,
            len(words) / len(lines), 1 - len(set(lines)) / len(lines)]


def text_statistics(text: str) -> Column:
    """A struct of the statistics of a text column."""

    @F.arrow_udf("struct<" + ", ".join(f"{n}: double" for n in NAMES) + ">")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], float).reshape(-1, len(NAMES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=NAMES)

    return statistics(F.col(text).cast("string"))
