"""Word and shingle hashes of whole texts, computed with NumPy on the UTF-8 bytes.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), with A-Z read as a-z. Hashes have 64 bits, so two different words or
shingles share one with a probability of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_PIECE = 1 << 18  # bytes hashed at once, unless a single word is longer

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_MULTIPLIER, n)
            self.down = _powers(pow(_MULTIPLIER, -1, 2**64), n)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value; a bijection."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_spans(codes: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in texts that stand one after another."""
    blank = np.concatenate(([True], _SPACE[codes], [True]))
    first, last = ~blank[1:-1] & blank[:-2], ~blank[1:-1] & blank[2:]
    inner = text_starts[(text_starts > 0) & (text_starts < len(codes))]
    first[inner] = ~blank[1:-1][inner]
    last[inner - 1] = ~blank[1:-1][inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = _POWERS.upto(len(codes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[codes] * up[:len(codes)], dtype=np.uint64)))
    return mix((sums[end] - sums[start]) * down[start])


def _hash_piece(codes: np.ndarray) -> np.ndarray:
    return _hash_spans(codes, *_word_spans(codes, np.empty(0, np.int64)))


def word_hashes(text: bytes | np.ndarray) -> np.ndarray:
    """One hash per word of the whole text, in order."""
    codes = np.frombuffer(text, np.uint8)
    if len(codes) <= _PIECE:
        return _hash_piece(codes)
    out, start = [], 0
    while start < len(codes):
        end = start + _PIECE
        while end < len(codes) and not _SPACE[codes[end]]:
            end += 1
        out.append(_hash_piece(codes[start:end]))
        start = end
    return np.concatenate(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; a shorter text is one shingle of all its words."""
    size = min(size, len(words))
    if size == 0:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    out = words[:count].copy()
    for i in range(1, size):
        out = out * np.uint64(_MULTIPLIER) + words[i:i + count]
    return mix(out)


def shingles_of_texts(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """``shingle_hashes`` of each text in turn; short texts are hashed together. Null counts as empty."""
    held = texts.fill_null("").cast(pa.large_binary())
    at = np.frombuffer(held.buffers()[1], np.int64)[held.offset:held.offset + len(held) + 1]
    data = np.frombuffer(held.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _PIECE, "right")) - 1)
        codes, starts = data[at[first]:at[last]], at[first:last + 1] - at[first]
        if last == first + 1:
            yield shingle_hashes(word_hashes(codes), size)
        else:
            start, end = _word_spans(codes, starts)
            words = _hash_spans(codes, start, end)
            runs = shingle_hashes(words, size) if len(words) >= size else words
            cuts = np.searchsorted(start, starts).tolist()
            for a, b in zip(cuts, cuts[1:]):
                yield runs[a:b - size + 1] if b - a >= size else shingle_hashes(words[a:b], size)
        first = last


def slices_of(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text in a column each, however long single texts are."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(value: str | None) -> bytes:
    return b"" if value is None else value.encode("utf-8", "surrogatepass")
