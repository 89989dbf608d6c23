"""Compressing vectors into short codes: one codebook entry per part of each vector.

Vectors become whole numbers and are cut into equal parts. The parts at one
position share a codebook, which starts from the vectors with the smallest ids and
is refined in rounds: every part goes to its nearest entry, then every entry
becomes the mean of its parts.

Within each chunk of vectors the parts of a position are sorted along a Hilbert
curve and held in flat blocks with the smallest box around each and its sum. How
far an entry can be from a box leaves few entries per block. A block with a single
one adds its sum without a look at its parts; the others are compared exactly with
their few entries. Sums are of whole numbers, so results do not depend on how
the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.session import shared_dir

SCALE = 256
BLOCK = 64  # parts in a flat block
CHUNK = 8192  # vectors in a chunk


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of whole-number points along a Hilbert curve through their box; near places are near points."""
    points = points[:, :62]
    count, dims = points.shape
    if not dims or not count:
        return np.zeros(count, np.int64)
    bits = min(10, 62 // dims)
    low, span = points.min(axis=0), np.maximum(np.ptp(points, axis=0), 1)
    axes = list(((points - low) / span * (2**bits - 1)).astype(np.int64).T)
    for bit in reversed(range(1, bits)):  # turn the curve within each cell, from the largest cells down
        below = (1 << bit) - 1
        for i in range(dims):
            upper = (axes[i] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(count, np.int64)
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(count, np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis ^ turned) >> bit & 1
    return key


@dataclass
class Blocks:
    """The parts of one position in a chunk, in Hilbert order, with a box and a sum per block of them."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def sort(cls, points: np.ndarray) -> Blocks:
        order = np.argsort(hilbert_keys(points), kind="stable")
        points, starts = points[order], np.arange(0, len(points), BLOCK)
        return cls(order, points, *(f.reduceat(points, starts) for f in (np.minimum, np.maximum, np.add)))

    def pack(self) -> list[bytes]:
        return [getattr(self, f.name).astype("<i8").tobytes() for f in fields(self)]

    @classmethod
    def unpack(cls, held: list[bytes], width: int) -> Blocks:
        order, *others = (np.frombuffer(h, "<i8") for h in held)
        return cls(order, *(o.reshape(-1, width) for o in others))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Per block, which entries may be nearest to one of its parts."""
        under, over = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def assign(self, entries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(block, start, indexes)``; a single index stands for the whole block."""
        for block, short in enumerate(self.shortlists(entries)):
            start = block * BLOCK
            listed = np.flatnonzero(short)
            if len(listed) > 1:
                apart = self.points[start:start + BLOCK, None] - entries[listed]
                listed = listed[np.einsum("ped,ped->pe", apart, apart).argmin(axis=1)]
            yield block, start, listed

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum of its parts and how many they are."""
        out = np.zeros((len(entries), self.points.shape[1] + 1), np.int64)
        for block, start, nearest in self.assign(entries):
            rows = self.points[start:start + BLOCK]
            if len(nearest) == 1:
                out[nearest[0], :-1] += self.sums[block]
                out[nearest[0], -1] += len(rows)
            else:
                np.add.at(out, nearest, np.column_stack((rows, np.ones(len(rows), np.int64))))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part and the squared distance to it, in the order of the chunk."""
        sorted_codes = np.empty(len(self.points), np.int64)
        for _, start, nearest in self.assign(entries):
            sorted_codes[start:start + BLOCK] = nearest
        code, error = np.empty_like(sorted_codes), np.empty_like(sorted_codes)
        code[self.order] = sorted_codes
        error[self.order] = ((self.points - entries[sorted_codes]) ** 2).sum(axis=1)
        return code, error


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """``floor(256 * x)`` of each component, held to where all squared distances fit 64 bits."""
    limit = math.isqrt(2**62 // size) // 2
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.clip(np.floor(flat * SCALE), -limit, limit).astype(np.int64).reshape(-1, size)


def _sorted_chunks(kept: DataFrame, size: int, parts: int) -> DataFrame:
    """One row per chunk with its ids, labels and the blocks of every position, worked out once for all rounds."""
    width = size // parts

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(first, CHUNK)
                numbers = whole_numbers(batch.column(2), size)
                blocks = [Blocks.sort(numbers[:, p * width:(p + 1) * width]).pack() for p in range(parts)]
                ends = pa.array([0, batch.num_rows], pa.int32())
                yield pa.record_batch([pa.ListArray.from_arrays(ends, batch.column(0)), pa.ListArray.from_arrays(ends, batch.column(1)),
                                       pa.array([blocks], pa.list_(pa.list_(pa.binary())))], ["ids", "labels", "blocks"])

    ids, labels = (kept.schema[i].dataType.simpleString() for i in (0, 1))
    return kept.mapInArrow(sort, f"ids array<{ids}>, labels array<{labels}>, blocks array<array<binary>>")


def _refined(chunks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the floored mean of the parts nearest to it; entries without parts stay."""
    width = codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(codebooks), len(codebooks[0]), width + 1), np.int64)
        for batch in batches:
            for chunk in batch.column(0):
                for position, held in enumerate(chunk.as_py()):
                    totals[position] += Blocks.unpack(held, width).totals(codebooks[position])
        cells = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    # One number per component of each entry reaches the driver.
    found = chunks.select("blocks").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect()
    totals = np.zeros((len(codebooks), len(codebooks[0]), width + 1), np.int64)
    for cell, total in found:
        totals.flat[cell] = total
    counts = totals[:, :, -1:]
    return list(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), np.stack(codebooks)))


def _coded(chunks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    width = codebooks[0].shape[1]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, chunk in zip(*batch.columns):
                found = [Blocks.unpack(held, width).codes(book) for held, book in zip(chunk.as_py(), codebooks)]
                digits = np.stack([c for c, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                step = 2 * len(codebooks)
                yield pa.record_batch([ids.values, labels.values, pa.array([digits[i:i + step] for i in range(0, len(digits), step)], pa.string()),
                                       pa.array(sum(e for _, e in found), pa.int64())], ["vec_id", "label", "code", "error"])

    ids, labels = (chunks.schema[i].dataType.elementType.simpleString() for i in (0, 1))
    return chunks.mapInArrow(code, f"vec_id {ids}, label {labels}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``code``, ``error``, ``label_error``, ``codebooks_sha256``, ``label``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. A code has two hex digits per part. ``error`` is the squared distance
    between a vector and its entries in units of 1/256, ``label_error`` its sum over
    all vectors of an equal label, where nulls are one label. ``codebooks_sha256`` is
    the digest of all final entries in decimal digits.

    Vectors that are null, empty or hold null, NaN or infinite components are left
    out, and so are those whose length differs from that of the usable vector with the
    smallest id. Repeated rows count as often as they occur; with equal ids the
    smaller vector comes first. With fewer vectors than ``entries`` the codebooks are
    shorter. Components are held to a range in which squared distances fit 64 bits (half a
    million at 64 components), and a ``label_error`` beyond 64 bits is null.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code's two hex digits hold at most 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where((F.size("embedding") > 0) & finite)
    first = usable.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(1).collect()
    size = len(first[0]["embedding"]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    kept = usable.where(F.size("embedding") == size)
    seeds = kept.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    start = whole_numbers(pa.array([s["embedding"] for s in seeds], pa.list_(pa.float64())), size)
    codebooks = np.split(start, parts, axis=1)
    shared_dir(vectors.sparkSession)
    chunks = _sorted_chunks(kept, size, parts).checkpoint()
    for _ in range(rounds if seeds else 0):
        codebooks = _refined(chunks, codebooks)
    digest = hashlib.sha256(",".join(map(str, np.stack(codebooks).ravel().tolist())).encode()).hexdigest()
    coded = _coded(chunks, codebooks)
    by_label = coded.groupBy(F.col("label").alias("__label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label")
