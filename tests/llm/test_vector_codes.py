"""Vector codes equal those of a plain version that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest


from shelfprice.llm.vector_codes import compress_vectors, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = {r[0]: [math.floor(256 * float(np.float32(x))) for x in r[1]] for r in kept}
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[r[0]][p] for r in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for c in cut.values():
                held[nearest(c[p], book)].append(c[p])
            books[p] = [tuple(sum(x) // len(h) for x in zip(*h)) if h else e for e, h in zip(book, held)]
    codes = {i: [nearest(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    errors = {i: sum(distance(cut[i][p], books[p][e]) for p, e in enumerate(code)) for i, code in codes.items()}
    labels = {r[0]: r[2] for r in kept}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for e in code), errors[i], sum(e for j, e in errors.items() if labels[j] == labels[i]), digest)
            for i, code in codes.items()}


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_plain_version(spark, spread):
    """Close groups settle whole blocks at once; wide ones need most comparisons."""
    rng = random.Random(7)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, spread) for c in rng.choice(centres)], rng.choice([None, 1, 2]), "x") for i in range(0, 1200, 2)]
    rows += [(5000 + i, rows[3][1], 1, None) for i in range(70)]  # copies of one vector
    rows += [(-9, None, 1, "x"), (-8, [0.1] * 11 + [None], 1, "x"), (-7, [float("nan")] * 12, 1, "x"), (-6, [float("-inf")] * 12, 1, "x"), (-5, [], 1, "x")]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=20).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == plain(rows, 4, 20, 2)
    assert len(found) == 670


def test_small_and_odd_tables(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [0.5] * 16, None, "x"), (1, [0.5] * 16, None, "x"), (2, [3e38] * 16, 4, "x"), (3, [1.0] * 15, 4, "x")]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found) == [
        (1, "00" * 16, 0, 0), (1, "00" * 16, 0, 0), (2, "02" * 16, 0, 0)]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 15, 0, "")], SCHEMA))


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    for dims in (2, 3):
        cells = np.stack(np.meshgrid(*[side] * dims), axis=-1).reshape(-1, dims) * 1000
        walk = cells[np.argsort(hilbert_keys(cells))] // 1000
        assert len(set(hilbert_keys(cells).tolist())) == len(cells)
        assert np.median(np.abs(np.diff(walk, axis=0)).sum(axis=1)) == 1
