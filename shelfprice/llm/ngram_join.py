"""Similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets is at least 3/4,
and linked documents form groups. The join is exact (up to 64-bit hashes):

1. Rare shingles first, two similar sets must share one of the first quarter
   of their shingles. Those shingles are the blocks of the join. The order
   only has to be the same everywhere, so a bounded list of frequent shingles
   that go last is enough.
2. In each block the members are compared with the block's first member (blocks
   with the same members are one). That joins groups of near copies with one comparison a member.
3. Blocks that still hold several groups are compared with a few more of their
   members, which joins groups whose copies are only just similar.
4. What is still apart is searched with an R-tree. Its
   points are count vectors: the shingles of a set, counted in hash groups.
   The overlap of two sets is at most the sum of the smaller counts, and the
   same sum over a node's maxima bounds all pairs below it.
5. Surviving pairs are verified on their whole shingle sets.

Equal sets are one node throughout, so exact copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.components import connected_components
from shelfprice.llm.text import mix, shingles_of_texts
from shelfprice.session import run_dir

SHINGLE_WORDS = 5
FREQUENT_SHINGLES = 1 << 16  # size of the list of shingles that go last; any list gives the same links
COUNT_GROUPS = (16, 4096)  # fewest and most coordinates of a count vector
PIVOTS = 8  # members that a block is compared with before it is searched; any number gives the same links
LEAF = 32  # points of an R-tree leaf
LOWEST_BLOCKS = 16  # blocks noted with each member to tell pairs that another block finds too; any number gives the same links
TILE = 2048  # members of a block that are searched in one piece
COUNTS_AT_ONCE = 1 << 22  # bounds the memory that comparing pairs takes


def _enough(overlap, sizes):
    """Whether an overlap reaches 3/4 of the union of two sets whose sizes add up to ``sizes``."""
    return 7 * overlap >= 3 * sizes


def _sizes_fit(one: str, two: str) -> Column:
    """Whether two sets of these sizes can be similar: their overlap is at most the smaller one."""
    return _enough(F.least(one, two), F.col(one) + F.col(two))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in rising order."""
    for shingles in shingles_of_texts(texts, SHINGLE_WORDS):
        ordered = np.sort(shingles)
        new = np.ones(len(ordered), bool)
        np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
        yield ordered[new]


def _digest(shingles: np.ndarray) -> int:
    """64 bits that name a set of shingles."""
    if not len(shingles):
        return 0
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """Shingles per hash group; at most about one per group, so that few different ones are counted together."""
    groups = COUNT_GROUPS[0]
    while groups < COUNT_GROUPS[1] and groups < len(shingles):
        groups *= 2
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return counts.astype(np.int32)


def packed(counts: np.ndarray) -> bytes:
    """A count vector in as few bytes as its largest count allows, after one byte that says how many a count takes."""
    width = 1 if counts.max() < 1 << 8 else 2 if counts.max() < 1 << 16 else 4
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def unpacked(vector: bytes) -> np.ndarray:
    """The count vector that ``packed`` wrote."""
    return np.frombuffer(vector, f"<u{vector[0]}", offset=1).astype(np.int32)


def fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts over fewer groups."""
    return counts.reshape(-1, groups).sum(axis=0, dtype=np.int32)


def folded(vectors: list[np.ndarray]) -> np.ndarray:
    """Count vectors over as many groups as the shortest of them has."""
    groups = min(map(len, vectors))
    return np.stack([fold(v, groups) for v in vectors])


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their counts, from those that repeat within a batch of texts."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, sets = set(), []
            for shingles in shingle_sets(batch.column(0)):
                if (name := _digest(shingles)) not in seen:
                    seen.add(name)
                    sets.append(shingles)
            if sets:
                values, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts > max(2, len(sets) // 500)
                yield pa.record_batch([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["s", "n"])

    top = (docs.select("text").mapInArrow(repeated, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "s").limit(FREQUENT_SHINGLES).toPandas().sort_values("s"))
    return top["s"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def _blocks_of(shingles: np.ndarray, often: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first quarter of a set, and one more, in the common order."""
    values = shingles.view(np.int64)
    length = len(values) - -(-3 * len(values) // 4) + 1
    rank = np.zeros(len(values), np.int64)
    if len(often):
        at = np.minimum(np.searchsorted(often, values), len(often) - 1)
        rank = np.where(often[at] == values, counts[at], 0)
    return values[np.lexsort((values, rank))[:length]]


def _describe(docs: DataFrame, often: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Per document: size and name of its set; once per batch and set also blocks and count vector."""
    order = docs.sparkSession.sparkContext.broadcast((often, counts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, blocks, vectors, seen = [], [], [], [], set()
            for named, shingles in zip(batch.column(0).is_valid().to_pylist(), shingle_sets(batch.column(1))):
                name = _digest(shingles) if len(shingles) and named else None
                new = name is not None and name not in seen
                seen.add(name)
                sizes.append(len(shingles))
                names.append(name)
                blocks.append(_blocks_of(shingles, *order.value) if new else None)
                vectors.append(packed(count_vector(shingles)) if new else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                   pa.array(blocks, pa.list_(pa.int64())), pa.array(vectors, pa.binary())],
                                  ["doc_id", "n_shingles", "set_id", "blocks", "vector"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, blocks array<long>, vector binary")


def close_points(vectors: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points of different groups whose count vectors allow the similarity.

    Points are packed into leaves by size. Pairs of leaves are tested on the
    leaves' largest counts and smallest sizes before their points are.
    """
    order = np.argsort(sizes, kind="stable")
    vectors, sizes, groups = vectors[order], sizes[order], groups[order]
    starts = np.arange(0, len(sizes), LEAF)
    tops = np.maximum.reduceat(vectors, starts)
    left, right = [], []
    for i, start in enumerate(starts):
        here = slice(start, start + LEAF)
        overlap = np.minimum(tops[i], tops[i:]).sum(axis=1)
        for j in i + np.flatnonzero(_enough(overlap, sizes[start] + sizes[starts[i:]])):
            there = slice(starts[j], starts[j] + LEAF)
            bound = np.minimum(vectors[here, None], vectors[None, there]).sum(axis=2)
            fits = _enough(bound, sizes[here, None] + sizes[None, there])
            # The overlap is also at most the smaller set.
            fits &= _enough(sizes[here, None], sizes[here, None] + sizes[None, there]) | (i == j)
            fits &= groups[here, None] != groups[None, there]
            a, b = np.nonzero(fits)
            keep = (a < b) | (i != j)
            left.append(order[start + a[keep]])
            right.append(order[starts[j] + b[keep]])
    return np.concatenate(left), np.concatenate(right)


def still_close(vectors: list[np.ndarray], sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of points allow the similarity when each pair is compared on all groups that both have."""
    lengths = np.array([len(v) for v in vectors])
    shared = np.minimum(lengths[a], lengths[b])
    keep = np.zeros(len(a), bool)
    for groups in np.unique(shared):
        pairs = np.flatnonzero(shared == groups)
        members, places = np.unique(np.stack((a[pairs], b[pairs])), return_inverse=True)
        counts = folded([vectors[m] for m in members] + [np.zeros(groups, np.int32)])
        places = places.reshape(2, -1)
        step = max(1, COUNTS_AT_ONCE // int(groups))
        for first in range(0, len(pairs), step):
            one, two = places[:, first:first + step]
            here = pairs[first:first + step]
            keep[here] = _enough(np.minimum(counts[one], counts[two]).sum(axis=1), sizes[a[here]] + sizes[b[here]])
    return keep


def _rooted(members: DataFrame, roots: DataFrame) -> DataFrame:
    return (members.join(roots, members["set_id"] == roots["node"], "left")
            .select("block", "set_id", "n", F.coalesce("root", "set_id").alias("root")))


def _pivot_pairs(rooted: DataFrame) -> DataFrame:
    """Each member with its block's pivots of other groups. A hash picks the pivots, so blocks with common members share them."""
    order = lambda n: F.min(F.struct(F.xxhash64("set_id", F.lit(n)).alias("rank"), "set_id", "root", "n"))
    pivots = (rooted.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.array(*map(order, range(PIVOTS))).alias("pivots"))
              .where("low < high").select("block", "pivots"))
    return (rooted.join(pivots, "block").select("set_id", "root", "n", F.explode("pivots").alias("pivot"))
            .where((F.col("root") != F.col("pivot.root")) & _sizes_fit("n", "pivot.n"))
            .select(F.least("set_id", "pivot.set_id").alias("a"), F.greatest("set_id", "pivot.set_id").alias("b")).distinct())


def _search(members: DataFrame) -> DataFrame:
    """Candidate pairs of the blocks; ``members`` has block, how many members it has, set_id, root, n, vector and lowest_blocks.

    Near copies share many blocks. A pair leaves the lowest block that both are in, as far as their lowest blocks are noted.
    """

    def pairs(table: pa.Table) -> pa.Table:
        vectors = [unpacked(v) for v in table.column("vector").to_pylist()]
        names, sizes = table.column("set_id").to_numpy(), table.column("n").to_numpy()
        # A block's points share the groups of its smallest set in the search, and each pair its own ones after it.
        a, b = close_points(folded(vectors), sizes, table.column("root").to_numpy())
        block = table.column("block")[0].as_py()
        lower = [{other for other in blocks if other < block} for blocks in table.column("lowest_blocks").to_pylist()]
        new = np.fromiter((lower[i].isdisjoint(lower[j]) for i, j in zip(a.tolist(), b.tolist())), bool, len(a))
        a, b = a[new], b[new]
        keep = still_close(vectors, sizes, a, b)
        return names[a[keep]], names[b[keep]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            key = np.stack([table.column(c).to_numpy() for c in ("block", "one", "two")])
            starts = np.concatenate(([0], 1 + np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)), [table.num_rows]))
            got = [pairs(table.slice(s, e - s)) for s, e in zip(starts, starts[1:]) if e - s > 1]
            a = np.concatenate([x for x, _ in got] or [np.empty(0, np.int64)])
            b = np.concatenate([x for _, x in got] or [np.empty(0, np.int64)])
            both = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
            return pa.record_batch([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            if not table.num_rows:
                continue
            same = np.ones(table.num_rows, bool)
            for c in ("block", "one", "two"):
                values = table.column(c).to_numpy()
                same &= values == values[-1]
            end = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0  # the last group may go on
            if end:
                yield found(table.slice(0, end))
            rest = table.slice(end)
        if rest is not None:
            yield found(rest)

    tiles = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("set_id"), tiles).cast("int")
    spread = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    keyed = spread.select("block", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                          "set_id", "root", "n", "vector", "lowest_blocks")
    return (keyed.repartition("block", "one", "two").sortWithinPartitions("block", "one", "two")
            .mapInArrow(cut, "a long, b long").distinct())


def _bounded(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose count vectors allow the similarity."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for u, v, n in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist(), batch.column("n").to_pylist()):
                keep.append(bool(_enough(np.minimum(*folded([unpacked(u), unpacked(v)])).sum(), n)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set_id").alias("a"), F.col("vector").alias("u"), F.col("n").alias("m"))
    two = sets.select(F.col("set_id").alias("b"), F.col("vector").alias("v"), F.col("n").alias("k"))
    return (pairs.join(one, "a").join(two, "b").where(_sizes_fit("m", "k"))
            .select("a", "b", "u", "v", (F.col("m") + F.col("k")).alias("n")).mapInArrow(test, "a long, b long"))


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose whole shingle sets reach the similarity."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0)))
            yield pa.record_batch([pa.array([_digest(s) for s in found], pa.int64()),
                                   pa.array([s.tobytes() for s in found], pa.binary())], ["set_id", "shingles"])

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for u, v in zip(batch.column("u"), batch.column("v")):
                one, two = (np.frombuffer(x.as_py(), np.uint64) for x in (u, v))
                at = np.minimum(np.searchsorted(two, one), len(two) - 1)
                keep.append(bool(_enough(int((two[at] == one).sum()), len(one) + len(two))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = sets.join(needed, "set_id", "left_semi").select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id", "left_semi")
    found = texts.select("text").mapInArrow(shingles, "set_id long, shingles binary").dropDuplicates(["set_id"])
    one = found.select(F.col("set_id").alias("a"), F.col("shingles").alias("u"))
    two = found.select(F.col("set_id").alias("b"), F.col("shingles").alias("v"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "u", "v").mapInArrow(test, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    ``component_id`` is the smallest ``doc_id`` that links reach. A text that is
    null, empty or blank has no shingles and links with nothing. Repeated rows
    stay; rows that share a ``doc_id`` but not their text are told apart. A row
    without ``doc_id`` links with nothing.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngram-join")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = kept(_describe(docs, *_frequent(docs)), "sets")
    sets = kept(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.max("vector").alias("vector")), "classes")
    # One shuffle by block serves the grouping and the join.
    entries = described.select("set_id", F.col("n_shingles").alias("n"), F.explode("blocks").alias("block")).where("block is not null").repartition("block")
    name = F.xxhash64("set_id")
    shared = (entries.groupBy("block").agg(F.min(F.struct("set_id", "n")).alias("lowest"), F.max("set_id").alias("last"), F.count("*").alias("entries"),
                                           F.sum(name.bitwiseAND(2**32 - 1)).alias("low"), F.sum(F.shiftrightunsigned(name, 32)).alias("high"))
              .where("lowest.set_id < last")
              # Texts that have one shingle in common often have more: of blocks with the same members one is enough.
              .groupBy("lowest", "last", "entries", "low", "high").agg(F.min("block").alias("block"))
              .select("block", F.col("lowest.set_id").alias("first"), F.col("lowest.n").alias("first_n")))
    members = kept(entries.join(shared, "block").distinct(), "members")

    stars = members.where((F.col("set_id") != F.col("first")) & _sizes_fit("n", "first_n")).select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    links = kept(_verified(kept(_bounded(stars, sets), "near-stars"), docs, sets), "star-links")
    roots = connected_components(links)

    # Every pair with a block's first member is settled, so the others remain.
    others = members.where("set_id <> first")
    pairs = kept(_bounded(_pivot_pairs(_rooted(others, roots)), sets), "near-pivots")
    links = links.union(kept(_verified(pairs, docs, sets), "pivot-links"))
    roots = connected_components(links)

    rooted = _rooted(others, roots)
    mixed = (rooted.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.count("*").alias("members")).where("low < high").select("block", "members"))
    unsettled = rooted.join(mixed, "block")
    lowest = unsettled.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_set("block")), 1, LOWEST_BLOCKS).alias("lowest_blocks"))
    open_blocks = unsettled.join(sets.select("set_id", "vector").join(lowest, "set_id"), "set_id")
    more = _verified(kept(_search(open_blocks), "near-candidates"), docs, sets)
    roots = connected_components(links.union(kept(more, "more-links")))

    named = sets.select("set_id", "doc_id").join(roots, F.col("set_id") == F.col("node"), "left") \
        .select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(lowest, "root").select("set_id", "component_id")
    return (described.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
