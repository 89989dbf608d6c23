"""Finding benchmark items in a corpus.

An item is found where a text has a window as long as the item whose word
shingles, each weighted by how often it occurs, are similar enough. Such a window
lacks at most a quarter of the item's shingles, so it has at least one of any
larger choice of them. The corpus is scanned for such a choice of each item's
rarest shingles. Texts that hold one are then compared with the item at every
place where enough of its shingles are close together, so no window is missed.

All of this is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.columns import let

SHINGLE_WORDS = 5
SIMILARITY = 0.75
PRINT_BITS = 60


def words(text: Column) -> Column:
    """Lower-case words of a whole text; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def fingerprint(tokens: Column) -> Column:
    """A bit for each of 60 hash bits that most words have."""

    def combined(hashed: Column) -> Column:
        bit = lambda b: F.aggregate(hashed, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int")) * 2 > F.size(hashed)
        return F.aggregate(F.sequence(F.lit(0), F.lit(PRINT_BITS - 1)), F.lit(0).cast("long"), lambda found, b: (
            found + F.when(bit(b), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0))))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), combined)


def shingles(tokens: Column) -> Column:
    """Runs of words as texts; fewer words than a run are one."""
    return let(tokens, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - SHINGLE_WORDS + 1, F.lit(1))),
                                             lambda i: F.array_join(F.slice(t, i, SHINGLE_WORDS), " ")))


def similarity(one: Column, two: Column) -> Column:
    """Summed smaller counts over summed larger counts of two lists of shingles."""
    count = lambda items, s: F.size(F.filter(items, lambda x: x == s))
    both = lambda a, b: F.aggregate(F.array_distinct(a), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    return let(one, lambda a: let(two, lambda b: let(both(a, b), lambda n: n / (F.size(a) + F.size(b) - n))))


def _hashes(tokens: Column, length: Column | int) -> Column:
    """A hash of each run of ``length`` words; none if there are fewer words."""
    return let(tokens, lambda t: F.when(F.size(t) >= length, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(t) - length + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(t, i, length)))).otherwise(F.array().cast("array<long>")))


def _items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    return (items.withColumn("length", F.least(F.size("tokens"), F.lit(SHINGLE_WORDS)))
            .withColumn("hashes", _hashes(F.col("tokens"), F.col("length"))))


def _rarest(items: DataFrame) -> DataFrame:
    """So many of each item's shingles, rarest among the items first, that a similar window has one of them."""
    each = items.select("item_id", "length", F.size("hashes").alias("size"), F.explode(F.array_distinct("hashes")).alias("hash"))
    shared = each.groupBy("hash").agg(F.count("*").alias("items"))
    enough = F.floor(F.col("size") * (1 - SIMILARITY)).cast("int") + 1
    return (each.join(shared, "hash").groupBy("item_id", "length", "size").agg(F.array_sort(F.collect_list(F.struct("items", "hash"))).alias("ranked"))
            .select("item_id", "length", F.explode(F.slice("ranked", F.lit(1), enough)).alias("r")).select("item_id", "length", "r.hash"))


def _best_similarity(text: Column, item: Column, item_hashes: Column, length: Column) -> Column:
    """The largest similarity of an item to a window of its length in a text; null if none comes close."""
    size = F.size(item_hashes)
    places = lambda hashes: F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(item_hashes, h), i)), lambda i: i.isNotNull())
    # A best window starts with a shingle of the item, and has enough of them before it ends.
    starts = lambda found: F.filter(found, lambda at, i: F.get(found, i + F.ceil(size * SIMILARITY).cast("int") - 1) < at + size)
    return let(text, lambda t: F.array_max(F.transform(let(places(_hashes(t, length)), starts), lambda at: similarity(
        shingles(F.slice(t, at + 1, F.size(item))), shingles(item)))))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per text and item it holds: ``doc_id``, ``item_id``, ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. An item is found where a window of its length reaches the
    similarity. Null, empty and blank texts and items match nothing, and
    neither do rows without ``doc_id``.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = _items(benchmark)
    rarest = _rarest(items)
    # Items shorter than a shingle are looked up by runs of their own length; without such items those scans fall away.
    holders = [texts.select("doc_id", F.explode(_hashes(words(F.col("text")), n)).alias("hash"))
               .join(rarest.where(F.col("length") == n).select("item_id", "hash"), "hash").select("doc_id", "item_id")
               for n in range(1, SHINGLE_WORDS + 1)]
    pairs = reduce(DataFrame.union, holders).distinct()
    best = _best_similarity(words(F.col("text")), F.col("tokens"), F.col("hashes"), F.col("length"))
    return (texts.join(pairs, "doc_id").join(items, "item_id").select("doc_id", "item_id", best.alias("similarity"))
            .where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``contaminated`` and the sorted ``item_ids`` found in each text.

    Columns that ``docs`` already has under these names are replaced.
    """
    found = find_items(docs, benchmark).groupBy(F.col("doc_id").alias("__id")).agg(F.array_sort(F.collect_set("item_id")).alias("__items"))
    none = F.array().cast(found.schema["__items"].dataType)
    return (docs.drop("contaminated", "item_ids").join(found, F.col("doc_id") == F.col("__id"), "left")
            .withColumns({"contaminated": F.col("__items").isNotNull(), "item_ids": F.coalesce("__items", none)}).drop("__id", "__items"))
