"""Fingerprints of documents that tell how much two of them have in common.

A fingerprint holds the smallest hashes of a text's word shingles, at most 128 of
them. Which hashes are smallest does not depend on how a text or a corpus is cut up, so
the fingerprint of a whole is found from those of its parts. From fingerprints
alone one can estimate the number of different shingles, the resemblance of two
texts (shared shingles over all shingles of both) and how much of one text the other
contains. With fewer shingles than hashes kept, all of this is exact.

All of this is column expressions and DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.columns import let

KEPT = 128  # hashes in a full fingerprint; estimates of a share are then off by about 0.04
SHINGLE_WORDS = 5
_DIGITS = 16
_HASHES = float(2**63)


def _smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, KEPT)


def text_sketch(text: Column) -> Column:
    """The smallest shingle hashes of a whole text in rising order; none for null, empty and blank texts.

    Words are separated by white space and compared in lower case. Fewer words than a shingle are one.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t\n\r\f\x0b]+"), lambda w: w != "")
    places = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1)))
    hashes = lambda w: F.transform(places(w), lambda at: F.shiftrightunsigned(F.xxhash64(F.slice(w, at, SHINGLE_WORDS)), 1))
    return let(words, lambda w: F.when(F.size(w) > 0, _smallest(hashes(w))).otherwise(F.array().cast("array<long>")))


def merged(one: Column, two: Column) -> Column:
    """The sketch of two parts taken together."""
    return _smallest(F.concat(one, two))


def merge_by(sketches: DataFrame, by: list[str], sketch: str = "sketch") -> DataFrame:
    """``by`` and the merged ``sketch`` of each group of rows.

    Tasks send at most 128 hashes of a group each, so a group may hold any share of all rows.
    """
    hashes = sketches.select(*by, F.explode_outer(sketch).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last()))
    return (hashes.withColumn("__place", place).where(F.col("__place") <= KEPT)
            .groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias(sketch)))


def distinct_shingles(sketch: Column) -> Column:
    """About how many different shingles a text or group has; exact below 128."""
    return F.when(F.size(sketch) < KEPT, F.size(sketch).cast("double")).otherwise(
        (KEPT - 1) * F.lit(_HASHES) / F.element_at(sketch, -1))


def resemblance(one: Column, two: Column) -> Column:
    """Shared shingles over all shingles of both, from 0 to 1; two texts without words are alike."""
    both = merged(one, two)
    shared = F.size(F.array_intersect(F.array_intersect(one, two), both))
    return F.when(F.size(one) + F.size(two) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def containment(one: Column, two: Column) -> Column:
    """About which share of the first text's shingles the second one has; 1 for a text without words."""
    common = resemblance(one, two) * distinct_shingles(merged(one, two))
    return F.when(F.size(one) == 0, F.lit(1.0)).otherwise(F.least(common / distinct_shingles(one), F.lit(1.0)))


def as_text(sketch: Column) -> Column:
    """A sketch as hex digits, 16 per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), _DIGITS, "0")), "")


def from_text(fingerprint: Column) -> Column:
    """The sketch that ``as_text`` wrote."""
    count = (F.length(fingerprint) / _DIGITS).cast("int")
    each = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                       lambda i: F.conv(F.substr(fingerprint, (i - 1) * _DIGITS + 1, F.lit(_DIGITS)), 16, 10).cast("long"))
    return F.when(count > 0, each).otherwise(F.array().cast("array<long>"))


def fingerprint_documents(docs: DataFrame, text: str = "text", sketch: str = "sketch") -> DataFrame:
    """``docs`` with the sketch of each row's whole text in the column ``sketch``, replacing one of that name.

    Equal texts have equal sketches, whatever their ids. Rows and other columns stay as they are.
    """
    return docs.withColumn(sketch, text_sketch(F.col(text)))
