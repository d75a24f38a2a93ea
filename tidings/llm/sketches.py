"""Fingerprints of documents: the smallest hashes of their word shingles.

A fingerprint is a bottom-k sketch. It holds the ``SIZE`` smallest distinct
hashes of all runs of ``WORDS`` words, in ascending order, so that of a text
with fewer shingles it holds all. Sketches of the parts of a document merge
into the sketch of the whole, and two sketches tell how much their documents
resemble or contain each other without either text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.columns import bind
from tidings.llm.decontamination import SEPARATORS

WORDS = 5
SIZE = 128


def sketch(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """The fingerprint of a text; [] if it is null or has no word.

    Words are runs of ASCII letters, digits and other characters beyond ASCII,
    in lower case. A text of fewer than ``words`` words is one shingle.
    """
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - words, F.least(F.size(hashes) - 1, F.lit(0)))
        return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + n) for n in range(words)])))

    return F.slice(F.sort_array(F.array_distinct(bind(F.transform(found, lambda word: F.xxhash64(word)), shingles))), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of everything that two sketches stand for."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_parts(parts: DataFrame, key: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """Merge the sketches of all rows with the same ``key``: (key, ``column``).

    Tasks pass on ``size`` hashes of each key at most, so a key may have any number of parts.
    """
    hashes = parts.select(key, F.explode_outer(column).alias("hash")).distinct()
    order = Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last())
    least = hashes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    return least.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either document that both have, 0 to 1; 1 for two without words.

    Of the smallest hashes of both together, it is the part that both sketches hold.
    """
    return bind(merge(a, b, size), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of a document's distinct shingles; exact below ``size``."""
    # The sketch's largest hash lies this far into the range of all hashes.
    reached = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reached)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, 0 to 1; 1 if ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def add_fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint", words: int = WORDS, size: int = SIZE) -> DataFrame:
    """Add the fingerprint of every text as the column ``name``, which replaces one that is there."""
    return df.withColumn(name, sketch(F.col(text), words, size))


def as_text(a: Column) -> Column:
    """A sketch as a string: its hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
