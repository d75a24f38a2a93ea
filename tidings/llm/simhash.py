"""Near-duplicate documents by SimHash fingerprints of word shingles.

A fingerprint's embedding is the number of set bits in each of its 32 two-bit
segments. The Manhattan distance of two embeddings never exceeds the number of
differing bits, so fingerprints within the allowed distance lie close together
in a grid over the embedding: split into more blocks of segments than bits may
differ, they agree in some of the blocks. Each fingerprint enters one grid cell
for every choice of blocks that must agree; a join within cells keeps pairs
within the Manhattan distance and then compares the fingerprints themselves.
The more fingerprints there are, the more segments must agree: the pairs found
are the same on every grid, but cells don't fill up as the table grows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tidings.llm.components import connected_components
from tidings.llm.text_blocks import TextBlock, map_texts

SEED = 42
HASHES_AT_ONCE = 1 << 16
LOW_BITS = 0x5555555555555555
SEGMENTS = 32
# Chance that two random segments hold equally many set bits.
SEGMENTS_AGREE = 3 / 8
# A finer grid is taken once a cell would hold more random fingerprints than this.
CELL_FINGERPRINTS = 1_000


def fingerprint(text: bytes, words: int) -> int:
    """The bits set in over half the hashes of a text's shingles, as a signed 64-bit integer."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1]).tolist()
    ends = [*spaces.tolist(), len(joined)]
    width = min(words, len(starts))
    count = len(starts) - width + 1
    votes = np.zeros(64, np.int64)
    for first in range(0, count, HASHES_AT_ONCE):
        last = min(count, first + HASHES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[first:last], ends[first + width - 1:last + width - 1])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count).view(">i8")[0])


def add_fingerprints(df: DataFrame, words: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (a long) of ``words``-word shingles; 0 for a text that is null or has no word."""
    def run(block: TextBlock) -> list:
        data = block.data.tobytes()
        return [[fingerprint(data[a:b], words) for a, b in zip(block.bounds, block.bounds[1:])]]

    return map_texts(df, text, StructType([StructField("fingerprint", LongType())]), lambda: run)


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, packed into the segment's own two bits."""
    half = F.shiftrightunsigned(bits, 1)
    return bits.bitwiseXOR(half).bitwiseAND(F.lit(LOW_BITS)).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(half).bitwiseAND(F.lit(LOW_BITS)), 1))


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed segment counts."""
    apart = a.bitwiseXOR(b)
    by_two = F.shiftrightunsigned(apart, 1).bitwiseAND(F.bitwise_not(apart)).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(apart.bitwiseAND(F.lit(LOW_BITS))) + 2 * F.bit_count(by_two)


def agreeing_blocks(fingerprints: int, distance: int) -> int:
    """How many blocks must agree for cells of so many random fingerprints to stay small; 2 at least."""
    blocks = 2
    while (blocks + distance < SEGMENTS
           and fingerprints * SEGMENTS_AGREE ** (SEGMENTS * blocks // (blocks + distance)) > CELL_FINGERPRINTS):
        blocks += 1
    return blocks


def _cell_masks(distance: int, agreeing: int) -> list[int]:
    """Masks of the segments that must agree, for every choice of all but ``distance`` blocks."""
    blocks = distance + agreeing
    edges = [SEGMENTS * i // blocks * 2 for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints that differ in at most ``distance`` bits."""
    masks = _cell_masks(distance, agreeing_blocks(fingerprints.count(), distance))
    cells = fingerprints.withColumn("counts", segment_counts(F.col("fingerprint"))).select(
        "fingerprint", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks]))
        .alias("choice", "cell"))
    a, b = cells.alias("a"), cells.alias("b")
    close = ((F.col("a.fingerprint") < F.col("b.fingerprint")) & (manhattan(F.col("a.counts"), F.col("b.counts")) <= distance)
             & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance))
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.cell") == F.col("b.cell")) & close)
            .select(F.col("a.fingerprint").alias("u"), F.col("b.fingerprint").alias("v")))


def group_near_duplicates(documents: DataFrame, words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group near-duplicates: one row (``key``, fingerprint, component_id) for each row of ``documents``.

    Documents link when their fingerprints differ in at most ``distance``
    bits, directly or through others; ``component_id`` is the least key among
    all that are so linked. Texts without words share fingerprint zero and so
    one group. Rows with a null key take part; a group of only such rows has
    a null ``component_id``.
    """
    marked = add_fingerprints(documents.select(key, text), words, text).select(key, "fingerprint").checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("least"))
    roots = connected_components(near_pairs(groups.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    labelled = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(labelled.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def keep_first_of_groups(documents: DataFrame, words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the least key, with all its columns.

    Repeated rows of that document count as copies: one stays. Rows with a
    null key cannot be told apart and all stay.
    """
    grouped = group_near_duplicates(documents, words, distance, key, text)
    first = grouped.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return documents.join(first, key).dropDuplicates([key]).select(documents.columns).unionByName(documents.where(F.col(key).isNull()))
