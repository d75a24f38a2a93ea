"""Benchmark passages in documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A window can
only occur where its rarest word does, so that word is its whole necessary
prefix: documents and windows meet on it alone. A meeting fixes where the
window would start; if it fits into the document there, its words are compared
one by one. Rarity is counted over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """An empty string, then the text's words with A-Z in lower case; a null text has no words."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    spaced = F.concat(F.lit(" "), F.coalesce(lowered, F.lit("")), F.lit(" "))
    parts = F.split(spaced, SEPARATORS)
    return F.slice(parts, 1, F.size(parts) - 1)


def _is_small(df: DataFrame, size: Column) -> bool:
    """Whether the measured size of ``df`` is within the bound for broadcasts."""
    return (df.agg(F.sum(size + 64)).first()[0] or 0) <= BROADCAST_BYTES


def _bounded_broadcast(df: DataFrame, size: Column) -> DataFrame:
    """Mark ``df`` for broadcast if its measured size is within the bound; otherwise leave the join to Spark."""
    return F.broadcast(df) if _is_small(df, size) else df


def benchmark_windows(benchmark: DataFrame, item: str, text: str, words: int) -> DataFrame:
    """Distinct (item, window): each run of ``words`` words, or all words of a shorter item."""
    split = benchmark.select(F.col(item).alias("item"), split_words(F.col(text)).alias("words")).where(F.size("words") > 1)
    starts = F.sequence(F.lit(2), F.greatest(F.lit(2), F.size("words") - words + 1))
    return (split.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), F.lit(words)).alias("window")).distinct())


def window_prefixes(documents: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """Each (item, window) with its rarest word and where that stands; windows with a word no document has are left out."""
    placed = windows.select("window").distinct().select("window", F.posexplode("window").alias("place", "word"))
    vocabulary = placed.select("word").distinct()
    counts = (documents.select(F.explode(split_words(F.col(text))).alias("word"))
              .join(_bounded_broadcast(vocabulary, F.octet_length("word")), "word").groupBy("word").count())
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest")
    prefixes = placed.join(counts, "word", "left").groupBy("window").agg(rarest).where("rarest.count > 0")
    return windows.join(prefixes, "window").select("item", "window", "rarest.word", "rarest.place")


def _match_in_place(split: DataFrame, prefixes: DataFrame, key: str, words: int) -> DataFrame:
    """Occurrences of windows that are few enough to be sent to every task, and a row without a span for each document."""
    # Every document starts with the empty word: its entry keeps documents without a match.
    entry = split.sparkSession.range(1).select(
        F.lit(None).cast(prefixes.schema["item"].dataType).alias("item"), F.array(F.lit("")).alias("window"),
        F.lit("").alias("word"), F.lit(0).alias("place"))
    exploded = split.select(key, "text_hash", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.when(fits, F.slice("words", start + 1, F.size("window")) == F.col("window")).otherwise(False)
    return exploded.join(F.broadcast(prefixes.unionByName(entry)), "word").where(same).select(
        key, "text_hash", (F.size("words") - 1).alias("n_words"), F.when(start > 0, F.struct(start.alias("start"), (
            start + F.size("window")).alias("end"))).alias("span"), "item")


def _match_shuffled(split: DataFrame, prefixes: DataFrame, key: str, words: int) -> DataFrame:
    """The same rows for any number of windows: each word is shuffled with its neighbours only, as no window reaches further."""
    n_words = (F.size("words") - 1).alias("n_words")
    first = F.greatest(F.col("at") - (words - 1), F.lit(0))
    near = (split.select(key, "text_hash", "words", F.posexplode("words").alias("at", "word")).where("at > 0")
            .select(key, "text_hash", n_words, "at", "word", first.alias("first"),
                    F.slice("words", first + 1, F.col("at") - first + words).alias("near")))
    start = F.col("at") - F.col("place")
    same = F.when(start > 0, F.slice("near", start - F.col("first") + 1, F.size("window")) == F.col("window")).otherwise(False)
    found = near.join(prefixes, "word").where(same).select(
        key, "text_hash", "n_words", F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("span"), "item")
    return found.unionByName(split.select(key, "text_hash", n_words), allowMissingColumns=True)


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document lies in passages of the benchmark.

    Returns one row per row of ``documents``: ``key``, ``text_hash``,
    ``n_words``, ``n_hit`` (words inside an occurring window), ``items`` (ids
    of the items with such windows, sorted as strings) and ``contaminated``.
    Documents without words have zeros; an item with a null id marks words but
    is not listed; an empty benchmark marks nothing.
    """
    windows = benchmark_windows(benchmark, item, item_text, words)
    prefixes = window_prefixes(documents, windows, text).checkpoint()
    split = documents.select(F.col(key), F.xxhash64(text).alias("text_hash"), split_words(F.col(text)).alias("words"))
    small = _is_small(prefixes, F.octet_length(F.concat_ws(" ", "window")) + 8 * F.size("window"))
    matches = (_match_in_place if small else _match_shuffled)(split, prefixes, key, words)

    found = matches.groupBy(key, "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum(F.when(F.col("span").isNull(), 1).otherwise(0)).alias("copies"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, span: F.struct(
        (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))).alias("n"),
        F.greatest(span["end"], seen["end"]).alias("end")), lambda seen: seen["n"].cast("long"))
    return (found.withColumn("n_hit", covered).withColumn("contaminated", F.col("n_hit") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(key, "text_hash", "n_words", "n_hit", "items", "contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    found = find_contamination(documents, benchmark, key, text).where("contaminated")
    marks = found.select(F.col(key).alias("__key__"), F.col("text_hash").alias("__hash__")).distinct()
    return documents.join(marks, F.col(key).eqNullSafe(F.col("__key__")) & (F.xxhash64(text) == F.col("__hash__")), "left_anti")
