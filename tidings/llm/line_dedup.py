"""Removal of passages of several lines that repeat anywhere in the corpus.

Texts are cut into chunks of lines by their content. A rolling hash over the
hashes of two successive lines is taken at every line. Where it occurs only
once in the corpus, no repeated passage can go on, so a chunk ends. Within
stretches of repeated lines, certain values of the hash start a new chunk. Neither depends
on where in a text the lines stand or on what surrounds a passage, so its copies
fall into the same chunks. Chunks that repeat as a whole, byte by byte, are removed
but for the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.columns import bind

CHUNK_LINES = 4  # average distance of the hash values that start a chunk
MIN_WORDS = 4  # a passage with fewer words of two or more letters, such as closing brackets, stays


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def rolling_hashes(text: Column) -> Column:
    """(first, code) for every two successive lines: the number of the first one, from 0, and a hash of both."""
    return bind(F.transform(split_lines(text), lambda line: F.xxhash64(line)), lambda hashes: F.transform(
        F.slice(hashes, 2, F.size(hashes)), lambda after, i: F.struct(i.alias("first"), F.xxhash64(F.get(hashes, i), after).alias("code"))))


def chunk_bounds(pairs: Column) -> Column:
    """Chunks (first, last line) from the repeated pairs of lines of a text: (first, starts), in order.

    A chunk starts where a stretch of repeated pairs does, and at pairs with
    ``starts``, unless a chunk of one line would be left before them.
    """
    def starts_chunk(pair: Column, i: Column) -> Column:
        before, first = F.get(pairs, i - 1), pair["first"]
        goes_on = F.coalesce(before["first"] == first - 1, F.lit(False))
        room = F.coalesce((F.get(pairs, i - 2)["first"] == first - 2) & ~before["starts"], F.lit(False))
        return ~goes_on | (room & pair["starts"])

    def bounds(starts: Column) -> Column:
        def to_end(at: Column, i: Column) -> Column:
            following = F.coalesce(F.get(starts, i + 1), F.size(pairs))
            last = F.get(pairs, following - 1)["first"]
            cut = F.coalesce(F.get(pairs, following)["first"] == last + 1, F.lit(False))
            return F.struct(F.get(pairs, at)["first"].alias("first"), F.when(cut, last).otherwise(last + 1).alias("last"))

        return F.transform(starts, to_end)

    places = F.transform(pairs, lambda pair, i: F.when(starts_chunk(pair, i), i))
    return bind(F.filter(places, lambda i: i.isNotNull()), bounds)


def _with_text(lines: Column, chunks: Column) -> Column:
    return F.transform(chunks, lambda c: F.struct(c["first"].alias("first"), c["last"].alias("last"), F.array_join(
        F.slice(lines, c["first"] + 1, c["last"] - c["first"] + 1), "\n").alias("chunk")))


def _lines_left(lines: Column, chunks: Column) -> Column:
    gone = F.flatten(F.transform(chunks, lambda c: F.sequence(c["first"], c["last"])))
    return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every chunk of two or more lines that occurs earlier in the corpus.

    Earlier is by ``key`` and then by place in the text. Only chunks with
    ``min_words`` words go, and one copy of each stays. Returns all rows and
    columns with ``text`` shortened and the number of ``removed_lines`` added
    (an existing column of that name is replaced). A null text stays null.
    Repeated rows with the same key and text are one document: they keep and
    lose the same lines.
    """
    document = ["__key__", "__hash__"]
    marked = documents.drop("removed_lines").withColumns({"__key__": F.xxhash64(key), "__hash__": F.xxhash64(text)})
    pairs = marked.where(F.contains(F.col(text), F.lit("\n"))).select(*document, F.inline(rolling_hashes(F.col(text))))
    spot = F.xxhash64(*document, "first")
    repeated = pairs.groupBy("code").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).where("a != b").select("code")
    found = F.collect_set(F.struct("first", (F.pmod("code", F.lit(CHUNK_LINES)) == 0).alias("starts")))
    stretches = pairs.join(repeated, "code").groupBy(document).agg(F.sort_array(found).alias("__pairs__"))

    chunks = (marked.select(*document, F.col(key).alias("key"), F.col(text).alias("text")).join(stretches, document)
              .withColumn("bounds", chunk_bounds(F.col("__pairs__"))).select(
                  *document, "key", F.inline(bind(split_lines(F.col("text")), lambda lines: _with_text(lines, F.col("bounds")))))
              .where(F.regexp_count("chunk", F.lit(r"\p{L}{2,}")) >= min_words)).checkpoint()
    place = ["key", *document, "first", "last"]
    kept = chunks.groupBy("chunk").agg(F.min(F.struct(*place)).alias("at")).select("at.*").drop("key")
    surplus = (chunks.select(place[1:]).join(kept, place[1:], "left_anti")
               .groupBy(document).agg(F.collect_set(F.struct("first", "last")).alias("__chunks__")))

    left = F.when(F.col("__chunks__").isNotNull(), bind(split_lines(F.col(text)), lambda lines: F.struct(
        F.size(lines).alias("before"), _lines_left(lines, F.col("__chunks__")).alias("lines"))))
    return (marked.join(surplus, document, "left").withColumn("__left__", left)
            .withColumns({text: F.when(F.col("__left__").isNull(), F.col(text)).otherwise(F.array_join("__left__.lines", "\n", "")),
                          "removed_lines": F.coalesce(F.col("__left__.before") - F.size("__left__.lines"), F.lit(0)).cast("long")})
            .select(*[c for c in documents.columns if c != "removed_lines"], "removed_lines"))
