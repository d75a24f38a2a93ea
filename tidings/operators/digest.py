"""Window digests: per tumbling window and route, the kept texts in arrival order.

A digest holds the texts of useful length joined in arrival order, the date
and chat of the window's first message (kept or not) and the count of all
its messages. Windows are epoch-aligned and half-open on the arrival clock.

Plan: one narrow projection computes the window, the word band and the order
key. Texts are then joined on two levels: those of each second first, by as
many tasks as there are seconds, then the seconds of a window. So no task sorts
a busy window's messages. Word counting and the band test run before the first
shuffle, and dropped texts never cross it. What the first level leaves, a window's parts, can
be stored and joined later (:func:`window_parts`, :func:`join_parts`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import DIGEST_SEPARATOR, MAX_WORDS, MIN_WORDS, in_word_band, word_count
from tidings.functions.time import WINDOW_MS, arrival_window, time_block
from tidings.operators.ordered import BLOCK_US
from tidings.operators.packing import number_shards
from tidings.operators.routing import valid_messages

ARRIVAL_ORDER = ("arrival_ts", "seq")
DIGEST_COLUMNS = ["window_start_ms", "is_hebrew", "text", "date", "chat_id", "message_count"]


def _prepare(messages: DataFrame, time_col: str, order: Sequence[str], window_ms: int,
             keys: Sequence[Column], low: int, high: int) -> DataFrame:
    kept = in_word_band(word_count(F.col("text")), low, high)
    return messages.select(
        arrival_window(F.col(time_col), window_ms).alias("window_start_ms"),
        *keys,
        time_block(F.col(order[0]), BLOCK_US).alias("_block"),
        F.struct(*order).alias("_order"),
        F.when(kept, F.col("text")).alias("_kept"),
        F.struct("date", "chat_id").alias("_meta"),
    )


def ordered_join(pairs: Column, separator: str = DIGEST_SEPARATOR) -> Column:
    """Join collected ``struct(_order, _kept)`` pairs by ``separator`` in order."""
    return F.array_join(F.transform(F.sort_array(pairs), lambda p: p["_kept"]), separator)


def collect_kept(kept: str = "_kept", order: str = "_order") -> Column:
    """Aggregate: the kept texts with their order keys (nulls skipped)."""
    return F.collect_list(F.when(F.col(kept).isNotNull(),
                                 F.struct(F.col(order).alias("_order"), F.col(kept).alias("_kept"))))


def window_parts(messages: DataFrame, *, time_col: str = "arrival_ts",
                 order: Sequence[str] = ARRIVAL_ORDER, window_ms: int = WINDOW_MS,
                 keys: Sequence[Column] = (), low: int = MIN_WORDS, high: int = MAX_WORDS, small: bool = False) -> DataFrame:
    """The first level of a digest: one row for each window, route, extra key and second.

    It holds the kept texts with their order, the first message and the number of messages.
    If the text of every group is ``small``, each group is gathered at once, so that both levels need one shuffle.
    """
    rows = _prepare(messages, time_col, order, window_ms, [F.col("is_hebrew"), *keys], low, high)
    if small:
        rows = rows.repartition(*rows.columns[:rows.columns.index("_block")])
    return rows.groupBy(*rows.columns[:rows.columns.index("_block") + 1]).agg(
        F.sort_array(collect_kept()).alias("_texts"), F.min(F.struct("_order", "_meta")).alias("_first"),
        F.count(F.lit(1)).alias("message_count"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """Parts of the same second, from messages that came at different times, as one."""
    return parts.groupBy(*parts.columns[:parts.columns.index("_block") + 1]).agg(
        F.sort_array(F.flatten(F.collect_list("_texts"))).alias("_texts"), F.min("_first").alias("_first"),
        F.sum("message_count").alias("message_count"))


def join_parts(parts: DataFrame, separator: str = DIGEST_SEPARATOR) -> DataFrame:
    """The second level of a digest: the parts of each window in the order of their seconds, each second once."""
    keys = parts.columns[:parts.columns.index("_block")]
    second = F.struct("_block", F.array_join(F.transform("_texts", lambda t: t["_kept"]), separator).alias("_text"))
    digests = parts.groupBy(*keys).agg(
        F.collect_list(F.when(F.size("_texts") > 0, second)).alias("_seconds"), F.min("_first").alias("_first"),
        F.sum("message_count").alias("message_count"))
    return digests.select(
        *keys,
        F.array_join(F.transform(F.sort_array("_seconds"), lambda s: s["_text"]), separator).alias("text"),
        F.col("_first._meta.date").alias("date"),
        F.col("_first._meta.chat_id").alias("chat_id"),
        "message_count",
    )


def window_digests(messages: DataFrame, *, separator: str = DIGEST_SEPARATOR, **options) -> DataFrame:
    """One digest per non-empty (window, route, extra keys) group; ``options`` as in :func:`window_parts`.

    ``messages`` must already be valid messages (text and flag present).
    ``order`` names the columns that fix arrival order, a timestamp first; it must be unique.
    ``keys`` are extra grouping columns, such as a shard for hot windows.
    """
    return join_parts(window_parts(messages, **options), separator)


def window_digest(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Digests of the message log: invalid rows left out, redeliveries counted."""
    return window_digests(valid_messages(messages), window_ms=window_ms)


def window_digest_split(messages: DataFrame, shards: int = 4, window_ms: int = WINDOW_MS) -> DataFrame:
    """Digests of hot windows cut into ``shards`` parts by ``seq`` modulo ``shards``.

    Each shard is digested exactly as a whole window would be, so no digest
    outgrows a row or a model context, and the shards of a window spread over
    several tasks. With one shard the rows equal :func:`window_digest`.
    """
    shard = F.pmod(F.col("seq"), F.lit(shards)).cast("int").alias("shard")
    out = window_digests(valid_messages(messages), window_ms=window_ms, keys=[shard])
    return out.select("window_start_ms", "is_hebrew", "shard", "text", "date", "chat_id", "message_count")


def chat_window_digest(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Digests of each chat on its own, so that every chat can get its own summary."""
    out = window_digests(valid_messages(messages), window_ms=window_ms, keys=[F.col("chat_id").alias("_chat")])
    return out.select("window_start_ms", "is_hebrew", F.col("_chat").alias("chat_id"), "text", "date", "message_count")


def ordered_concat(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and route, only the kept texts joined in arrival order."""
    return window_digest(messages, window_ms).select("window_start_ms", "is_hebrew", "text")


def message_count(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and route, the count of all messages, whatever their length."""
    return (valid_messages(messages)
            .groupBy(arrival_window(F.col("arrival_ts"), window_ms).alias("window_start_ms"), "is_hebrew")
            .agg(F.count(F.lit(1)).alias("message_count")))


def first_message(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and route, seq, date and chat of the first message to arrive."""
    first = F.min_by(F.struct("seq", "date", "chat_id"), F.struct(*ARRIVAL_ORDER))
    return (valid_messages(messages)
            .groupBy(arrival_window(F.col("arrival_ts"), window_ms).alias("window_start_ms"), "is_hebrew")
            .agg(first.alias("_first"))
            .select("window_start_ms", "is_hebrew", "_first.seq", "_first.date", "_first.chat_id"))


def window_assignment(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Each message's arrival window: seq, window_start_ms, window_end_ms."""
    start = arrival_window(F.col("arrival_ts"), window_ms)
    return messages.select("seq", start.alias("window_start_ms"), (start + window_ms).alias("window_end_ms"))


# Default size bound of a bounded digest, in characters: well inside the
# context of common chat models.
MAX_DIGEST_CHARS = 16_000


def window_digest_bounded(messages: DataFrame, max_chars: int = MAX_DIGEST_CHARS,
                          window_ms: int = WINDOW_MS, block_us: int = BLOCK_US) -> DataFrame:
    """Bounded digests of the message log; see :func:`packed_digests`."""
    return packed_digests(valid_messages(messages), max_chars, window_ms=window_ms, block_us=block_us)


def packed_digests(messages: DataFrame, max_chars: int = MAX_DIGEST_CHARS, *, time_col: str = "arrival_ts",
                   order: Sequence[str] = ARRIVAL_ORDER, window_ms: int = WINDOW_MS,
                   block_us: int = BLOCK_US) -> DataFrame:
    """Digests cut into consecutive shards, each filled up to ``max_chars`` characters.

    A kept text that no longer fits opens the next shard; only a text that is
    longer by itself exceeds the bound. Each shard is digested as a whole window
    would be. A hot window - at scale, gigabytes of text in two minutes - is
    packed by many tasks, see :mod:`tidings.operators.packing`.
    """
    size = F.when(in_word_band(word_count(F.col("text"))), F.char_length("text"))
    rows = messages.select(*dict.fromkeys([*order, time_col, "text", "date", "chat_id", "is_hebrew"]),
                           arrival_window(F.col(time_col), window_ms).alias("_window"), size.alias("_size"))
    placed = number_shards(rows, ["_window", "is_hebrew"], "_size", order[0], list(order[1:]), max_chars,
                           len(DIGEST_SEPARATOR), block_us)
    out = window_digests(placed, time_col=time_col, order=order, window_ms=window_ms, keys=[F.col("shard")], small=True)
    return out.select("window_start_ms", "is_hebrew", "shard", "text", "date", "chat_id", "message_count")
