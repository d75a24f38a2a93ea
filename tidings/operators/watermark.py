"""Event-time watermarks over the arrival order, for replay and diagnosis.

In arrival order (arrival_ts, seq), a message sees the watermark left by all
earlier messages: their largest event time minus the tolerated delay. These
batch forms state exactly what a streaming engine decides row by row, so
they size the delay and explain drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import WINDOW_MS, event_time, window_start
from tidings.operators.digest import ARRIVAL_ORDER, window_digests
from tidings.operators.ordered import GLOBAL_BLOCK_US as BLOCK_US, prior_max
from tidings.operators.routing import valid_messages

# Tolerated disorder of event times.
WATERMARK_DELAY_MS = 50_000
# Extra lateness a window still accepts after the watermark passes it.
ALLOWED_LATENESS_MS = 2_000
WINDOW_KEYS = ["window_start_ms", "is_hebrew"]


def with_watermark(messages: DataFrame, delay_ms: int, block_us: int = BLOCK_US,
                   carried_max: int | None = None) -> DataFrame:
    """Valid messages with ``watermark_ms``: max date of all earlier arrivals minus ``delay_ms``.

    ``carried_max`` is the largest date of messages that arrived before this
    input, as a stream carries it from one micro-batch to the next.
    """
    marked = prior_max(valid_messages(messages), "date", "arrival_ts", "seq", "_prior", block_us)
    prior = F.col("_prior")
    if carried_max is not None:
        prior = F.greatest(prior, F.lit(carried_max).cast("long"))
    return marked.withColumn("watermark_ms", prior - F.lit(delay_ms)).drop("_prior")


def stream_watermark(messages: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                     block_us: int = BLOCK_US) -> DataFrame:
    """Per message: the watermark it meets and whether its date lies behind it."""
    marked = with_watermark(messages.select("seq", "arrival_ts", "date", "text", "is_hebrew"), delay_ms, block_us)
    late = F.coalesce(F.col("date") < F.col("watermark_ms"), F.lit(False))
    return marked.select("seq", "watermark_ms", late.alias("late"))


def window_late_data(messages: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                     lateness_ms: int = ALLOWED_LATENESS_MS, window_ms: int = WINDOW_MS,
                     block_us: int = BLOCK_US) -> DataFrame:
    """Per message: its event-time window and whether that window still accepts it.

    A message is dropped when its window's end is at or before the watermark
    of delay plus allowed lateness.
    """
    marked = with_watermark(messages.select("seq", "arrival_ts", "date", "text", "is_hebrew"),
                            delay_ms + lateness_ms, block_us)
    start = window_start(F.col("date"), window_ms)
    dropped = F.coalesce(start + window_ms <= F.col("watermark_ms"), F.lit(False))
    return marked.select("seq", start.alias("window_start_ms"), "watermark_ms", dropped.alias("dropped"))


def mark_late(messages: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
              window_ms: int = WINDOW_MS, block_us: int = BLOCK_US, carried_max: int | None = None) -> DataFrame:
    """Valid messages with their event window and ``dropped``, as an event-time window decides."""
    marked = with_watermark(messages, delay_ms + lateness_ms, block_us, carried_max)
    start = window_start(F.col("date"), window_ms)
    dropped = F.coalesce(start + window_ms <= F.col("watermark_ms"), F.lit(False))
    return marked.withColumn("window_start_ms", start).withColumn("dropped", dropped)


def event_time_digests(accepted: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Digests per event-time window and route of the messages a window accepted.

    Text joins the accepted texts of useful length in arrival order; date and
    chat are the first accepted arrival's; the count is of accepted messages.
    """
    stamped = accepted.withColumn("_event_ts", event_time(F.col("date")))
    return window_digests(stamped, time_col="_event_ts", window_ms=window_ms)


def late_windows(messages: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                 block_us: int = BLOCK_US) -> DataFrame:
    """One small row for each event-time window and route that dropped messages: how many, and the first to arrive.

    The watermark only rises, so a window drops every message from the first late one on.
    ``late_count`` leaves out messages without an event time (date 0), which belong to no window.
    """
    slim = messages.select("seq", "arrival_ts", "date", "is_hebrew", F.when(F.col("text").isNotNull(), F.lit("")).alias("text"))
    return (mark_late(slim, delay_ms, lateness_ms, block_us=block_us).filter("dropped").groupBy(*WINDOW_KEYS)
            .agg(F.count(F.when(F.col("date") != 0, True)).alias("late_count"), F.min(F.struct(*ARRIVAL_ORDER)).alias("first_late")))


def event_time_digest(messages: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                      lateness_ms: int = ALLOWED_LATENESS_MS, block_us: int = BLOCK_US, late: DataFrame | None = None) -> DataFrame:
    """Batch form of the event-time digest job: late messages left out, every window emitted.

    If their :func:`late_windows` are known already, ``late``, the watermark is not computed again.
    """
    if late is None:
        marked = mark_late(messages, delay_ms, lateness_ms, block_us=block_us)
        return event_time_digests(marked.filter(~F.col("dropped")))
    placed = valid_messages(messages).withColumn("window_start_ms", window_start(F.col("date")))
    in_time = F.col("first_late").isNull() | (F.struct(*ARRIVAL_ORDER) < F.col("first_late"))
    return event_time_digests(placed.join(late.select(*WINDOW_KEYS, "first_late"), WINDOW_KEYS, "left").filter(in_time))


def late_corrections(messages: DataFrame, late: DataFrame) -> DataFrame:
    """Complete digests of the event-time windows that dropped late messages, with ``late_count``.

    ``late`` are the :func:`late_windows` of the messages; only messages of these windows are digested.
    Messages without an event time (date 0) belong to no window.
    """
    counts = late.filter("late_count > 0").select(*WINDOW_KEYS, "late_count")
    placed = valid_messages(messages).filter(F.col("date") != 0).withColumn("window_start_ms", window_start(F.col("date")))
    return event_time_digests(placed.join(counts, WINDOW_KEYS, "left_semi")).join(counts, WINDOW_KEYS)
