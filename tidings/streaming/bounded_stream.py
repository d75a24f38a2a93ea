"""Bounded digests of the message log as a stream, refreshed from landed messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import WINDOW_MS, arrival_window
from tidings.operators.digest import MAX_DIGEST_CHARS, window_digest_bounded
from tidings.schemas import MESSAGES
from tidings.sources.tables import stream_table
from tidings.streaming.refresh import day_partition, refresh_groups


def bounded_digest_job(spark: SparkSession, folder: str, out: str, max_chars: int = MAX_DIGEST_CHARS,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message log into bounded digests; return the shards of all messages so far.

    Windows that a micro-batch touches are packed anew from the landed
    messages by the batch operator, which never holds a hot window in one task.
    """
    messages = stream_table(spark, folder, "chat_messages", max_files_per_trigger)
    pack = partial(window_digest_bounded, max_chars=max_chars)
    shards = refresh_groups(spark, messages, out, "window_start_ms", arrival_window(F.col("arrival_ts"), WINDOW_MS),
                            day_partition, pack)
    return shards if shards is not None else pack(spark.createDataFrame([], MESSAGES))
