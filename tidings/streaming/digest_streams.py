"""Streaming window digests of the message log, each written once its window has closed.

A micro-batch stores the parts of its windows: for each second the texts to
keep, the first message and the number of messages. A window closes when
messages have arrived ``delay_ms`` past its end. Only then are its parts joined
into its digest. A message that comes later still is not lost: its window is
joined again, and the newer digest replaces the first one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import WINDOW_MS, epoch_ms, utc_day_of_ms
from tidings.operators.digest import DIGEST_COLUMNS, join_parts, merge_parts, window_digest, window_parts
from tidings.operators.routing import valid_messages
from tidings.schemas import MESSAGES
from tidings.sources.files import exists
from tidings.sources.tables import stream_table
from tidings.streaming.common import batch_committed, mark_batch_committed, run_available, write_batch_partition

# How far arrivals may lag behind the newest one before their window counts as complete.
ARRIVAL_DELAY_MS = 600_000
GROUP = ["window_start_ms", "is_hebrew"]


def _progress(spark: SparkSession, out: str, before: int | None = None) -> tuple[int | None, int | None]:
    """The instant up to which windows have closed, and the last micro-batch (of those before ``before``)."""
    path = os.path.join(out, "progress")
    if not exists(spark, path):
        return None, None
    rows = spark.read.schema("closed_ms long, batch_id long").parquet(path)
    return tuple((rows if before is None else rows.where(F.col("batch_id") < before)).agg(F.max("closed_ms"), F.max("batch_id")).first())


def _save_progress(spark: SparkSession, out: str, closed: int | None, batch_id: int) -> None:
    write_batch_partition(spark.createDataFrame([(closed,)], "closed_ms long"), os.path.join(out, "progress"), batch_id)


def _closing(parts: DataFrame, after: int | None, until: int) -> DataFrame:
    """Parts of the windows that end after one instant and until another; no other days are read."""
    end, day = F.col("window_start_ms") + WINDOW_MS, F.col("day")
    due = parts.where((end <= until) & (day <= utc_day_of_ms(F.lit(until))))
    return due if after is None else due.where((end > after) & (day >= utc_day_of_ms(F.lit(after - WINDOW_MS))))


def _digest_closed_windows(out: str, delay_ms: int):
    parts_path, digests_path = os.path.join(out, "parts"), os.path.join(out, "digests")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max(epoch_ms(F.col("arrival_ts")))).first()[0]
        if newest is None or batch_committed(spark, out, batch_id):
            return
        before, _ = _progress(spark, out, batch_id)
        closed = newest - delay_ms if before is None else max(before, newest - delay_ms)
        parts = window_parts(valid_messages(batch)).withColumn("day", utc_day_of_ms(F.col("window_start_ms")))
        write_batch_partition(parts, parts_path, batch_id, "day")
        known = spark.read.parquet(parts_path).where(F.col("batch_id") <= batch_id)
        due = _closing(known, before, closed)
        if before is not None:
            late = known.where((F.col("batch_id") == batch_id) & (F.col("window_start_ms") + WINDOW_MS <= before)).select("day", *GROUP).distinct()
            days = [r[0] for r in late.select("day").distinct().collect()]
            due = due.unionByName(known.where(F.col("day").isin(days)).join(late, ["day", *GROUP], "left_semi").select(due.columns))
        _write_digests(due, digests_path, batch_id)
        _save_progress(spark, out, closed, batch_id)
        mark_batch_committed(spark, out, batch_id)

    return run


def _write_digests(parts: DataFrame, path: str, version: float) -> None:
    write_batch_partition(join_parts(merge_parts(parts.drop("day", "batch_id"))), path, version)


def close_windows(spark: SparkSession, out: str) -> None:
    """At the end of input, digest the windows that no later message has closed."""
    closed, last = _progress(spark, out)
    if last is None:
        return
    parts = spark.read.parquet(os.path.join(out, "parts"))
    end = parts.agg(F.max("window_start_ms")).first()[0]
    if end is not None and end + WINDOW_MS > closed:
        # Half a step after the last micro-batch, so that both keep what they wrote.
        _write_digests(_closing(parts, closed, end + WINDOW_MS), os.path.join(out, "digests"), last + 0.5)
        _save_progress(spark, out, end + WINDOW_MS, last)


def digest_stream_from_messages(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None,
                                delay_ms: int = ARRIVAL_DELAY_MS, end_of_input: bool = True) -> DataFrame:
    """Stream the message log into window digests; return the digests of all closed windows.

    With ``end_of_input`` all windows are closed at the end, and the result
    equals the backfill for any order of the files. Input added later is taken up.
    """
    messages = stream_table(spark, folder, "chat_messages", max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(_digest_closed_windows(out, delay_ms))
                  .option("checkpointLocation", os.path.join(out, "checkpoint")))
    if end_of_input:
        close_windows(spark, out)
    written = written_digests(spark, out)
    newest = written.groupBy(*GROUP).agg(F.max("version").alias("version"))
    return written.join(newest, [*GROUP, "version"], "left_semi").select(*DIGEST_COLUMNS)


def written_digests(spark: SparkSession, out: str) -> DataFrame:
    """Every digest as it was written, with its ``version``; late messages can give a window several."""
    path = os.path.join(out, "digests")
    if not exists(spark, path):
        return window_digest(spark.createDataFrame([], MESSAGES)).withColumn("version", F.lit(0.0))
    return spark.read.parquet(path).withColumn("version", F.col("batch_id").cast("double")).drop("batch_id")
