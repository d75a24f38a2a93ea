"""Event-time digests as a stream, with late messages written to a side output.

A message meets the watermark left by every message that arrived before it:
their largest event time minus the delay and the allowed lateness. If its
event-time window has already ended by then, it is late: it goes to the late
folder and no window sees it. Otherwise it joins its window, and a window
is emitted once, when the watermark after a micro-batch passes its end.

Spark's built-in watermark moves once per micro-batch and drops late rows
silently, so this job runs in ``foreachBatch``: inside a batch the
watermark is the exact per-message prefix maximum (computed block-wise, see
:mod:`tidings.operators.ordered`), seeded with the maximum carried from
earlier batches. Every output of batch ``n`` is written under
``batch_id=n`` and reads only batches before ``n``; a batch is marked
committed once all its outputs are written, so a replayed batch is skipped,
and a batch that failed part-way rewrites only its own partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.digest import DIGEST_COLUMNS
from tidings.operators.routing import valid_messages
from tidings.operators.watermark import ALLOWED_LATENESS_MS, WATERMARK_DELAY_MS, event_time_digests, mark_late
from tidings.functions.time import WINDOW_MS, utc_day_of_ms
from tidings.sources.files import exists, latest_snapshot, next_snapshot, snapshots
from tidings.sources.tables import stream_table
from tidings.streaming.common import batch_committed, mark_batch_committed, run_available, write_batch_partition

MESSAGE_COLUMNS = ["seq", "arrival_ts", "text", "date", "chat_id", "sender", "is_hebrew"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    write_batch_partition(df, path, batch_id)


def _before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)


def _carried_max(spark: SparkSession, out: str, batch_id: int) -> int | None:
    """Largest event time seen before batch ``batch_id``: one number, from the progress table."""
    progress = _before(spark, os.path.join(out, "progress"), batch_id)
    if progress is None:
        return None
    return progress.agg(F.max("max_date")).first()[0]


def event_time_batches(out: str, delay_ms: int, lateness_ms: int, window_ms: int):
    late_path, accepted_path = os.path.join(out, "late"), os.path.join(out, "accepted")
    progress_path, digests_path = os.path.join(out, "progress"), os.path.join(out, "digests")
    tolerance = delay_ms + lateness_ms

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out, batch_id):
            return
        carried = _carried_max(spark, out, batch_id)
        messages = valid_messages(batch).select(*MESSAGE_COLUMNS)
        marked = mark_late(messages, delay_ms, lateness_ms, window_ms, carried_max=carried)
        _write_batch(marked.filter(F.col("dropped")).select(*MESSAGE_COLUMNS, "watermark_ms"), late_path, batch_id)
        accepted_rows = (marked.filter(~F.col("dropped")).select(*MESSAGE_COLUMNS, "window_start_ms")
                         .withColumn("window_day", utc_day_of_ms(F.col("window_start_ms"))))
        write_batch_partition(accepted_rows, accepted_path, batch_id, "window_day")
        batch_max = messages.agg(F.max("date")).first()[0]
        known = [v for v in (carried, batch_max) if v is not None]
        new_max = max(known) if known else None
        if new_max is None:
            _write_batch(spark.createDataFrame([(new_max,)], "max_date long"), progress_path, batch_id)
            mark_batch_committed(spark, out, batch_id)
            return
        # Windows whose end the watermark passed during this batch are final.
        low = None if carried is None else carried - tolerance
        high = new_max - tolerance
        accepted = spark.read.parquet(accepted_path).filter(F.col("batch_id") <= batch_id)
        end = F.col("window_start_ms") + window_ms
        # Only the days of the windows closing now are listed and read.
        closing = accepted.filter((end <= high) & (F.col("window_day") <= utc_day_of_ms(F.lit(high))))
        if low is not None:
            closing = closing.filter((end > low) & (F.col("window_day") >= utc_day_of_ms(F.lit(low - window_ms))))
        _write_batch(event_time_digests(closing.drop("batch_id", "window_start_ms", "window_day"), window_ms),
                     digests_path, batch_id)
        # Progress last: a later batch trusts only maxima of committed batches.
        _write_batch(spark.createDataFrame([(new_max,)], "max_date long"), progress_path, batch_id)
        mark_batch_committed(spark, out, batch_id)

    return run


def flush_open_windows(spark: SparkSession, out: str, delay_ms: int, lateness_ms: int,
                       window_ms: int) -> None:
    """At the end of input, emit every window the watermark has not closed yet."""
    progress = os.path.join(out, "progress")
    if not exists(spark, progress):
        return
    final_max = spark.read.parquet(progress).agg(F.max("max_date")).first()[0]
    if final_max is None:
        return
    accepted = spark.read.parquet(os.path.join(out, "accepted"))
    low = final_max - delay_ms - lateness_ms
    still_open = accepted.filter((F.col("window_start_ms") + window_ms > low)
                                 & (F.col("window_day") >= utc_day_of_ms(F.lit(low - window_ms))))
    (event_time_digests(still_open.drop("batch_id", "window_start_ms", "window_day"), window_ms)
     .write.mode("errorifexists").parquet(next_snapshot(spark, os.path.join(out, "open_windows"))))


def event_time_digest_job(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None,
                          delay_ms: int = WATERMARK_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                          window_ms: int = WINDOW_MS, end_of_input: bool = True) -> DataFrame:
    """Stream the message log into event-time digests; late messages go to ``out/late``.

    Returns the digests emitted so far; with ``end_of_input`` the windows
    still open at the end are emitted too.
    """
    messages = stream_table(spark, folder, "chat_messages", max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(event_time_batches(out, delay_ms, lateness_ms, window_ms))
                  .option("checkpointLocation", os.path.join(out, "checkpoint")))
    digests = spark.read.parquet(os.path.join(out, "digests")).select(*DIGEST_COLUMNS)
    if end_of_input:
        flush_open_windows(spark, out, delay_ms, lateness_ms, window_ms)
        if snapshots(spark, os.path.join(out, "open_windows")):
            digests = digests.unionByName(
                spark.read.parquet(latest_snapshot(spark, os.path.join(out, "open_windows"))))
    return digests


def late_messages(spark: SparkSession, out: str) -> DataFrame:
    """The side output: messages dropped as late, with the watermark they met."""
    return spark.read.parquet(os.path.join(out, "late")).select(*MESSAGE_COLUMNS, "watermark_ms")
