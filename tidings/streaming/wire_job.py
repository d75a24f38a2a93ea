"""The whole job as streams: queue records to published summaries, under checkpoints.

Three checkpointed queries, each reading what the previous one committed:

1. landing: every distinct record is parsed once and lands in the table that
   batch ingestion writes, whatever its order of arrival;
2. summaries: windows that have closed are digested from the landed messages
   and go through the model. A digest that is already summarised is never sent
   again; a message that arrives after its window closed has that window
   digested anew, and the new result replaces the old one;
3. records: the JSON record of every result is appended to an output of its own.

A slow model therefore neither holds up the landing nor stretches a window.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.time import WINDOW_MS, arrival_window
from tidings.functions.wire import ACCEPTED
from tidings.operators import digest, ingest, model_calls
from tidings.plans import jobs
from tidings.schemas import LANDED_RECORDS
from tidings.sources.files import exists, make_dirs
from tidings.sources.queue import subscribe_files
from tidings.streaming.common import batch_committed, mark_batch_committed, run_available, write_batch_partition
from tidings.streaming.queue_streams import record_writer

# How far record timestamps may lag behind the newest one before a live
# stream takes their window for complete.
RECORD_DELAY_MS = 600_000
WIRE_ORDER = jobs.DIGEST_ORDER_ON_WIRE


def _ingest_folder(out: str) -> str:
    return os.path.join(out, "ingest")


def _landing_writer(records: DataFrame, out: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        jobs.message_ingest(batch.sparkSession, batch, _ingest_folder(out))

    return records.writeStream.foreachBatch(land).option("checkpointLocation", os.path.join(out, "checkpoints", "landed"))


def _closed_until(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    """The instant up to which windows have closed, from the progress of the batches before ``before``."""
    path = os.path.join(out, "progress")
    if not exists(spark, path):
        return None
    progress = spark.read.parquet(path)
    return (progress if before is None else progress.filter(F.col("batch_id") < before)).agg(F.max("closed_ms")).first()[0]


def _from(instant_ms: int) -> Column:
    """Records stamped at or after an instant, in a form that the scan can skip files by."""
    return F.col("timestamp") >= F.timestamp_millis(F.lit(instant_ms))


def _summary_writer(spark: SparkSession, out: str, delay_ms: int, summarize: Callable[[DataFrame, int], None]):
    """Writer that summarises the windows which close, or change after they closed, with each batch landed."""
    landed = os.path.join(_ingest_folder(out), jobs.LANDED)
    make_dirs(spark, landed)
    arrivals = spark.readStream.schema(LANDED_RECORDS).parquet(landed).filter(F.col("outcome") == ACCEPTED)

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first, newest = batch.agg(F.min(F.unix_millis("timestamp")), F.max(F.unix_millis("timestamp"))).first()
        if newest is None or batch_committed(session, out, batch_id):
            return
        before = _closed_until(session, out, batch_id)
        closed = newest - delay_ms if before is None else max(before, newest - delay_ms)
        messages = jobs.landed_messages(session, _ingest_folder(out))
        window = arrival_window(F.col("timestamp"), WINDOW_MS)
        due, since = messages.filter(window + WINDOW_MS <= closed), None
        if before is not None:
            since = min(first, before) - WINDOW_MS
            changed = batch.select(window.alias("_window"), F.col("is_hebrew").alias("_route")).distinct()
            late = due.filter(_from(since) & (window + WINDOW_MS <= before)).join(
                changed, (window == F.col("_window")) & (F.col("is_hebrew") == F.col("_route")), "left_semi")
            due = due.filter(_from(before - WINDOW_MS) & (window + WINDOW_MS > before)).unionByName(late)
        summarize(due, since)
        write_batch_partition(session.createDataFrame([(closed,)], "closed_ms long"), os.path.join(out, "progress"), batch_id)
        mark_batch_committed(session, out, batch_id)

    return arrivals.writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(out, "checkpoints", "summaries"))


def _summarizer(spark: SparkSession, out: str, model_factory, max_in_flight: int, max_digest_chars: int | None):
    """Digest and summarise all messages of some windows, none of which starts before ``since``."""
    def summarize(messages: DataFrame, since: int | None) -> None:
        jobs.summarize_windows(spark, jobs.wire_digests(messages, max_digest_chars), out, jobs.window_keys(max_digest_chars),
                               model_factory, max_in_flight, since)

    return summarize


def close_open_windows(spark: SparkSession, out: str, model_factory: Callable[[], model_calls.ChatModel] = model_calls.ExtractiveModel,
                       max_in_flight: int = model_calls.MAX_IN_FLIGHT, max_digest_chars: int | None = None) -> None:
    """At the end of input, digest and summarise the windows that no later record has closed."""
    if not exists(spark, os.path.join(_ingest_folder(out), jobs.LANDED, "_SUCCESS")):
        return
    messages, closed = jobs.landed_messages(spark, _ingest_folder(out)), _closed_until(spark, out)
    if closed is not None:
        messages = messages.filter(_from(closed - WINDOW_MS)
                                   & (arrival_window(F.col("timestamp"), WINDOW_MS) + WINDOW_MS > closed))
    _summarizer(spark, out, model_factory, max_in_flight, max_digest_chars)(
        messages, None if closed is None else closed - WINDOW_MS)


def digest_stream_job(spark: SparkSession, folder: str | None, out: str,
                      model_factory: Callable[[], model_calls.ChatModel] = model_calls.ExtractiveModel,
                      max_in_flight: int = model_calls.MAX_IN_FLIGHT,
                      max_files_per_trigger: int | None = None, end_of_input: bool = True,
                      records: DataFrame | None = None,
                      publish: Callable[[DataFrame], None] | None = None,
                      max_digest_chars: int | None = None) -> DataFrame:
    """Run the three queries on everything available and return the current results.

    The records come from the files in ``folder``, or from ``records``, any
    stream with the queue's columns (such as
    :func:`tidings.sources.queue.subscribe` on a Kafka topic). With
    ``end_of_input`` the last windows are closed too; input added later is
    still taken up. JSON records are appended to ``out/records``, or handed to
    ``publish``, for instance :func:`tidings.sources.queue.publish_batch` on an
    output topic. With ``max_digest_chars`` windows are digested and summarised
    in bounded shards (a ``shard`` column in the results).
    """
    source = records if records is not None else subscribe_files(
        spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(_landing_writer(source, out))
    run_available(_summary_writer(spark, out, RECORD_DELAY_MS,
                                  _summarizer(spark, out, model_factory, max_in_flight, max_digest_chars)))
    if end_of_input:
        close_open_windows(spark, out, model_factory, max_in_flight, max_digest_chars)
    run_available(record_writer(spark, os.path.join(out, jobs.SUMMARIES), out, publish))
    return jobs.window_summaries(spark, out, jobs.window_keys(max_digest_chars))


def landed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Records the streaming job rejected, with their reasons."""
    return jobs.landed_quarantine(spark, _ingest_folder(out))


def start_digest_stream(spark: SparkSession, records: DataFrame, out: str,
                        model_factory: Callable[[], model_calls.ChatModel] = model_calls.ExtractiveModel,
                        max_in_flight: int = model_calls.MAX_IN_FLIGHT, trigger: str = "120 seconds",
                        publish: Callable[[DataFrame], None] | None = None, max_digest_chars: int | None = None,
                        delay_ms: int = RECORD_DELAY_MS) -> list[StreamingQuery]:
    """Start the whole job as long-running queries on a never-ending record stream.

    Returns the landing, summary and record queries, each firing every
    ``trigger``. A window is summarised once record timestamps have passed its
    end by ``delay_ms``. Stop them with ``query.stop()``; a restart with the
    same ``out`` resumes from the checkpoints.
    """
    writers = [_landing_writer(records, out),
               _summary_writer(spark, out, delay_ms, _summarizer(spark, out, model_factory, max_in_flight, max_digest_chars)),
               record_writer(spark, os.path.join(out, jobs.SUMMARIES), out, publish)]
    return [w.trigger(processingTime=trigger).start() for w in writers]


def live_processing_time_digest(spark: SparkSession, records: DataFrame, out: str,
                                processing_time: str | None = None, max_digest_chars: int | None = None) -> DataFrame:
    """Digests per route over windows of the wall clock at which the job sees each record.

    Each micro-batch is stamped with the time it runs and digested on its
    own; with ``processing_time="120 seconds"`` every batch is one window of
    the clock. Without it, everything available is processed now and the
    job stops. Output for a batch is written under its batch id and the
    batch is marked committed; a replayed batch is skipped. Records that the queue
    delivers again, in the same or a later batch, are not digested twice: the
    keys of all records seen are kept.

    After a long pause one window takes in everything that has waited. With
    ``max_digest_chars`` it is cut into bounded shards (column ``shard``), so
    that its text needs no row or task of its own size.
    """
    table, seen_keys = os.path.join(out, "digests"), os.path.join(out, "seen")

    def digest_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out, batch_id):
            return
        fresh = batch.dropDuplicates(jobs.RECORD_KEY)
        if exists(spark, seen_keys):
            before = spark.read.parquet(seen_keys).filter((F.col("batch_id") < batch_id) & jobs.in_ranges(jobs.offset_ranges(fresh)))
            fresh = fresh.join(before.select(*jobs.RECORD_KEY), jobs.RECORD_KEY, "left_anti")
        write_batch_partition(fresh.select(*jobs.RECORD_KEY), seen_keys, batch_id)
        accepted = ingest.decode_messages(fresh)
        seen = accepted.withColumn("_seen_at", F.current_timestamp())
        if max_digest_chars is None:
            digests = digest.window_digests(seen, time_col="_seen_at", order=WIRE_ORDER)
        else:
            # Packing reads its rows several times, so payloads are decoded only once.
            decoded = os.path.join(out, "decoded")
            write_batch_partition(accepted, decoded, batch_id)
            seen = (spark.read.parquet(decoded).filter(F.col("batch_id") == batch_id).drop("batch_id")
                    .withColumn("_seen_at", F.current_timestamp()))
            digests = digest.packed_digests(seen, max_digest_chars, time_col="_seen_at", order=WIRE_ORDER)
        write_batch_partition(digests, table, batch_id)
        mark_batch_committed(spark, out, batch_id)

    writer = (records.writeStream.foreachBatch(digest_batch)
              .option("checkpointLocation", os.path.join(out, "checkpoint")))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    run_available(writer)
    return spark.read.parquet(table).select(*jobs.window_keys(max_digest_chars), *digest.DIGEST_COLUMNS[2:])


def live_summary_job(spark: SparkSession, records: DataFrame, out: str,
                     model_factory: Callable[[], model_calls.ChatModel] = model_calls.ExtractiveModel,
                     max_in_flight: int = model_calls.MAX_IN_FLIGHT, publish: Callable[[DataFrame], None] | None = None,
                     max_digest_chars: int = digest.MAX_DIGEST_CHARS) -> DataFrame:
    """Wall-clock digests of everything available, each summarised and published as a JSON record.

    Digests are cut into shards of at most ``max_digest_chars`` characters. A
    window of the clock that several micro-batches fall into has results for each. Results already written are neither summarised nor published again.
    """
    live_processing_time_digest(spark, records, out, max_digest_chars=max_digest_chars)
    keys = [*jobs.window_keys(max_digest_chars), "batch_id"]
    jobs.summarize_windows(spark, spark.read.parquet(os.path.join(out, "digests")), out, keys, model_factory, max_in_flight)
    run_available(record_writer(spark, os.path.join(out, jobs.SUMMARIES), out, publish))
    return jobs.window_summaries(spark, out, keys)
