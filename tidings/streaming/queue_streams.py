"""Streams over the queue and the digest log: pass-through reading and publishing."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.wire import encode_record
from tidings.sources.files import exists, make_dirs, write_text
from tidings.sources.queue import subscribe_files
from tidings.sources.tables import stream_table
from tidings.streaming.common import file_sink, run_available


def land_records(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Append every record of a queue stream, unchanged, to a folder under a checkpoint.

    Returns the landed records read back: each input row exactly once, for
    any micro-batch split and across restarts.
    """
    table, checkpoint = os.path.join(out, "records"), os.path.join(out, "checkpoint")
    run_available(file_sink(records, table, checkpoint))
    return spark.read.parquet(table)


def read_wire_stream(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None,
                     **reader_options: str) -> DataFrame:
    """Subscribe to the record files in ``folder`` from the earliest and land them all."""
    records = subscribe_files(spark, folder, max_files_per_trigger=max_files_per_trigger, **reader_options)
    return land_records(spark, records, out)


def encoded_digests(digests: DataFrame) -> DataFrame:
    """The JSON record of each digest row, as the single ``value`` column a topic carries."""
    value = encode_record(F.col("text"), F.col("date"), F.col("chat_id"), F.col("is_hebrew"),
                          F.col("message_count"))
    return digests.select(value.alias("value"))


def sink_digest_stream(spark: SparkSession, folder: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the digest log, encode each row and append it to a text folder, one record per line.

    Encoded records never hold a raw line break (JSON escapes it), so the
    folder reads back one record per line. For a topic, pass the same
    encoded stream to :func:`tidings.sources.queue.publish_stream`.
    """
    digests = stream_table(spark, folder, "digests", max_files_per_trigger)
    sink_path, checkpoint = os.path.join(out, "records"), os.path.join(out, "checkpoint")
    run_available(file_sink(encoded_digests(digests), sink_path, checkpoint, fmt="text"))
    return spark.read.text(sink_path)


@dataclass
class Outbox:
    """A topic to publish to that can also be asked what it holds.

    A batch that failed half-way is sent again by Spark, though part of it may
    have arrived. With an outbox as ``publish``, such a batch sends only what is missing.
    ``send`` writes a table with the columns ``key`` and ``value``; the key tells the
    batch. ``delivered`` reads these columns back.
    """

    send: Callable[[DataFrame], None]
    delivered: Callable[[SparkSession], DataFrame]

    def publish(self, records: DataFrame, attempts: str, batch_id: int) -> None:
        """Send the records of one batch, each once, however often the batch runs; ``attempts`` is a folder for notes."""
        spark, attempt = records.sparkSession, os.path.join(attempts, str(batch_id))
        key = F.lit(f"{os.path.basename(os.path.dirname(attempts))}-{batch_id}")
        records = records.select(key.alias("key"), "value")
        if exists(spark, attempt):
            records = records.exceptAll(self.delivered(spark).where(F.col("key").cast("string") == key).select(
                F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")))
        else:
            write_text(spark, attempt, "")
        self.send(records)


def record_writer(spark: SparkSession, table: str, out: str, publish: Callable[[DataFrame], None] | Outbox | None = None):
    """Writer that sends every JSON record added to ``table`` on, once, under a checkpoint.

    The records are the table's ``value`` column, nulls left out. They are
    appended to the text folder ``out/records``, which holds nothing else, or
    handed to ``publish``. After a failure a plain function gets the whole batch again,
    an :class:`Outbox` only the records that have not arrived.
    """
    make_dirs(spark, table)
    records = spark.readStream.schema("value string").parquet(table).filter(F.col("value").isNotNull())
    checkpoint = os.path.join(out, "checkpoints", "records")
    if publish is None:
        return file_sink(records, os.path.join(out, "records"), checkpoint, fmt="text")

    def send(batch: DataFrame, batch_id: int) -> None:
        if isinstance(publish, Outbox):
            publish.publish(batch, os.path.join(out, "attempts"), batch_id)
        else:
            publish(batch)

    return records.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
