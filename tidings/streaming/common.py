"""Shared pieces of the streaming jobs: triggers, sinks and commit marks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.sources.files import exists, write_text


def run_available(writer) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", mode: str = "append"):
    """A checkpointed file sink: its metadata log makes the output exactly-once."""
    return (df.writeStream.format(fmt).outputMode(mode)
            .option("checkpointLocation", checkpoint).option("path", path))


def batch_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    """Whether every output of micro-batch ``batch_id`` was written and marked."""
    return exists(spark, os.path.join(out, "commits", f"batch_id={batch_id}"))


def mark_batch_committed(spark: SparkSession, out: str, batch_id: int) -> None:
    write_text(spark, os.path.join(out, "commits", f"batch_id={batch_id}"), "")


def write_batch_partition(df: DataFrame, path: str, batch_id: int, *more_partitions: str) -> None:
    """Write a micro-batch's rows under ``batch_id=N`` of ``path``.

    Called only for batches not yet marked committed: when a batch runs
    again after a failure, this replaces what its own failed attempt left in
    that partition and touches no other batch.
    """
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*more_partitions, "batch_id").parquet(path))
