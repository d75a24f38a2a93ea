"""Live metrics of the summary step: requests, errors and results, by hour and route.

Each micro-batch summarises the digest versions that are new to it. While its
results are written, Spark observes them: the totals of the micro-batch come from that
same pass, and a listener gets them as soon as it is done. Sums by hour and
route are kept with each micro-batch, so the report adds up small tables and
the model is never asked for the metrics' sake.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import epoch_ms
from tidings.operators.summarize import FAILED, OK, TRUNCATED, apply_policy, failed_calls, reply_slots
from tidings.sources.files import exists
from tidings.sources.tables import stream_table
from tidings.streaming.common import batch_committed, mark_batch_committed, run_available, write_batch_partition

HOUR_MS = 3_600_000
GROUP = ["hour_start_ms", "is_hebrew"]
VERSION = ["digest_id", "version"]
COUNTED = ["requests", "messages", "ok", "truncated", "failed", "calls", "errors", "latency_ms"]


def request_results(versions: DataFrame, replies: DataFrame) -> DataFrame:
    """What became of each request: one row for each row of ``versions``, with 0 or 1 for every status."""
    done = apply_policy(versions.join(reply_slots(replies), "digest_id", "left"))
    hour = epoch_ms(F.col("written_at"))
    return done.select(
        "digest_id", F.col("batch_id").alias("version"), (hour - F.pmod(hour, F.lit(HOUR_MS))).alias("hour_start_ms"), "is_hebrew",
        F.lit(1).cast("long").alias("requests"), F.col("message_count").alias("messages"),
        *[(F.col("status") == status).cast("long").alias(status) for status in (OK, TRUNCATED, FAILED)],
        F.col("attempts").cast("long").alias("calls"), failed_calls().cast("long").alias("errors"), "latency_ms")


def _sums() -> list[Column]:
    return [F.sum(name).cast("long").alias(name) for name in COUNTED]


def summary_metrics_job(spark: SparkSession, folder: str, replies: DataFrame, out: str, max_files_per_trigger: int | None = None,
                        report: Callable[[int, dict], None] | None = None) -> DataFrame:
    """Stream the digest log through the summary step; return the metrics of everything so far.

    Every version of a digest is one request, however often the log repeats
    it. ``report`` is called after each micro-batch with its number and totals.
    """
    results, metrics = os.path.join(out, "results"), os.path.join(out, "metrics")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out, batch_id):
            return
        versions = batch.dropDuplicates(["digest_id", "batch_id"])
        if exists(spark, results):
            known = spark.read.parquet(results).where(F.col("batch_id") < batch_id).select("digest_id", F.col("version").alias("batch_id"))
            versions = versions.join(known, ["digest_id", "batch_id"], "left_anti")
        observed = Observation(f"summaries of micro-batch {batch_id}")
        write_batch_partition(request_results(versions, replies).observe(observed, *_sums()), results, batch_id)
        written = spark.read.parquet(results).where(F.col("batch_id") == batch_id)
        write_batch_partition(written.groupBy(*GROUP).agg(*_sums()), metrics, batch_id)
        mark_batch_committed(spark, out, batch_id)
        if report is not None:
            report(batch_id, {name: total or 0 for name, total in observed.get.items()})

    digests = stream_table(spark, folder, "digests", max_files_per_trigger)
    run_available(digests.writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(out, "checkpoint")))
    if not exists(spark, metrics):
        return spark.createDataFrame([], "hour_start_ms long, is_hebrew boolean, " + ", ".join(f"{name} long" for name in COUNTED))
    return spark.read.parquet(metrics).groupBy(*GROUP).agg(*_sums())
