"""Streams whose results always equal their batch form, in whatever order the input arrives.

Each micro-batch lands its rows in a table. The groups that it touches (a
window, a chat, an account) are then computed anew from everything landed for
them, by the same operator that a backfill uses, and replace their earlier
results. No watermark discards late rows, and input added after a finished run
is taken up like any other.

Landed rows are partitioned, so that refreshing a group reads its own
partition only: windows by day, other groups by a hash of their key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import utc_day_of_ms
from tidings.sources.files import exists
from tidings.streaming.common import batch_committed, mark_batch_committed, run_available, write_batch_partition

KEY_PARTITIONS = 32


def day_partition(window_start_ms: Column) -> Column:
    """Partition of a window: its UTC day."""
    return utc_day_of_ms(window_start_ms).cast("string")


def key_partition(key: Column) -> Column:
    """Partition of any other group."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_PARTITIONS)).cast("string")


def refresh_groups(spark: SparkSession, source: DataFrame, out: str, group: str, key: Column, partition: Callable[[Column], Column],
                   compute: Callable[[DataFrame], DataFrame], watch: Callable[[DataFrame], None] | None = None) -> DataFrame | None:
    """Process everything available in ``source`` and return the current results of all groups.

    ``key`` gives a row's group; ``compute`` turns all rows of some groups into
    results that hold the group in the column ``group``. Both see the source's
    columns. ``watch`` receives the results that a micro-batch refreshed. A
    micro-batch that runs again after a failure replaces only what it had
    written itself. None if nothing has ever arrived.
    """
    landed, results, touched = (os.path.join(out, name) for name in ("landed", "results", "touched"))

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, out, batch_id):
            return
        rows = batch.withColumn("_group", key).withColumn("_part", partition(F.col("_group")))
        write_batch_partition(rows.hint("rebalance", "_part"), landed, batch_id, "_part")
        known = spark.read.parquet(landed).filter(F.col("batch_id") <= batch_id)
        changed = known.filter(F.col("batch_id") == batch_id).select("_part", "_group").distinct()
        write_batch_partition(changed.select("_group"), touched, batch_id)
        # The micro-batch's own rows are all affected; only earlier ones have to be looked up.
        own = known.filter((F.col("batch_id") == batch_id) & F.col("_part").isNotNull() & F.col("_group").isNotNull())
        affected = own.select(*batch.columns)
        if exists(spark, os.path.join(out, "commits")):
            earlier = known.filter(F.col("batch_id") < batch_id).join(changed, ["_part", "_group"], "left_semi")
            affected = affected.unionByName(earlier.select(*batch.columns))
        write_batch_partition(compute(affected), results, batch_id)
        mark_batch_committed(spark, out, batch_id)
        if watch is not None:
            watch(spark.read.parquet(results).filter(F.col("batch_id") == batch_id).drop("batch_id"))

    run_available(source.writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(out, "checkpoint")))
    if not exists(spark, results):
        return None
    latest = spark.read.parquet(touched).groupBy(F.col("_group").alias(group)).agg(F.max("batch_id").alias("batch_id"))
    found = spark.read.parquet(results)
    return found.join(latest, [group, "batch_id"], "left_semi").drop("batch_id")
