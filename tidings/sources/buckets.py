"""Tables kept in buckets of neighbouring keys, so that a merge rewrites only the buckets it touches.

Every merge writes a snapshot ``v=N`` with new copies of the touched buckets
alone. The table is the newest committed copy of each bucket: a failed merge
changes nothing, and no folder is read and written at the same time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.sources.files import child_dirs, next_snapshot, snapshots


def _bucket(key: str, width: int) -> Column:
    return F.coalesce(F.floor(F.col(key) / width), F.lit(0)).alias("bucket")


def _newest_copies(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of each bucket's newest committed copy, by the bucket's name."""
    found = {}
    for version in snapshots(spark, target):
        folder = os.path.join(target, f"v={version}")
        found |= {name: os.path.join(folder, name) for name in child_dirs(spark, folder) if name.startswith("bucket=")}
    return found


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The whole table; empty if nothing was ever merged."""
    return _read(spark, list(_newest_copies(spark, target).values()), schema)


def write_buckets(spark: SparkSession, rows: DataFrame, target: str, key: str, width: int) -> None:
    """Replace the buckets that ``rows`` fall into by ``rows``."""
    # Neighbouring keys share a task, so each task writes files for few buckets.
    (rows.repartitionByRange(key).withColumn("bucket", _bucket(key, width))
     .write.mode("errorifexists").partitionBy("bucket").parquet(next_snapshot(spark, target)))


def merge_buckets(spark: SparkSession, changes: DataFrame, target: str, schema: StructType, key: str, width: int,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the buckets that ``changes`` touch by what ``merge`` makes of their stored rows.

    A bucket holds ``width`` consecutive values of the integer column ``key``
    (null counts as 0). ``merge`` must keep rows in their bucket and leave none empty. Only bucket
    numbers are collected.
    """
    stored = _newest_copies(spark, target)
    if stored:
        touched = {f"bucket={row.bucket}" for row in changes.select(_bucket(key, width)).distinct().collect()}
        stored = {name: folder for name, folder in stored.items() if name in touched}
    write_buckets(spark, merge(_read(spark, list(stored.values()), schema)), target, key, width)
