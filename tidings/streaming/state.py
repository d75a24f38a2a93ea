"""Small keyed tables that a stream carries from one micro-batch to the next.

Each micro-batch writes the rows it changed; every ``FULL_EVERY`` micro-batches
it writes all rows instead. Reading starts at the last full copy, so it costs the
number of keys, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.files import exists
from tidings.streaming.common import write_batch_partition

FULL_EVERY = 50


def _latest(rows: DataFrame, key: str) -> DataFrame:
    others = [c for c in rows.columns if c not in (key, "batch_id")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), "batch_id").alias("_row")).select(key, *[f"_row.{c}" for c in others])


def read_state(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows, one for each key (the first column), as micro-batch ``batch_id`` finds them."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    full = max(0, batch_id - 1) // FULL_EVERY * FULL_EVERY
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(path).where(F.col("batch_id").between(full, batch_id - 1))
    return _latest(rows, rows.columns[0])


def write_state(changed: DataFrame, path: str, schema: str, batch_id: int) -> None:
    """Store the rows that micro-batch ``batch_id`` changed."""
    key = changed.columns[0]
    if batch_id and batch_id % FULL_EVERY == 0:
        before = read_state(changed.sparkSession, path, schema, batch_id)
        changed = before.join(changed.select(key), key, "left_anti").unionByName(changed)
    write_batch_partition(changed, path, batch_id)
