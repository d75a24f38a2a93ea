"""Model calls in slices, each saved before the next one starts.

Calls are slow and cost money, so finished ones must outlive the job that made
them. The digests to summarise are written down once and then worked off in
slices of bounded size. A job that is stopped has lost one slice at most: the
next run finds all others in the result table and leaves them out.
"""

from __future__ import annotations

import os
import time
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.files import next_snapshot, remove_own_folder

# A hundred calls in flight work off so many ten-second calls in about four minutes.
SLICE_ROWS = 2500
# Slices that take less than this are followed by larger ones.
SLICE_SECONDS = 120


def save_in_slices(spark: SparkSession, todo: DataFrame, table: str, answer: Callable[[DataFrame], DataFrame],
                   rows: int | None = None) -> None:
    """Append ``answer(slice)`` to ``table`` for every slice of ``todo``, one after the other.

    Slices have about ``rows`` rows. If none are given, the first has ``SLICE_ROWS``, and the size doubles while
    slices take less than ``SLICE_SECONDS``: a stopped job loses some minutes of calls, and a fast model
    does not wait at the end of thousands of slices.
    """
    size = rows or SLICE_ROWS
    stored = next_snapshot(spark, os.path.join(os.path.dirname(table), "pending"))
    todo.write.option("maxRecordsPerFile", size).mode("errorifexists").parquet(stored)
    pending = spark.read.parquet(stored)
    files = pending.groupBy(F.col("_metadata.file_path").alias("file")).count().orderBy("file").collect()
    if not files:
        answer(pending).write.mode("append").parquet(table)
    while files:
        held = list(accumulate(file["count"] for file in files))
        taken = max(1, bisect_right(held, size))
        part = spark.read.schema(pending.schema).parquet(*[file["file"] for file in files[:taken]])
        start = time.monotonic()
        answer(part).write.mode("append").parquet(table)
        files = files[taken:]
        if rows is None and time.monotonic() - start < SLICE_SECONDS:
            size *= 2
    remove_own_folder(spark, stored)
