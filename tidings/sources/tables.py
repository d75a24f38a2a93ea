"""Reading the job's tables, in batch and as streams, always with declared schemas.

A table named ``name`` in a folder is ``<folder>/<name>.parquet``, a file or a
directory of Parquet files. Batch reads prune columns and push filters into
the Parquet scan. Stream reads watch the table's own directory, or else the
folder's files of that name, because a file stream cannot point at a single file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidings.schemas import TABLES
from tidings.sources.files import is_folder


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Streaming read of one table in ``folder``, a single file or a folder of part files.

    Files already present are read first (the stream starts from the earliest
    record); files added later are picked up by later micro-batches.
    """
    path = table_path(folder, name)
    parts = is_folder(spark, path)
    reader = spark.readStream.schema(TABLES[name])
    if not parts:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(path if parts else folder)
