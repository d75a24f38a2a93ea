"""Small file-system queries through Hadoop's FileSystem, for any cluster store."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a manifest) atomically enough for markers."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def snapshots(spark: SparkSession, target: str, committed_only: bool = True) -> list[int]:
    """Version numbers of the ``v=N`` snapshot folders under ``target``."""
    versions = []
    for name in child_dirs(spark, target):
        if name.startswith("v=") and (not committed_only or exists(spark, os.path.join(target, name, "_SUCCESS"))):
            versions.append(int(name[2:]))
    return sorted(versions)


def next_snapshot(spark: SparkSession, target: str) -> str:
    """Folder of a new snapshot of ``target``, numbered above every existing one.

    A snapshot left half written by a failed run is never overwritten, only
    superseded; nothing a job wrote before is deleted.
    """
    every = snapshots(spark, target, committed_only=False)
    return os.path.join(target, f"v={(every[-1] + 1) if every else 0}")


def latest_snapshot(spark: SparkSession, target: str) -> str:
    """Folder of the last committed snapshot of ``target``."""
    versions = snapshots(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return os.path.join(target, f"v={versions[-1]}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of working data that the caller has written in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
