"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """Texts of at most ``rows`` documents labelled 0 and as many labelled 1: (key, label, text).

    ``labels`` holds ``key`` and ``label``; rows with a null in either are
    left out, and of repeated keys one label and one text count. Documents are
    chosen by a hash of their key, so every run picks the same ones. Every task
    passes on ``rows`` keys at most, and the chosen ones are broadcast.
    """
    labelled = (labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
                .groupBy("key").agg(F.max("label").alias("label")))
    zeros, ones = [labelled.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(rows) for value in (0, 1)]
    texts = documents.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(zeros.unionByName(ones)), "key").groupBy("key", "label").agg(F.min("text").alias("text"))
