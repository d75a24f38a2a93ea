"""Turns a folder of raw documents into tokenized training text, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents it keeps. Stages are written to
the shared checkpoint folder and read again, so a lost executor or a restart
costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import bpe, decontamination, line_dedup, quality, queries, simhash
from tidings.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the folder's labelled documents.

    A column named ``score`` that the documents already have keeps its values.
    """
    weights = quality.fit_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score_quality(docs.withColumnRenamed("score", "__score__"), weights)
    return scored.where(F.col("score") >= queries.ACCEPTED).drop("score").withColumnRenamed("__score__", "score").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shorten documents by the passages of several lines that occur earlier in the corpus; ``n_chars``, if there, follows."""
    shortened = line_dedup.remove_repeated_passages(docs.withColumnRenamed("removed_lines", "__removed_lines__"))
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return shortened.drop("removed_lines").withColumnRenamed("__removed_lines__", "removed_lines").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash.keep_first_of_groups(docs, queries.SHINGLE_WORDS, queries.DIFFERING_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids and the text they decode to."""
    return bpe.encode_texts(docs, bpe.read_definition())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; return the tokenized documents."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
