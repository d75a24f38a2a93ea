"""The corpus operators applied to a folder of tables, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import bpe, decontamination, language_id, line_dedup, neighbours, quality, secrets, simhash, suffix_dedup, toxicity, whitening
from tidings.llm.samples import fold

ACCEPTED = 0.3
SHINGLE_WORDS, DIFFERING_BITS = 4, 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, held: int):
    return F.coalesce(fold("doc_id", folds) == held, F.lit(False)).alias("held_out")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    trees = language_id.fit_languages(documents.where(fold("doc_id", 3) != 1))
    return language_id.identify_languages(documents.drop("lang"), trees).select("doc_id", _held_out(3, 1), "lang_pred", "score")


def tokenize_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), bpe.read_definition(tokenizer))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.fit_quality(documents, _table(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    return quality.score_quality(documents, weights).select(
        "doc_id", _held_out(5, 0), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels").where(fold("doc_id", 4) != 2))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", _held_out(4, 2), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and whose passages they are."""
    found = decontamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                               _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def _is_kind(number: int):
    return lambda span: span["kind"] == number


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    of_kind = {name: F.filter("spans", _is_kind(k)) for k, name in enumerate(secrets.KINDS)}
    base = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    return found.select("doc_id", *[F.size(of_kind[k]).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(secrets.describe_spans(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.describe_spans(F.col("spans")).alias("spans"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the first document of its group of near-duplicates."""
    grouped = simhash.group_near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"),
                                            SHINGLE_WORDS, DIFFERING_BITS)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    return suffix_dedup.remove_repeated_strings(_table(spark, folder, "documents").select("doc_id", "text")).drop("kept")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened components, one in a row, with the share of variance that they explain."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*[F.lit(float(share)) for share in model.explained] if model else [F.lit(0.0)])
    found = whitening.whiten(vectors, model).select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                                                    F.posexplode("whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                        "whitened", F.get(explained, "place").alias("explained"),
                        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
