"""Toxicity scores from gradient-boosted trees over a few dense text features.

The lexicon is learned: words, and beginnings of words for inflected forms,
that labelled toxic texts use far more often than others. A text's features are its lexicon densities, how often a
second-person word stands near a lexicon word, and its rates of capitals,
punctuation and obfuscated spellings, all taken over the whole text. Isotonic
regression on documents the trees have not seen turns their output into a
likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidings.llm.samples import labelled_sample
from tidings.llm.text_blocks import TextBlock, Tokens, map_texts

TRAINING_ROWS = 3000  # for each label
MIN_EVIDENCE = 3.3  # standard errors by which a lexicon word's log-odds exceed zero
MIN_ODDS = 2.0  # log-odds of a lexicon word at least
BEGINNINGS = (4, 6)  # letters of the word beginnings that the lexicon may hold
NEAR = 5  # words between a lexicon word and a second-person word

SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu",
                 "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "usted", "ustedes", "vosotros", "vuestro"]

#: Digits and signs that stand for letters in obfuscated words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_ALIKE = np.arange(256, dtype=np.uint8)
_ALIKE[[ord(c) for c in LOOKALIKES]] = [ord(c) for c in LOOKALIKES.values()]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

FEATURES = "__toxicity_features__"


@dataclass
class ToxicityModel:
    """The lexicon as word hashes with weights, the trees and the calibration; or only a constant."""

    words: np.ndarray
    weights: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0


def word_hash(word: str) -> int:
    """Hash of a single word, as it counts in a text with look-alikes replaced."""
    hashes = Tokens(TextBlock(pa.array([word])), _ALIKE).hashes
    return int(hashes[0]) if len(hashes) == 1 else 0


def _beginnings(words: Column, size: int) -> Column:
    """``size`` plain letters and a star for every longer word that starts with them."""
    longer = F.filter(words, lambda w: w.rlike(f"^[a-z0-9]{{{size}}}."))
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))


def learn_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-odds of the words and word beginnings that mark texts labelled 1.

    Hashes of beginnings have their last bit flipped to tell them from words.
    Counts are of distinct texts, so copies of one text weigh no more than it.
    """
    texts = sample.select("text", "label").dropDuplicates(["text"])
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    letters = F.translate(F.lower("text"), "".join(LOOKALIKES), "".join(LOOKALIKES.values()))
    words = F.filter(F.split(letters, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    stems = [_beginnings(words, n) for n in BEGINNINGS]
    counts = (texts.select("label", F.explode(F.array_distinct(F.concat(words, *stems))).alias("word"))
              .groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")))
    odds = F.log((F.col("a") + 0.5) / (toxic - F.col("a") + 0.5)) - F.log((F.col("b") + 0.5) / (clean - F.col("b") + 0.5))
    error = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    found = (counts.select("word", odds.alias("odds"), (odds / error).alias("evidence"))
             .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("odds") >= MIN_ODDS)).collect())
    weights = {word_hash(r["word"].rstrip("*")) ^ r["word"].endswith("*"): r["odds"] for r in found}
    words = np.array(sorted(weights), np.uint64)
    return words, np.array([weights[int(w)] for w in words])


def add_features(df: DataFrame, words: np.ndarray, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add the dense features of each text as an array column."""
    shared = df.sparkSession.sparkContext.broadcast((words, weights))

    def make():
        words, weights = shared.value
        words = np.append(words, np.uint64(2**64 - 1))
        weights = np.append(weights, 0.0)
        second = np.array(sorted(word_hash(w) for w in SECOND_PERSON), np.uint64)

        def run(block: TextBlock) -> list:
            tokens = Tokens(block, _ALIKE)
            weight = np.zeros(len(tokens.hashes))
            for hashes in (tokens.hashes, *(tokens.beginnings(n) ^ np.uint64(1) for n in BEGINNINGS)):
                place = np.searchsorted(words[:-1], hashes)
                weight = np.maximum(weight, np.where(words[place] == hashes, weights[place], 0))
            hit = weight > 0
            persons = np.flatnonzero(np.isin(tokens.hashes, second))
            around = np.full(len(persons) + 2, -10**9)
            around[1:-1], around[-1] = persons, 2**60
            hits = np.flatnonzero(hit)
            after = np.searchsorted(persons, hits)
            near = np.zeros(len(hit))
            near[hits] = np.minimum(hits - around[after], around[after + 1] - hits) <= NEAR
            data = block.data
            letter = _LETTER[data]
            capital = (data >= 65) & (data <= 90)
            sign = (data > 32) & (data < 127) & ~letter & ((data < 48) | (data > 57))
            inside = np.zeros(len(data), bool)
            inside[1:-1] = ~letter[1:-1] & letter[:-2] & letter[2:] & (data[1:-1] > 32) & (data[1:-1] != 39) & (data[1:-1] != 45)
            by_word = block.sums(np.stack([hit, weight, near], 1).astype(float), tokens.bounds)
            by_byte = block.sums(np.stack([letter, capital, sign, inside, data == 33], 1).astype(np.float32), block.bounds)
            n = np.maximum(1, np.diff(tokens.bounds))[:, None]
            size = np.maximum(1, np.diff(block.bounds))[:, None]
            table = np.hstack([by_word / n, np.log1p(by_word[:, :1]), by_byte[:, 1:2] / np.maximum(1, by_byte[:, :1]),
                               by_byte[:, 2:4] / size, by_byte[:, 4:] / size])
            return [pa.array(list(table), pa.list_(pa.float64()))]

        return run

    return map_texts(df, text, StructType([StructField(FEATURES, ArrayType(DoubleType()))]), make)


def _raw(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(df.withColumn("__toxicity_vector__", array_to_vector(FEATURES)))
    return (scored.withColumn("__toxicity_raw__", vector_to_array("__toxicity_probability__")[1])
            .drop("__toxicity_vector__", "__toxicity_margin__", "__toxicity_probability__", "__toxicity_class__", FEATURES))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model learned from at most ``rows`` documents of each label.

    With only one label present every score is that label; with none, 0.
    """
    sample = labelled_sample(documents, labels, label, rows).repartition(4, "key").checkpoint()
    present = {int(r["label"]) for r in sample.select("label").distinct().collect()}
    if present != {0, 1}:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), None, None, float(max(present, default=0)))
    held = F.pmod(F.xxhash64("key", F.lit("calibration")), F.lit(10)) < 4
    words, weights = learn_lexicon(sample.where(~held))
    table = add_features(sample.withColumn("held", held), words, weights).drop("text").checkpoint()
    trees = (GBTClassifier(featuresCol="__toxicity_vector__", labelCol="label", predictionCol="__toxicity_class__",
                           maxIter=12, maxDepth=3, stepSize=0.3, seed=1)
             .setRawPredictionCol("__toxicity_margin__").setProbabilityCol("__toxicity_probability__")
             .fit(table.where(~F.col("held")).withColumn("__toxicity_vector__", array_to_vector(FEATURES))))
    seen = table.where("held")
    if seen.select("label").distinct().count() < 2:
        seen = table
    calibration = IsotonicRegression(featuresCol="__toxicity_raw__", labelCol="label", predictionCol="score").fit(_raw(seen, trees))
    return ToxicityModel(words, weights, trees, calibration)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the likelihood that a text is toxic (0 to 1).

    Null and empty texts are scored as texts without any word. An existing
    ``score`` column is replaced.
    """
    if model.trees is None:
        return df.withColumn("score", F.lit(model.constant))
    scored = _raw(add_features(df.drop("score"), model.words, model.weights, text), model.trees)
    return model.calibration.transform(scored).drop("__toxicity_raw__")
