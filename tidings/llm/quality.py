"""A quality classifier: logistic regression over hashed word n-grams.

Every word, punctuation run and pair of neighbouring ones is hashed to one of
``2**BITS`` weights; pairs that repeat a word share one. A text's features are their relative frequencies, so a
text of any length is scored by one sparse dot product over all of it. The
weights are learned one document at a time by follow-the-regularised-leader
updates, which keep weights of uninformative n-grams at exactly zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidings.llm.samples import labelled_sample
from tidings.llm.text_blocks import TextBlock, Tokens, map_texts

BITS = 18
TRAINING_ROWS = 4000  # for each label
PASSES = 4
REPEATED = 0  # the slot of all pairs that repeat a word
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.0005, 0.0001


def ngram_slots(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of each token and of each pair it starts; pairs end with their text."""
    shift = np.uint64(64 - BITS)
    spread = np.uint64(0xD6E8FEB86659FD93)
    following = np.roll(tokens.hashes, -1)
    ends = tokens.bounds[1:][tokens.bounds[1:] > tokens.bounds[:-1]] - 1
    following[ends] = 0
    # A word repeated at once, or after one token, makes the same pair whatever the word is.
    again = np.zeros(len(following), bool)
    for gap in (1, 2):
        same = np.zeros(len(following), bool)
        same[gap:] = tokens.hashes[gap:] == tokens.hashes[:-gap]
        for place in range(gap):
            firsts = tokens.bounds[:-1] + place
            same[firsts[firsts < len(same)]] = False
        again |= same
    pairs = (tokens.hashes * np.uint64(3) + following * np.uint64(0x9FB21C651E98DF25)) * spread
    slots = (pairs >> shift).astype(np.int32)
    slots[again & (tokens.kinds == 1)] = REPEATED
    return (tokens.hashes * spread >> shift).astype(np.int32), slots


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text and their relative frequencies; the last slot is the constant term."""
    slots = np.concatenate(ngram_slots(Tokens(TextBlock(pa.array([text])))))
    slots, counts = np.unique(slots, return_counts=True)
    return np.append(slots, 1 << BITS), np.append(counts / max(1, counts.sum()), 0.1)


class FollowTheRegularisedLeader:
    """Per-coordinate online logistic regression with L1 and L2 penalties."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, slots=slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA * 0.01 + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        error = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label
        gradient = error * values
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self.n[slots] = n + gradient**2


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from at most ``rows`` documents of each label.

    The sample is bounded, so one task learns from it, in an order fixed by a
    hash. With no labelled document every weight is zero and every score 0.5.
    """
    def learn(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["place", "text"])
        rows = [(*text_features(text), int(y)) for text, y in zip(sample["text"], sample["label"])]
        model = FollowTheRegularisedLeader((1 << BITS) + 1)
        for _ in range(PASSES):
            for slots, values, y in rows:
                model.learn(slots, values, y)
        return pd.DataFrame({"weights": [model.weights().astype("<f4").tobytes()]})

    sample = labelled_sample(documents, labels, label, rows).withColumn("place", F.xxhash64("key", "label"))
    found = sample.select("text", "label", "place").groupBy().applyInPandas(learn, "weights binary").collect()
    return np.frombuffer(found[0][0], "<f4") if found else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(df: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score``, the likelihood that a text is good (0 to 1).

    Null and empty texts get the constant term's score. An existing ``score``
    column is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(weights)

    def make():
        weights = shared.value

        def run(block: TextBlock) -> list:
            tokens = Tokens(block)
            words, pairs = ngram_slots(tokens)
            total = block.sums(weights[words].astype(float) + weights[pairs], tokens.bounds)
            logit = total / np.maximum(1, 2 * np.diff(tokens.bounds)) + 0.1 * weights[-1]
            return [1 / (1 + np.exp(-np.clip(logit, -35, 35)))]

        return run

    return map_texts(df, text, StructType([StructField("score", DoubleType())]), make)
