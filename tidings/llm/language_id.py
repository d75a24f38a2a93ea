"""Language identification by prediction with partial matching.

For every language, a tree of byte contexts (the up to three preceding bytes)
holds how often each byte followed. A byte's code length comes from the
longest known context; bytes never seen there escape to the next shorter
context, where those already ruled out are excluded. After training the
statistics are frozen. A text's language is the one that encodes the whole text
in the fewest bits. All bytes and contexts of the training texts are kept; each
distinct run of four bytes in a block of texts is looked up once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidings.llm.text_blocks import _LOWER, TextBlock, map_texts

TRAINING_ROWS = 400  # for each language
LONGEST = 3  # bytes of context
SPACE = 32
UNKNOWN = "und"

FIELDS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def _before(values: np.ndarray, starts: np.ndarray, filler: int) -> np.ndarray:
    """The value before each position; ``filler`` where a text starts."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts] = filler
    return out


@dataclass
class Counts:
    """Contexts of one length: what followed them, for each language."""

    runs: np.ndarray  # context and next byte as one number, ascending
    seen: np.ndarray  # run, language -> occurrences
    contexts: np.ndarray  # ascending
    total: np.ndarray  # context, language -> occurrences
    kinds: np.ndarray  # context, language -> different bytes that followed
    left: np.ndarray  # context, language -> what the shorter context gives to all other bytes


def _find(keys: np.ndarray, wanted: np.ndarray, *tables: np.ndarray) -> list[np.ndarray]:
    """Rows of each table that belong to the ``wanted`` keys; zeros for unknown ones."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = (keys[place] == wanted)[:, None]
    return [values.take(place, axis=0) * known for values in tables]


def _last(runs: np.ndarray, size: int) -> np.ndarray:
    return runs & (1 << 8 * size) - 1


@dataclass
class ContextTrees:
    """Frozen statistics of all languages, shortest contexts first."""

    languages: list[str]
    levels: list[Counts]

    def shares(self, runs: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each run of four after the others, in each language."""
        share = np.full((len(runs), len(self.languages)), 1 / 256)
        for size, level in enumerate(self.levels):
            seen, = _find(level.runs, _last(runs, size + 1), level.seen)
            total, kinds, left = _find(level.contexts, _last(runs >> 8, size), level.total, level.kinds, level.left)
            # Where nothing is left for other bytes, none can follow, and seen ones need no room for an escape.
            escape = np.where(left > 0, kinds, 0)
            whole = np.maximum(total + escape, 1)
            share = np.where(total == 0, share, np.where(seen > 0, seen, escape * share / np.where(left > 0, left, 1)) / whole)
        return share

    def lengths(self, block: TextBlock) -> np.ndarray:
        """Bits that each language needs for each text."""
        data = _LOWER[block.data].astype(np.uint32)  # as wide as four bytes
        starts = block.bounds[:-1][block.bounds[:-1] < len(data)]
        runs, before = data, data
        for place in range(1, LONGEST + 1):
            before = _before(before, starts, SPACE)
            runs = runs | before << 8 * place
        # Hashing finds the distinct runs in one pass, without sorting all of them.
        found = pa.array(runs).dictionary_encode()
        bits = -np.log2(np.maximum(self.shares(found.dictionary.to_numpy().astype(np.int64)), 1e-30))
        return block.sums(bits.take(found.indices.to_numpy(), axis=0), block.bounds)


def count_bytes(sample: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in each language: (lang, gram, n)."""
    def run(batches):
        for batch in batches:
            for lang, text in zip(*[c.to_pylist() for c in batch.columns]):
                data = _LOWER[np.frombuffer(b"   " + text.encode(), np.uint8)].astype(np.int64)
                grams, n = np.unique(((data[:-3] << 8 | data[1:-2]) << 8 | data[2:-1]) << 8 | data[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    return (sample.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def build_trees(rows: list[tuple[str, int, int]]) -> ContextTrees:
    """Trees from counts of (language, four bytes)."""
    trees = ContextTrees(sorted({lang for lang, _, _ in rows}), [])
    number = {lang: i for i, lang in enumerate(trees.languages)}
    langs, grams, n = (np.array(column, np.int64) for column in zip(*[(number[lang], gram, n) for lang, gram, n in rows]))
    for size in range(LONGEST + 1):
        runs, place = np.unique(_last(grams, size + 1), return_inverse=True)
        seen = np.zeros((len(runs), len(number)))
        np.add.at(seen, (place, langs), n)
        contexts, owner = np.unique(runs >> 8, return_inverse=True)
        total, kinds, taken = (np.zeros((len(contexts), len(number))) for _ in range(3))
        np.add.at(total, owner, seen)
        np.add.at(kinds, owner, seen > 0)
        # So far the trees know shorter contexts only.
        np.add.at(taken, owner, np.where(seen > 0, trees.shares(runs), 0))
        trees.levels.append(Counts(runs, seen, contexts, total, kinds, np.where(1 - taken > 1e-9, 1 - taken, 0)))
    return trees


def fit_languages(documents: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id") -> ContextTrees | None:
    """Context trees from at most ``rows`` documents of each language; None if there are none.

    Rows with a null text or language teach nothing. The sample is chosen by
    a hash of the key, and only its byte counts reach the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col(key).alias("key"), "lang")
    chosen = labelled.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).select("key", "lang").distinct()
    texts = documents.where("text IS NOT NULL").select(F.col(key).alias("key"), "text", "lang")
    found = count_bytes(texts.join(F.broadcast(chosen), ["key", "lang"])).collect()
    return build_trees([tuple(r) for r in sorted(found)]) if found else None


def identify_languages(df: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the best language's likelihood.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there are no trees. Ties go to the first language by name.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def make():
        trees = shared.value

        def run(block: TextBlock) -> list:
            if trees is None:
                return [[UNKNOWN] * len(block), np.zeros(len(block))]
            lengths = trees.lengths(block)
            best = lengths.argmin(axis=1)
            shares = np.exp2(np.clip(lengths.min(axis=1, keepdims=True) - lengths, -1000, 0))
            return [[trees.languages[i] for i in best], 1 / shares.sum(axis=1)]

        return run

    lettered = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    scored = map_texts(df.withColumn("__lettered__", lettered), text, FIELDS, make)
    return (scored.withColumn("lang_pred", F.when(F.col("__lettered__"), F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(F.col("lang_pred") == UNKNOWN, 0.0).otherwise(F.col("score"))).drop("__lettered__"))
