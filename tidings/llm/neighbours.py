"""Approximate nearest neighbours by cosine, through cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform act like a random
rotation; a vector's bucket is the signed axis nearest to its rotated form.
Every row is stored in one bucket of each table. A query looks into the
buckets of its ``probes`` nearest axes, where each bucket's candidates are
scored exactly in blocks of bounded size and only the best ones leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 8
PROBES = 16
BLOCK_ROWS = 50_000  # rows or queries of a bucket that one task scores at a time
BLOCK_PAIRS = 4_000_000  # pairs of a query and a row that are compared at a time
SEED = 11


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows, padded to a power of two."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    rotated = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng([SEED, table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        rotated = rotated * flips
        half = 1
        while half < size:
            pairs = rotated.reshape(len(rotated), -1, 2, half)
            rotated = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rotated), size)
            half *= 2
        rotated /= np.sqrt(size)
    return rotated


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """Numbers of the ``count`` signed axes nearest to each rotated vector, nearest first."""
    rotated = rotate(vectors, table)
    axes = np.hstack([rotated, -rotated])
    if count == 1:
        return axes.argmax(axis=1)[:, None]
    return np.argsort(-axes, axis=1, kind="stable")[:, :count]


def _unpack(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, size, vector packed as doubles) of every row with a finite vector other than zero."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            arrays = [np.asarray(v, "<f8") for v in batch["vector"]]
            good = [bool(np.isfinite(a).all() and a.any()) for a in arrays]
            yield pd.DataFrame({"id": batch["id"][good], "size": [len(a) for a, g in zip(arrays, good) if g],
                                "vector": [a.tobytes() for a, g in zip(arrays, good) if g]})

    present = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    present = present.where("id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    return present.mapInPandas(run, "id long, size int, vector binary")


def add_buckets(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row for each table and each of the ``probes`` nearest axes of a vector."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("size", sort=False):
                values = _unpack(rows["vector"])
                for table in range(tables):
                    axes = nearest_axes(values, table, probes)
                    out = rows.loc[rows.index.repeat(axes.shape[1])].copy()
                    out["bucket"] = (axes * tables + table).ravel().astype(np.int32)
                    yield out

    return vectors.mapInPandas(run, "id long, size int, vector binary, bucket int")


def _reached(scores: np.ndarray, count: int) -> np.ndarray:
    """For each row of ``scores`` a value that at least ``count`` of its entries reach, seldom many more."""
    lanes = max(256, 4 * count)
    deep = scores.shape[1] // lanes
    if deep > 1:
        scores = scores[:, :deep * lanes].reshape(len(scores), deep, lanes).max(axis=1)
    if count > scores.shape[1]:
        return np.full(len(scores), -np.inf, scores.dtype)
    return np.partition(scores, -count, axis=1)[:, -count]


def best_matches(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` rows of largest cosine for each query, ties to smaller ids; a query's own id is left out.

    Products in single precision rule out most rows, many queries at a time.
    What may still be among the best is scored in double precision.
    """
    lengths, query_lengths = (np.sqrt((v * v).sum(axis=1)) for v in (rows, queries))
    rough_rows, rough_queries = ((v / n[:, None]).astype("f4") for v, n in ((rows, lengths), (queries, query_lengths)))
    slack = np.float32((rows.shape[1] + 8) * 2.0 ** -22)  # more than single precision can be off
    by_id = np.argsort(row_ids, kind="stable")
    own = [np.searchsorted(row_ids, ids, side, sorter=by_id) for side in ("left", "right")]
    step = max(1, BLOCK_PAIRS // len(rows))
    found = []
    for start in range(0, len(queries), step):
        rough = rough_queries[start:start + step] @ rough_rows.T
        first, last = (side[start:start + step] for side in own)
        for query in np.flatnonzero(last > first):
            rough[query, by_id[first[query]:last[query]]] = -np.inf
        least = np.maximum(_reached(rough, count) - slack, np.float32(-2.0))
        query, row = np.divmod(np.flatnonzero(rough >= least[:, None]), len(rows))
        query += start
        # Summed in one order for every pair, so that equal vectors score alike wherever they stand.
        score = np.concatenate([(rows[r] * queries[q]).sum(axis=1) / (lengths[r] * query_lengths[q]) for q, r in (
            (query[at:at + BLOCK_ROWS], row[at:at + BLOCK_ROWS]) for at in range(0, max(1, len(row)), BLOCK_ROWS))])
        order = np.lexsort((row_ids[row], -score, query))
        place = np.arange(len(order)) - np.searchsorted(query, query)
        best = order[place < count]
        found.append(pd.DataFrame({"query_id": ids[query[best]], "vec_id": row_ids[row[best]], "score": score[best]}))
    return pd.concat(found)


def _score_buckets(rows: DataFrame, probes: DataFrame, count: int) -> DataFrame:
    """Best matches in every bucket that a query looks into; large buckets are scored in blocks of rows and of queries."""
    bucket = ["size", "bucket"]
    sizes = [df.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
             for df, name in ((rows, "row_blocks"), (probes, "query_blocks"))]
    both = F.broadcast(sizes[0].join(sizes[1], bucket))  # a few rows for each axis

    def in_blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        placed = df.join(both, bucket).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_blocks", "query_blocks")

    rows, probes = in_blocks(rows, "row_block", "query_block"), in_blocks(probes, "query_block", "row_block")

    def score(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_matches(_unpack(queries["vector"]), queries["id"].to_numpy(), _unpack(rows["vector"]), rows["id"].to_numpy(), count)

    keys = [*bucket, "row_block", "query_block"]
    matches = (rows.groupBy(*keys).cogroup(probes.groupBy(*keys))
               .applyInPandas(score, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(table: DataFrame, queries: DataFrame, count: int, key: str = "vec_id", vector: str = "embedding",
                       tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``count`` nearest rows found for each query: (query_id, rank, vec_id, score).

    ``score`` is the exact cosine of the original vectors in double
    precision. Rows whose vector is null, empty, zero or holds a null or
    non-finite component take no part, and vectors of different lengths are
    never compared. Repeated rows count once. Queries for which the buckets
    hold fewer than ``count`` rows are compared with every row.
    """
    rows = usable_vectors(table, key, vector)
    asked = usable_vectors(queries, key, vector).dropDuplicates(["id"])
    found = _score_buckets(add_buckets(rows, tables, 1), add_buckets(asked, tables, probes), count).checkpoint()
    served = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = asked.join(served, "id", "left_anti").checkpoint()
    if short.isEmpty():
        return found
    again = _score_buckets(rows.withColumn("bucket", F.lit(0)), short.withColumn("bucket", F.lit(0)), count)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(again)
