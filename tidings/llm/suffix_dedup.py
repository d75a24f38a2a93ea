"""Removal of long byte strings that occur more than once, by a sparse distributed suffix sort.

A string of ``LENGTH`` bytes repeats only if its anchor does: the stretch of
half its length with the least hash in it, which every copy shares. Anchors
that occur once are dropped, and where the whole surroundings of an anchor
repeat, so does every string around it. What is left are anchors near the ends
of repeated passages. Their suffixes are sorted: every task sorts its own into
runs and sends them front-coded, each suffix without the prefix it shares with
the one before; the receiver merges the runs with a loser tree that compares
known prefix lengths first and bytes only beyond them. Neighbours' common
prefixes, together with hashes of the bytes before the anchor, then tell for
every string around it whether it occurs again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidings.llm.text_blocks import TextBlock, blocks

LENGTH = 200
GRAM = LENGTH // 2
SUFFIXES_PER_MERGE = 40_000

_BYTES = np.random.default_rng(19).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def _extreme(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Least or largest of each run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


class Hasher:
    """Hashes of all stretches of a text, from running sums."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            size = 2 * len(data) + 2
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64)), dtype=np.uint64)
                                  for b in (_BASE, pow(_BASE, -1, 2**64)))
        return np.append(np.uint64(0), np.cumsum(_BYTES[data] * self.up[:len(data)], dtype=np.uint64))

    def stretches(self, sums: np.ndarray, size: int) -> np.ndarray:
        return _mix((sums[size:] - sums[:-size]) * self.down[:len(sums) - size])


def anchors(data: np.ndarray, text_id: int, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and surroundings of a text's anchors; surroundings cut off by the text's ends are its own."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = hasher.sums(data)
    grams = hasher.stretches(sums, GRAM)
    width = LENGTH - GRAM + 1
    least = _extreme(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
    around = _mix(at.astype(np.uint64) * np.uint64(3) + np.uint64(text_id % 2**64))
    inside = (at >= GRAM) & (at + LENGTH <= len(data))
    if inside.any():
        around[inside] = hasher.stretches(sums, GRAM + LENGTH)[at[inside] - GRAM]
    return at, grams[at], around


def _each_text(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers and bytes of a batch's texts, a bounded block at a time."""
    for start, end in blocks(batch.column(column)):
        block = TextBlock(batch.column(column).slice(start, end - start))
        for i, (a, b) in enumerate(zip(block.bounds, block.bounds[1:])):
            yield start + i, block.data[a:b]


def find_anchors(texts: DataFrame) -> DataFrame:
    """(gram, around, text_id, at) of every anchor of ``texts`` (text_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for i, data in _each_text(batch, 1):
                at, grams, around = anchors(data, ids[i], hasher)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)),
                                                  pa.array(np.full(len(at), ids[i])), pa.array(at.astype(np.int32))],
                                                 names=["gram", "around", "text_id", "at"])

    return texts.mapInArrow(run, "gram long, around long, text_id long, at int")


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Common prefix length of each sorted suffix with the one before, and what follows it."""
    shared, before = [], b""
    for suffix in suffixes:
        shared.append(common_prefix(before, suffix, 0))
        before = suffix
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to agree."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size if not differ else size - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs: (run, place in it, common prefix with the suffix before), in order.

    Every contender knows its common prefix with the last suffix that left the
    tree. The one that shares more comes first; only between equals are bytes
    compared, from the known prefix on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * len(runs)
    current = [run[1][0] if run[1] else None for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[n:n + 1] <= y[n:n + 1] else (b, a)
        shared[loser] = n
        return winner, loser

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while current[winner] is not None:
        yield winner, place[winner], shared[winner]
        lengths, rests = runs[winner]
        place[winner] += 1
        if place[winner] < len(rests):
            shared[winner] = lengths[place[winner]]
            current[winner] = current[winner][:shared[winner]] + rests[place[winner]]
        else:
            current[winner] = None
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


RUN_SCHEMA = ("part int, shared array<int>, rests array<binary>, lefts array<binary>, sizes array<int>, "
              "ids array<long>, places array<int>")


def sorted_runs(texts: DataFrame, parts: int) -> DataFrame:
    """Front-coded sorted runs of the wanted suffixes of ``texts`` (text_id, text, wanted), for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, wanted = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            found: dict[int, list] = {}
            for i, data in _each_text(batch, 1):
                whole = data.tobytes()
                for item in wanted[i]:
                    at = item["at"]
                    found.setdefault(item["gram"] % parts, []).append(
                        (whole[at:at + LENGTH], whole[max(0, at - GRAM):at], ids[i], at))
            rows = []
            for part, items in found.items():
                items.sort()
                suffixes, lefts, owners, places = map(list, zip(*items))
                shared, rests = front_code(suffixes)
                rows.append({"part": part, "shared": shared, "rests": rests, "lefts": lefts, "sizes": [len(s) for s in suffixes],
                             "ids": owners, "places": places})
            if rows:
                yield from pa.Table.from_pylist(rows, schema=schema).to_batches()

    schema = pa.schema([("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())),
                        ("lefts", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())),
                        ("places", pa.list_(pa.int32()))])
    return texts.mapInArrow(run, RUN_SCHEMA)


def repeated_starts(runs: pd.DataFrame) -> pd.DataFrame:
    """Starts of repeated strings around the suffixes of one part: (text_id, first, last)."""
    order = list(merge_runs([(list(s), list(r)) for s, r in zip(runs["shared"], runs["rests"])]))
    pick = lambda name: [runs[name].iat[r][i] for r, i, _ in order]
    shared = np.array([n for _, _, n in order])
    sizes, ids, places = (np.array(pick(name), np.int64) for name in ("sizes", "ids", "places"))
    lefts = pick("lefts")
    room = np.array([len(left) for left in lefts])
    before = np.frombuffer(b"".join(left.rjust(GRAM, b"\0") for left in lefts), np.uint8).reshape(-1, GRAM)
    hashes = np.zeros(len(order), np.uint64)
    repeated = np.zeros((len(order), GRAM + 3), bool)
    for back in range(GRAM + 1):
        if back:
            hashes = hashes * np.uint64(_BASE) + _BYTES[before[:, GRAM - back]]
        usable = np.flatnonzero((room >= back) & (sizes >= LENGTH - back))
        same_right = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        _, kind, count = np.unique(_mix(hashes + _mix(same_right + np.uint64(1)))[usable], return_inverse=True, return_counts=True)
        repeated[usable, back + 1] = count[kind] > 1
    step = np.diff(repeated.astype(np.int8), axis=1)
    row, nearest = np.nonzero(step == 1)
    _, beyond = np.nonzero(step == -1)
    return pd.DataFrame({"text_id": ids[row], "first": places[row] - beyond + 1, "last": places[row] - nearest})


FIELDS = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
                     StructField("kept_sha256", StringType())])


def remove_repeated_strings(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a string of ``LENGTH`` bytes covers which also starts anywhere else.

    Returns for each row ``key``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``. A
    null text is empty; repeated rows are separate copies and so removed.
    """
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    gram, around = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    marked = (find_anchors(texts.select("text_id", "text")).withColumn("alike", F.count("*").over(gram)).where("alike > 1")
              .withColumn("same", F.count("*").over(around)).withColumn("number", F.row_number().over(around.orderBy("text_id", "at")))
              .withColumn("open", F.max(F.col("same") == 1).over(gram)).where("same > 1 OR open").drop("alike", "around").checkpoint())
    whole = marked.where("same > 1").select("text_id", (F.col("at") - GRAM).cast("long").alias("first"), F.col("at").cast("long").alias("last"))
    wanted = marked.where("open AND number = 1")
    parts = wanted.count() // SUFFIXES_PER_MERGE + 1
    lists = wanted.groupBy("text_id").agg(F.collect_set(F.struct("at", "gram")).alias("wanted"))
    runs = sorted_runs(texts.select("text_id", "text").join(lists, "text_id"), parts)
    ends = runs.groupBy("part").applyInPandas(repeated_starts, "text_id long, first long, last long")
    starts = whole.unionByName(ends).groupBy("text_id").agg(F.collect_set(F.struct("first", "last")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column(2).to_pylist()
            for i, data in _each_text(batch, 1):
                change = np.zeros(len(data) + 1, np.int64)
                if starts[i]:
                    first = np.maximum(0, [s["first"] for s in starts[i]])
                    last = np.minimum(len(data) - LENGTH, [s["last"] for s in starts[i]])
                    np.add.at(change, first, 1)
                    np.add.at(change, last + LENGTH, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([kept], pa.binary()), pa.array([len(data)]), pa.array([int(gone.sum())]),
                     pa.array([spans]), pa.array([hashlib.sha256(kept).hexdigest()])], names=["key", "kept", *FIELDS.names])

    joined = texts.join(starts, "text_id", "left").select("key", "text", "starts")
    schema = StructType([StructField("key", joined.schema["key"].dataType), *StructType.fromDDL("kept binary").fields, *FIELDS.fields])
    return joined.mapInArrow(cut, schema).withColumnRenamed("key", key)
