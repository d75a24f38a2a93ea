"""Packing of texts into shards against a plain walk through them. All sizes are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tidings.operators import packing


def walk(sizes, max_size, gap):
    """The shard of each text, one after the other; None is a row without a text."""
    shard, filled, found = 0, 0, []
    for size in sizes:
        if size is not None:
            joined = size if not filled else filled + gap + size
            if filled and joined > max_size:
                shard, joined = shard + 1, size
            filled = joined
        found.append(shard)
    return found


def made_up_sizes(seed):
    rng = random.Random(seed)
    longest = rng.choice([3, 12, 40, 90])
    return [None if rng.random() < 0.2 else rng.randint(1, longest) for _ in range(rng.choice([1, 5, 200, 900]))]


@pytest.mark.parametrize("cell_shards", [1, 2, 64])
def test_shards_equal_a_walk_in_order(spark, monkeypatch, cell_shards):
    monkeypatch.setattr(packing, "CELL_SHARDS", cell_shards)
    groups = {g: made_up_sizes(g) for g in range(12)} | {100: [None, None], 101: [200, None, 200, 1, 19, None, 20]}
    rows = [(g, n, size) for g, sizes in groups.items() for n, size in enumerate(sizes)]
    df = spark.createDataFrame(rows, "g int, n int, size int").repartition(5).withColumn("ts", F.timestamp_seconds(F.floor(F.col("n") / 7)))
    got = {(r.g, r.n): r.shard for r in packing.number_shards(df, ["g"], "size", "ts", ["n"], 20, 4).collect()}
    assert got == {(g, n): shard for g, sizes in groups.items() for n, shard in enumerate(walk(sizes, 20, 4))}


def test_no_rows_give_no_shards(spark):
    empty = spark.createDataFrame([], "g int, ts timestamp, n int, size int")
    assert packing.number_shards(empty, ["g"], "size", "ts", ["n"], 20, 4).collect() == []


def test_a_cell_is_summarized_by_few_numbers():
    import numpy as np

    rng = np.random.default_rng(1)
    ends = np.cumsum(rng.integers(30, 200, 20_000))
    until, limits, opened = packing.summarize_cell(ends, 0, 0, 16_004)
    assert len(until) < 200 and len(until) == len(limits) == len(opened)
