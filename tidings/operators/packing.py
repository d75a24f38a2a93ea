"""Packing ordered texts into shards of bounded size, without one task walking a whole group.

A text that no longer fits opens the next shard, so where a shard begins depends
on all texts before it. The texts of a group are laid end to end and cut into
cells of a fixed length. Each cell is summarized on its own: for every place at which
the shard left open by the cell before may end, where the cell's own last shard
ends and how many it opens. Within a cell these jumps are followed in doubling steps.
One pass in order then reads only the summaries, a few numbers for each cell,
and all cells number their shards in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.ordered import BLOCK_US, null_safe_join, running_total
from tidings.session import ship_with_tasks

# Length of a cell, in full shards.
CELL_SHARDS = 64


def _jumps(ends: np.ndarray, first: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's start, and the text that opens the next shard if this one opens a shard (the number of texts: none)."""
    starts = np.concatenate(([first], ends[:-1])).astype("int64")
    after = np.searchsorted(ends, starts + reach, side="right")
    return starts, np.maximum(after, np.arange(1, len(ends) + 1))


def summarize_cell(ends: np.ndarray, first: int, cell_start: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a cell does to the shard that is open before it.

    If that shard reaches to a place before ``until[i]``, and not before
    ``until[i - 1]``, the cell opens ``opened[i]`` shards, the last of which reaches to ``limit[i]``.
    """
    starts, after = _jumps(ends, first, reach)
    own = np.arange(len(ends))
    hop = np.where(after < len(ends), after, own)
    opened = (hop != own).astype("int64")
    while opened[hop].any():
        opened, hop = opened + opened[hop], hop[hop]
    limit = starts[hop] + reach
    entries = max(1, int(np.searchsorted(starts, cell_start + reach, side="right")))
    until, limit, opened = ends[:entries], limit[:entries], opened[:entries] + 1
    differs = np.append((limit[1:] != limit[:-1]) | (opened[1:] != opened[:-1]), True)
    return until[differs], limit[differs], opened[differs]


def open_shards(ends: np.ndarray, first: int, limit: int, reach: int) -> list[int]:
    """Where a cell's shards begin if the shard open before it reaches to ``limit``."""
    starts, after = _jumps(ends, first, reach)
    found, text = [], int(np.searchsorted(ends, limit, side="right"))
    while text < len(ends):
        found.append(int(starts[text]))
        text = int(after[text])
    return found


def _summarize(reach: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            none = np.empty(0, "int64")
            found = [summarize_cell(ends, int(first), cell * CELL_SHARDS * reach, reach) if len(ends) else (none, none, none)
                     for ends, first, cell in zip(cells["_ends"], cells["_first"], cells["_cell"])]
            yield cells.drop(columns=["_ends", "_first"]).assign(
                **{name: [f[i] for f in found] for i, name in enumerate(("_until", "_limits", "_opened"))})

    return run


def _carry(keys: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, limit, shards = None, -1, 0
        for cells in batches:
            entered = []
            for *key, until, limits, opened in zip(*[cells[k] for k in keys], cells["_until"], cells["_limits"], cells["_opened"]):
                if key != group:
                    group, limit, shards = key, -1, 0
                entered.append((limit, shards))
                entry = int(np.searchsorted(until, limit, side="right"))
                if entry < len(until):
                    limit, shards = int(limits[entry]), shards + int(opened[entry])
            yield cells.drop(columns=["_until", "_limits", "_opened"]).assign(
                _limit=[e[0] for e in entered], _before=[e[1] for e in entered])

    return run


def _open(reach: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            begins = [open_shards(ends, int(first), limit, reach) if len(ends) else []
                      for ends, first, limit in zip(cells["_ends"], cells["_first"], cells["_limit"])]
            yield cells.drop(columns=["_ends", "_first", "_limit"]).assign(_begins=begins)

    return run


def number_shards(rows: DataFrame, keys: list[str], size: str, ts: str, tie: list[str], max_size: int, gap: int,
                  block_us: int = BLOCK_US) -> DataFrame:
    """Add ``shard``: texts of the same ``keys`` packed in (ts, tie) order into shards of at most ``max_size``.

    ``size`` is the length of a row's text, at least 1, or null if the row has none; it
    then stays with the text before it. ``gap`` is the length of what joins two texts. A text longer
    than ``max_size`` gets a shard of its own. ``keys`` are never null, and (ts, tie) is unique within them.
    """
    ship_with_tasks(sys.modules[__name__])
    reach = max_size + gap
    # A longer text fills a shard in any case, so its excess doesn't matter.
    width = F.when(F.col(size).isNotNull(), F.least(F.col(size), F.lit(max_size + 1)) + gap).otherwise(0).cast("long")
    laid = running_total(rows.withColumn("_width", width), keys, "_width", ts, tie, "_end", block_us)
    place = F.greatest(F.col("_end") - F.greatest("_width", F.lit(1)), F.lit(0))
    laid = laid.withColumn("_place", place).withColumn("_cell", F.floor(F.col("_place") / (CELL_SHARDS * reach)))
    has_text = F.col("_width") > 0
    cells = laid.groupBy(*keys, "_cell").agg(
        F.sort_array(F.collect_list(F.when(has_text, F.col("_end")))).alias("_ends"),
        F.coalesce(F.min(F.when(has_text, F.col("_place"))), F.lit(0)).alias("_first"))
    kept = ", ".join(f"`{k}` {cells.schema[k].dataType.simpleString()}" for k in [*keys, "_cell"])
    summaries = cells.mapInPandas(_summarize(reach), f"{kept}, _until array<long>, _limits array<long>, _opened array<long>")
    entered = (summaries.repartition(*keys).sortWithinPartitions(*keys, "_cell")
               .mapInPandas(_carry(keys), f"{kept}, _limit long, _before long"))
    # Null-safe joins infer no filters, so both uses of the cells read one exchange.
    begins = null_safe_join(cells, entered, [*keys, "_cell"]).mapInPandas(_open(reach), f"{kept}, _before long, _begins array<long>")
    numbered = null_safe_join(laid, begins, [*keys, "_cell"])
    opened = F.size(F.filter("_begins", lambda begin: begin <= F.col("_place")))
    return (numbered.withColumn("shard", F.greatest(F.col("_before") + opened - 1, F.lit(0)).cast("int"))
            .drop("_width", "_end", "_place", "_cell", "_before", "_begins"))
