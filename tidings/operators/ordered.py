"""Ordered analytics that survive a hot key.

Running counts per chat, the running maximum of a whole stream and the
direct predecessor of a transaction all need rows in order. A plain window
partitioned by the key puts every row of a hot key (one chat may hold a third
of the data) into one task, and a window without a key puts everything into
one task. These operators cut time into fixed blocks instead:

1. aggregate each (key, block) to one row - a partial, map-side aggregation
   that shrinks hot keys before the shuffle;
2. carry the aggregate across blocks over that small table;
3. finish inside each (key, block), which bounds the rows per window
   partition by the block length rather than by the key's size.

The block table has one row per non-empty block, so its size is bounded by
the time span over the block length, not by the data volume.

The rows are shuffled once, by (key, block). The per-block aggregate and the
in-block window both read that one exchange - the aggregate needs no second
shuffle because its input is already partitioned by its grouping keys, and
Spark reuses the identical exchange for both branches - so the table is
scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.time import time_block

# One-second blocks: at the largest expected rates a block of one hot key
# still fits comfortably in one task.
BLOCK_US = 1_000_000
# The stream-wide prefix has no key, so every row of a block shares one
# window partition: use tenth-of-a-second blocks there.
GLOBAL_BLOCK_US = 100_000
# Blocks per super-block when a prefix runs over the whole stream (about 68 minutes).
SUPER_BLOCK = 4096


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def running_total(df: DataFrame, keys: list[str], value: str, ts: str, tie: str | list[str], name: str,
                  block_us: int = BLOCK_US) -> DataFrame:
    """Add ``name``: the sum of ``value`` (never negative) over rows of the same ``keys``
    up to and including this one in (ts, tie) order; ``tie`` may name several columns."""
    ties = [tie] if isinstance(tie, str) else list(tie)
    # Keys and block are one column, which is never null, so the totals join without another shuffle of the rows.
    in_block = Window.partitionBy("_at").orderBy(ts, *ties)
    place = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], time_block(F.col(ts), block_us).alias("block"))
    others = [c for c in df.columns if c not in keys]
    base = (df.select(place.alias("_at"), *others).repartition("_at")
            .withColumn("_cum", F.sum(value).over(in_block.rowsBetween(Window.unboundedPreceding, 0))))
    per_block = base.groupBy("_at").agg(F.max("_cum").alias("_n"))
    earlier = (Window.partitionBy(*[F.col(f"_at.k{i}") for i in range(len(keys))]).orderBy("_at.block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select("_at", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    held = {k: F.col(f"_at.k{i}").alias(k) for i, k in enumerate(keys)}
    return base.join(offsets, "_at").select(*[held.get(c, F.col(c)) for c in df.columns],
                                            (F.col("_before") + F.col("_cum")).alias(name))


def running_count(df: DataFrame, key: str, ts: str, tie: str, name: str,
                  block_us: int = BLOCK_US) -> DataFrame:
    """Add ``name``: rows of the same ``key`` up to and including this one in (ts, tie) order."""
    counted = running_total(df.withColumn("_one", F.lit(1).cast("long")), [key], "_one", ts, tie, name, block_us)
    return counted.withColumn(name, F.col(name).cast("long")).drop("_one")


def prior_max(df: DataFrame, value: str, ts: str, tie: str, name: str,
              block_us: int = GLOBAL_BLOCK_US, super_block: int = SUPER_BLOCK) -> DataFrame:
    """Add ``name``: the largest ``value`` among all rows strictly earlier in (ts, tie) order.

    Null for the first row. The prefix runs at three levels - super-blocks,
    blocks within a super-block, rows within a block - so the only window
    without a partition key sees one row per super-block.
    """
    in_blk = Window.partitionBy("_blk").orderBy(ts, tie)
    base = (df.withColumn("_blk", time_block(F.col(ts), block_us)).repartition("_blk")
            .withColumn("_within", F.max(value).over(in_blk.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_upto", F.max(value).over(in_blk.rowsBetween(Window.unboundedPreceding, 0))))
    blocks = (base.groupBy("_blk").agg(F.max("_upto").alias("_bmax"))
              .withColumn("_sup", F.coalesce(F.floor(F.col("_blk") / super_block), F.lit(0).cast("long"))))
    supers = blocks.groupBy("_sup").agg(F.max("_bmax").alias("_smax"))
    before_sup = supers.select(
        "_sup", F.max("_smax").over(Window.orderBy("_sup").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_sprev"))
    in_sup = Window.partitionBy("_sup").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before_blk = (blocks.withColumn("_bprev", F.max("_bmax").over(in_sup))
                  .join(before_sup, "_sup")
                  .select("_blk", F.greatest("_sprev", "_bprev").alias("_prev")))
    return (base.join(before_blk, "_blk")
            .withColumn(name, F.greatest(F.col("_prev"), F.col("_within")))
            .drop("_blk", "_prev", "_within", "_upto"))


def previous_in_key(df: DataFrame, key: str, ts: str, tie: str, payload: Column,
                    candidates=None, block_us: int = BLOCK_US) -> DataFrame:
    """Rows as (key, ``row``, ``prev``): ``prev`` is the ``payload`` of the directly preceding
    row of the same key in (ts, tie) order, ``row`` the row's own payload.

    ``candidates``, a function of the payload column, optionally restricts
    which rows need their predecessor; all rows still count as
    predecessors. The predecessor of a block's first row is the last row of
    the key's nearest earlier non-empty block, found through a lag over the
    per-block table. Only the key, the order columns and the payload pass the
    shuffle, so both uses of it read one exchange.
    """
    in_block = Window.partitionBy(key, "_blk").orderBy(ts, tie)
    base = (df.select(key, ts, tie, time_block(F.col(ts), block_us).alias("_blk"), payload.alias("_pay"))
            .repartition(key, "_blk")
            .withColumn("_prev", F.lag("_pay").over(in_block))
            .withColumn("_last", F.last("_pay").over(
                in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    last = base.groupBy(key, "_blk").agg(F.first("_last").alias("_last"))
    prev_block = last.select(key, "_blk", F.lag("_last").over(Window.partitionBy(key).orderBy("_blk"))
                             .alias("_prev_block"))
    within = base if candidates is None else base.filter(candidates(F.col("_pay")))
    joined = null_safe_join(within, prev_block, [key, "_blk"], "left")
    return joined.select(key, F.col("_pay").alias("row"), F.coalesce("_prev", "_prev_block").alias("prev"))
