"""The prefix trie of conversations: which openings they share, and what sharing them would save.

Equal conversations are collapsed first, into one weighted sequence with the
list of conversations that end there. A sequence that is a proper prefix of
another one is dropped from the leaves by an anti-join. What remains to be
aggregated are the prefixes of weighted sequences, of which popular ones have
few, so no task ever sees the members of a node.

A prefix is known by a chained hash of its turns; texts are hashed once and
never shuffled again. Every node belongs to the sequence of its smallest
conversation. A sequence's own nodes, if any, are the deepest ones on its path,
so sums over a subtree are sums over the paths through its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT = b""
IDS_IN_A_ROW = 10_000


def gather_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``key`` and ``turns``, its (role, text) in order of ``turn``.

    A null turn comes first, and equal ones follow role and text. A null role
    or text becomes empty.
    """
    filled = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    gathered = rows.select(key, F.struct(F.col(turn).alias("turn"), *filled).alias("said")).groupBy(key)
    return gathered.agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        key, F.transform("said", lambda s: F.struct(s["role"].alias("role"), s["text"].alias("text"))).alias("turns"))


def _paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """Each conversation's path: ``keys`` of its prefixes from the root on, and the bytes said from each ``onwards``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(accumulate(turns, lambda before, turn: hashlib.blake2b(before + turn, digest_size=16).digest(), initial=ROOT))
                    for turns in batch.column(1).to_pylist()]
            onwards = [[*accumulate(reversed(sizes))][::-1] for sizes in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([k[-1] for k in keys], pa.binary()), pa.array(keys, pa.list_(pa.binary())),
                                              pa.array(onwards, pa.list_(pa.int64()))], names=["id", "sequence", "keys", "onwards"])

    # The role's length keeps a role and a text apart.
    hashed = F.transform(turns, lambda t: F.unhex(F.sha2(F.concat_ws(":", F.octet_length(t["role"]), t["role"], t["text"]).cast("binary"), 256)))
    sizes = F.concat(F.array(F.lit(0)), F.transform(turns, lambda t: F.octet_length(t["text"])))
    return (conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), hashed.alias("turns"), sizes.alias("sizes"))
            .mapInArrow(run, "id long, sequence binary, keys array<binary>, onwards array<long>"))


def _hash_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each sequence, in ascending order and comma-joined: (sequence, ends_sha256).

    Ids are joined in bounded runs first. One task then passes over the runs
    of a sequence in order, and holds one at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sequence == current:
                    state.update(b"," + ids.encode())
                else:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = sequence, hashlib.sha256(ids.encode())
            yield _pairs(done)
        yield _pairs([(current, state.hexdigest())] if state else [])

    joined = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    runs = paths.groupBy("sequence", F.floor(F.col("id") / IDS_IN_A_ROW).alias("run")).agg(joined.alias("ids"))
    return (runs.repartition("sequence").sortWithinPartitions("sequence", "run").select("sequence", "ids")
            .mapInArrow(run, "sequence binary, ends_sha256 string"))


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["sequence", "ends_sha256"])


def build_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """All nodes of the prefix trie of ``conversations``, which holds one row with a list of (role, text) for each.

    A node is a distinct sequence of first turns; the root has none. Returns
    for each node ``conv_id``, the smallest conversation that starts with it;
    ``depth``; ``parent_conv_id``, the parent's ``conv_id``, null for the root;
    ``n_convs``, the conversations that start with it; ``n_children``;
    ``n_leaves``, the childless nodes in its subtree; ``saved_tokens``, the
    bytes of text that are said again in its subtree by all but one
    conversation each; and ``ends_sha256``, a hash of the conversations that end there.
    A conversation without turns ends at the root. One with a null key takes
    no part; without conversations there is no node.
    """
    paths = _paths(conversations, key, turns).checkpoint()
    sequences = paths.groupBy("sequence").agg(F.count("*").alias("weight"), F.min("id").alias("least"), F.first("keys").alias("keys"),
                                              F.first("onwards").alias("onwards")).checkpoint()

    steps = sequences.select("least", F.posexplode("keys").alias("depth", "node"), F.size("keys").alias("size"))
    nodes = steps.groupBy("node").agg(F.min("least").alias("least"), F.min("depth").alias("depth"), F.max("size").alias("size")).checkpoint()
    extended = nodes.where(F.col("size") > F.col("depth") + 1).select(F.col("node").alias("sequence"))
    leaves = sequences.join(extended, "sequence", "left_anti").select("least", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("least").agg(F.min("depth").alias("top"))
    above = nodes.select(F.col("node").alias("parent"), F.col("least").alias("above"))
    marked = (sequences.join(owned, "least", "left").join(leaves, "least", "left")
              .withColumn("top", F.coalesce("top", F.size("keys"))).withColumn("parent", F.get("keys", F.col("top") - 1)).join(above, "parent", "left"))

    depth, top = F.col("depth"), F.col("top")
    through = marked.select("*", F.posexplode("keys").alias("depth", "node"))
    parent = F.when(depth > top, F.col("least")).when(depth == top, F.col("above"))
    saved = F.col("weight") * F.get("onwards", depth) - F.coalesce(F.get("onwards", F.greatest(depth, top)), F.lit(0))
    has_own_child = (depth < F.size("keys") - 1) & (top <= depth + 1)
    counted = through.groupBy("node").agg(
        F.min("least").alias("conv_id"), F.min("depth").cast("long").alias("depth"), F.max(parent).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"), F.sum(has_own_child.cast("long")).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).cast("long").alias("n_leaves"), F.sum(saved).alias("saved_tokens"))
    ends = _hash_ends(paths.select("sequence", "id")).withColumnRenamed("sequence", "node")
    return counted.join(ends, "node", "left").select(*counted.columns[1:], F.coalesce(
        "ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
