"""Deduplication: redelivered messages, replayed queue records, digest versions.

All three are hash aggregations with partial (map-side) aggregation, so a
key repeated a million times shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.schemas import DIGESTS, MESSAGES

MESSAGE_IDENTITY = ["text", "date", "chat_id", "sender", "is_hebrew"]
RECORD_IDENTITY = ["topic", "partition", "offset"]


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message: its first delivery in (arrival_ts, seq) order.

    Rows equal in text, date, chat, sender and flag are one message; null
    equals null and text compares exactly.
    """
    first = F.min_by(F.struct("seq", "arrival_ts"), F.struct("arrival_ts", "seq"))
    return (messages.groupBy(*MESSAGE_IDENTITY).agg(first.alias("_first"))
            .select("_first.seq", "_first.arrival_ts", *MESSAGE_IDENTITY)
            .select(*[f.name for f in MESSAGES.fields]))


def distinct_records(records: DataFrame) -> DataFrame:
    """One queue record per (topic, partition, offset); replays are identical copies."""
    return records.dropDuplicates(RECORD_IDENTITY)


def latest_digests(digests: DataFrame) -> DataFrame:
    """Each digest at its highest batch_id; repeated rows collapse."""
    cols = [f.name for f in DIGESTS.fields]
    latest = F.max_by(F.struct(*cols), "batch_id")
    return digests.groupBy("digest_id").agg(latest.alias("_d")).select(*[F.col(f"_d.{c}").alias(c) for c in cols])
