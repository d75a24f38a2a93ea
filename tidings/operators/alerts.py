"""Per-key counters and alerts: chat message counts and card-testing patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import utc_day
from tidings.operators.ordered import BLOCK_US, previous_in_key, running_count

# Alert on every fifth message of a chat.
CHAT_ALERT_EVERY = 5
# Card-testing rule: a charge below 1.00 directly followed, less than 60 s
# later, by one above 500.00 on the same account. All bounds are strict.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
PAIR_GAP_SECONDS = 60


def chat_counts(messages: DataFrame, block_us: int = BLOCK_US) -> DataFrame:
    """Each message with its chat's running count in (arrival_ts, seq) order.

    Every row counts, whatever its text or flag. Scales with hot chats: see
    :mod:`tidings.operators.ordered`.
    """
    rows = messages.select("seq", "chat_id", "arrival_ts")
    return (running_count(rows, "chat_id", "arrival_ts", "seq", "chat_count", block_us)
            .select("seq", "chat_id", "chat_count"))


def chat_count_alerts(messages: DataFrame, every: int = CHAT_ALERT_EVERY, block_us: int = BLOCK_US) -> DataFrame:
    """One alert per message whose running chat count is a multiple of ``every``."""
    counted = chat_counts(messages, block_us)
    return counted.filter(F.col("chat_count") % every == 0).select("chat_id", "seq", "chat_count")


def keyed_alerts(transactions: DataFrame) -> DataFrame:
    """One alert per transaction carrying its account id, with no condition."""
    return transactions.select("seq", F.col("account_id").alias("id"))


def small_then_large_alerts(transactions: DataFrame, small: float = SMALL_AMOUNT,
                            large: float = LARGE_AMOUNT, gap_seconds: int = PAIR_GAP_SECONDS,
                            block_us: int = BLOCK_US) -> DataFrame:
    """Alerts on a large charge whose direct predecessor is a small one less than ``gap_seconds`` earlier.

    Rows with a null amount are ignored; per account the rest are ordered by
    (ts, seq), not by arrival. Only charges above ``large`` look up their
    predecessor, which keeps the cross-block lookup small.
    """
    priced = transactions.filter(F.col("amount").isNotNull()).select("account_id", "seq", "ts", "amount")
    with_prev = previous_in_key(
        priced, "account_id", "ts", "seq",
        payload=F.struct("ts", "seq", "amount"),
        candidates=lambda row: row["amount"] > large, block_us=block_us)
    gap_us = F.unix_micros("row.ts") - F.unix_micros("prev.ts")
    return (with_prev
            .filter((F.col("prev.amount") < small) & (gap_us < gap_seconds * 1_000_000))
            .select("account_id", F.col("row.seq").alias("seq"), F.col("row.ts").alias("ts"),
                    F.col("row.amount").alias("amount"), F.col("prev.seq").alias("small_seq")))


def alerts_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC day of the large charge: alerts and distinct accounts alerted."""
    return (alerts.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("account_id").alias("accounts")))
