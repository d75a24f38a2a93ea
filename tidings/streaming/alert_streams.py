"""Alert streams: every fifth message of a chat, and card-testing pairs of an account.

Both depend on the order in which things happened, not on the order in which
they arrive, so late rows change earlier results. A micro-batch reads again only
what they can change. Rows land in folders by hour:

* A late message moves the later counts of its chat. Its chat is counted anew
  from that hour on; all other chats continue from their stored totals.
* A late transaction can make or break a pair only with rows less than a minute
  away. Only those minutes of its account are looked at.

Results always equal those of the batch queries, whose operators they come from.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import time_block
from tidings.operators.alerts import CHAT_ALERT_EVERY, LARGE_AMOUNT, PAIR_GAP_SECONDS, chat_counts, small_then_large_alerts
from tidings.schemas import MESSAGES, TRANSACTIONS
from tidings.sources.files import exists
from tidings.sources.tables import stream_table
from tidings.streaming.common import batch_committed, mark_batch_committed, run_available, write_batch_partition
from tidings.streaming.state import read_state, write_state

HOUR_US = 3_600_000_000
COUNTED = "chat_id long, seq long, arrival_ts timestamp"
PRICED = "account_id long, seq long, ts timestamp, amount double"
TOTALS = "chat_id long, total long, last struct<arrival_ts: timestamp, seq: long>"
COUNTS = "chat_id long, seq long, chat_count long, hour long, batch_id long"
VERDICTS = "account_id long, seq long, ts timestamp, amount double, small_seq long, batch_id long"


def _hour(ts: str) -> Column:
    return time_block(F.col(ts), HOUR_US)


def _land(rows: DataFrame, path: str, ts: str, batch_id: int) -> DataFrame:
    """Add a micro-batch's rows to the table at ``path`` by hour; return the table up to it."""
    write_batch_partition(rows.withColumn("hour", _hour(ts)).hint("rebalance", "hour"), path, batch_id, "hour")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    landed = rows.sparkSession.read.schema(f"{schema}, hour long, batch_id long").parquet(path)
    return landed.where(F.col("batch_id") <= batch_id)


def _count_chats(out: str, every: int, console: bool):
    landed, totals, counts, recounted = (os.path.join(out, name) for name in ("landed", "totals", "counts", "recounted"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out, batch_id):
            return
        known = _land(batch.select("chat_id", "seq", "arrival_ts"), landed, "arrival_ts", batch_id)
        position = F.struct("arrival_ts", "seq")
        new = known.where(F.col("batch_id") == batch_id)
        chats = (new.groupBy("chat_id").agg(F.count("*").alias("n"), F.min(position).alias("first"), F.max(position).alias("newest"))
                 .join(read_state(spark, totals, TOTALS, batch_id), "chat_id", "left")
                 .select("chat_id", (F.coalesce("total", F.lit(0)) + F.col("n")).alias("total"), F.greatest("last", "newest").alias("last"),
                         F.when(F.col("first") < F.col("last"), _hour("first.arrival_ts")).alias("from_hour")))
        write_state(chats.select("chat_id", "total", "last"), totals, TOTALS, batch_id)

        late = chats.where("from_hour IS NOT NULL").select("chat_id", "from_hour")
        since = late.agg(F.min("from_hour")).first()[0]
        rows = new.join(late, "chat_id", "left_anti").drop("batch_id")
        if since is not None:
            again = known.where(F.col("hour") >= since).join(late, "chat_id").where("hour >= from_hour").drop("from_hour", "batch_id")
            write_batch_partition(again.select("chat_id", "hour").distinct(), recounted, batch_id)
            rows = rows.unionByName(again)
        # What comes before these rows is the chat's total without them.
        before = (rows.groupBy("chat_id").count().join(chats, "chat_id").select("chat_id", (F.col("total") - F.col("count")).alias("before")))
        counted = (chat_counts(rows).join(before, "chat_id").withColumn("chat_count", F.col("chat_count") + F.col("before"))
                   .where(F.col("chat_count") % every == 0).join(rows.select("seq", "hour"), "seq"))
        write_batch_partition(counted.select("chat_id", "seq", "chat_count", "hour"), counts, batch_id)
        mark_batch_committed(spark, out, batch_id)
        if console:
            spark.read.schema(COUNTS).parquet(counts).where(F.col("batch_id") == batch_id).drop("hour", "batch_id").show(truncate=False)

    return run


def chat_count_alert_job(spark: SparkSession, folder: str, out: str,
                         max_files_per_trigger: int | None = None, console: bool = False) -> DataFrame:
    """Stream the message log through the chat counter; return the alerts that hold now.

    With ``console`` the alerts of each micro-batch are also printed as it
    completes, as an operator watching the job would see them.
    """
    messages = stream_table(spark, folder, "chat_messages", max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(_count_chats(out, CHAT_ALERT_EVERY, console))
                  .option("checkpointLocation", os.path.join(out, "checkpoint")))
    counts, recounted = os.path.join(out, "counts"), os.path.join(out, "recounted")
    if not exists(spark, counts):
        return chat_counts(spark.createDataFrame([], MESSAGES)).select("chat_id", "seq", "chat_count")
    alerts = spark.read.schema(COUNTS).parquet(counts)
    if exists(spark, recounted):
        valid = spark.read.schema("chat_id long, hour long, batch_id long").parquet(recounted)
        valid = valid.groupBy("chat_id", "hour").agg(F.max("batch_id").alias("since"))
        alerts = alerts.join(valid, ["chat_id", "hour"], "left").where("since IS NULL OR batch_id >= since")
    return alerts.select("chat_id", "seq", "chat_count")


def _pair_charges(out: str):
    landed, verdicts = os.path.join(out, "landed"), os.path.join(out, "verdicts")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out, batch_id):
            return
        known = _land(batch.select("account_id", "seq", "ts", "amount").where("amount IS NOT NULL"), landed, "ts", batch_id)
        minute = time_block(F.col("ts"), PAIR_GAP_SECONDS * 1_000_000)
        new = known.where(F.col("batch_id") == batch_id).select("account_id", minute.alias("minute"))
        # A new row can follow a charge of the minute before and precede one of the next minute.
        around = new.select("account_id", F.explode(F.array(*[F.col("minute") + i for i in (-1, 0, 1)])).alias("minute")).distinct()
        hours = [r[0] for r in around.select(F.floor(F.col("minute") * PAIR_GAP_SECONDS / 3600).alias("hour")).distinct().collect()]
        near = known.where(F.col("hour").isin(hours)).withColumn("minute", minute).join(around, ["account_id", "minute"], "left_semi")
        touched = new.select("account_id", F.explode(F.array("minute", F.col("minute") + 1)).alias("minute")).distinct()
        large = near.where(F.col("amount") > LARGE_AMOUNT).join(touched, ["account_id", "minute"], "left_semi")
        pairs = small_then_large_alerts(near).select("seq", "small_seq")
        write_batch_partition(large.join(pairs, "seq", "left").select("account_id", "seq", "ts", "amount", "small_seq"), verdicts, batch_id)
        mark_batch_committed(spark, out, batch_id)

    return run


def fraud_alert_job(spark: SparkSession, folder: str, out: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream transactions through the card-testing rule; return the alerts that hold now.

    Every large charge near a new row gets a verdict, and its newest one counts.
    """
    transactions = stream_table(spark, folder, "transactions", max_files_per_trigger)
    run_available(transactions.writeStream.foreachBatch(_pair_charges(out)).option("checkpointLocation", os.path.join(out, "checkpoint")))
    verdicts = os.path.join(out, "verdicts")
    if not exists(spark, verdicts):
        return small_then_large_alerts(spark.createDataFrame([], TRANSACTIONS))
    newest = spark.read.schema(VERDICTS).parquet(verdicts).groupBy("account_id", "seq", "ts", "amount").agg(F.max_by("small_seq", "batch_id").alias("small_seq"))
    return newest.where("small_seq IS NOT NULL")
