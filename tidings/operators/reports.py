"""Monitoring reports over messages, records, digests and model calls.

All are hash aggregations with partial aggregation on the map side. Distinct
counts that sit beside other aggregates are written as two levels of
aggregation - first per (group, value), then per group - so no row is
duplicated before the shuffle and a hot group never reaches a single task
unreduced. Percentiles are read from counts per narrow bucket of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import in_word_band, word_count
from tidings.functions.time import WINDOW_MS, arrival_window, epoch_ms, utc_day, utc_day_of_ms
from tidings.functions.wire import encode_record
from tidings.operators.dedup import latest_digests
from tidings.operators.digest import collect_kept, ordered_join
from tidings.operators.routing import valid_messages
from tidings.operators.summarize import OK, TRUNCATED, evaluate

# Relative width of the buckets that percentiles are read from.
BUCKET_WIDTH = 0.01
# Chats holding at least this share of all messages count as hot.
HOT_SHARE = 0.01
TOP_CHATS = 10


def _quantiles(rows: DataFrame, keys: list[str], value: str, count: str, levels: dict[str, float]) -> DataFrame:
    """Per group, its row count and percentiles of ``value``, exact below 100 and at most 1% high beyond.

    Rows are counted per bucket on the map side; the running sums go over the
    few thousand buckets that a group can have.
    """
    size = F.floor(F.log1p(F.abs(value)) / BUCKET_WIDTH)
    buckets = rows.groupBy(*keys, (F.signum(value) * size).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(value).alias("_n"), F.max(value).alias("_value"))
    group = Window.partitionBy(*keys)
    ranked = buckets.select(*keys, "_rows", "_value", F.sum("_n").over(group.orderBy("_bucket")).alias("_upto"),
                            F.sum("_n").over(group).alias("_all"))
    return ranked.groupBy(*keys).agg(
        F.sum("_rows").alias(count),
        *[F.min(F.when(F.col("_upto") >= F.col("_all") * q, F.col("_value"))).cast("double").alias(n) for n, q in levels.items()])


def chat_activity_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day and chat: messages, kept messages, senders, routes, first and last arrival.

    Two levels of aggregation instead of a distinct count: first per (day,
    chat, sender) with partial counts - combined on the map side, so a relay
    bot's flood shrinks before the shuffle - then per (day, chat), where the
    distinct senders are simply the sender groups.
    """
    kept = F.coalesce(in_word_band(word_count(F.col("text"))), F.lit(False))
    per_sender = (messages.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "chat_id", "sender")
                  .agg(F.count(F.lit(1)).alias("messages"),
                       F.count_if(kept).alias("kept"),
                       F.count_if(F.col("is_hebrew")).alias("hebrew"),
                       F.count_if(~F.col("is_hebrew")).alias("arabic"),
                       F.min("arrival_ts").alias("first_arrival"),
                       F.max("arrival_ts").alias("last_arrival")))
    return (per_sender.groupBy("day", "chat_id")
            .agg(F.sum("messages").alias("messages"),
                 F.sum("kept").alias("kept"),
                 F.count("sender").alias("senders"),
                 F.sum("hebrew").alias("hebrew"),
                 F.sum("arabic").alias("arabic"),
                 F.min("first_arrival").alias("first_arrival"),
                 F.max("last_arrival").alias("last_arrival")))


def top_chats_daily(messages: DataFrame, top: int = TOP_CHATS) -> DataFrame:
    """The ``top`` busiest chats of each UTC day; ties go to the smaller chat_id.

    The ranking window runs over the per-(day, chat) counts, one row per
    active chat and day, never over the messages themselves.
    """
    counts = (messages.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "chat_id")
              .agg(F.count(F.lit(1)).alias("messages")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("messages"), F.asc("chat_id")))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("day", "rank", "chat_id", "messages"))


def hot_chats(messages: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Chats holding at least ``share`` of all messages, with their count and share.

    The total is a scalar subquery: one number computed by its own
    aggregation and inlined, with no join.
    """
    total = messages.select(F.count(F.lit(1))).scalar()
    per_chat = messages.groupBy("chat_id").agg(F.count(F.lit(1)).alias("messages"))
    return (per_chat.select("chat_id", "messages", (F.col("messages") / total).alias("share"))
            .filter(F.col("share") >= share))


def approx_distinct_senders(messages: DataFrame, window_ms: int = WINDOW_MS,
                            rsd: float | None = None) -> DataFrame:
    """Per arrival window and route: the number of distinct senders.

    The estimate must hold within 5% for every group, small ones included.
    A HyperLogLog sketch cannot promise that: two senders of a nine-sender
    window landing in one register already miss by 11%. By default the count
    is therefore exact, through Spark's two-phase distinct aggregation
    (pre-aggregated on window, route and sender before the final count),
    which scales like the sketch. Pass ``rsd`` to use the sketch where a
    looser bound is acceptable.
    """
    grouped = (valid_messages(messages)
               .groupBy(arrival_window(F.col("arrival_ts"), window_ms).alias("window_start_ms"), "is_hebrew"))
    count = F.countDistinct("sender") if rsd is None else F.approx_count_distinct("sender", rsd)
    return grouped.agg(count.cast("double").alias("senders_est"))


def word_count_quantiles(messages: DataFrame) -> DataFrame:
    """Per UTC day and route: messages and the 50th, 90th and 99th word-count percentiles."""
    rows = valid_messages(messages).select(utc_day(F.col("arrival_ts")).alias("day"), "is_hebrew",
                                           word_count(F.col("text")).alias("words"))
    return _quantiles(rows, ["day", "is_hebrew"], "words", "messages", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def arrival_lag_ms(messages: DataFrame) -> F.Column:
    """Arrival time in epoch ms (truncated) minus the claimed date; negative when ahead."""
    return epoch_ms(messages["arrival_ts"]) - messages["date"]


def event_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Per route: messages and the 50th, 95th and 99th percentiles of arrival lag."""
    valid = valid_messages(messages)
    rows = valid.select("is_hebrew", arrival_lag_ms(valid).alias("lag_ms"))
    return _quantiles(rows, ["is_hebrew"], "lag_ms", "messages", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def lateness_report(messages: DataFrame) -> DataFrame:
    """Per UTC day and route: messages late by 50 s or an hour, ahead of arrival, worst lag."""
    valid = valid_messages(messages)
    rows = valid.select(utc_day(F.col("arrival_ts")).alias("day"), "is_hebrew",
                        arrival_lag_ms(valid).alias("lag_ms"))
    return (rows.groupBy("day", "is_hebrew")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lag_ms") > 50_000).alias("late_50s"),
                 F.count_if(F.col("lag_ms") > 3_600_000).alias("late_hour"),
                 F.count_if(F.col("lag_ms") < 0).alias("ahead"),
                 F.max("lag_ms").alias("max_lag_ms")))


def digest_size_daily(digests: DataFrame) -> DataFrame:
    """Per UTC day of the window and route: digests, empty ones, messages, text sizes."""
    latest = latest_digests(digests)
    chars = F.char_length("text").cast("long")
    return (latest.groupBy(utc_day_of_ms(F.col("window_start_ms")).alias("day"), "is_hebrew")
            .agg(F.count(F.lit(1)).alias("digests"),
                 F.count_if(F.col("text") == "").alias("empty_digests"),
                 F.sum("message_count").alias("messages"),
                 F.sum(chars).alias("total_chars"),
                 F.max(chars).alias("max_chars")))


def model_latency_quantiles(replies: DataFrame) -> DataFrame:
    """Per call outcome: calls and the 50th, 95th and 99th latency percentiles.

    Exact repeats of a call row count once.
    """
    calls = replies.dropDuplicates(["digest_id", "prompt_kind", "attempt"])
    return _quantiles(calls, ["outcome"], "latency_ms", "calls", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def resume_offsets(records: DataFrame) -> DataFrame:
    """Per topic and partition: where a restarted reader resumes, records, records read twice.

    Copies of a record are first counted per offset (combined on the map
    side), then the offsets of each queue partition are counted.
    """
    per_offset = (records.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_offset.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"),
                 F.count("offset").alias("records"),
                 F.sum("_copies").alias("_rows"))
            .select("topic", "partition", "next_offset", "records",
                    (F.col("_rows") - F.col("records")).alias("reread")))


def starting_offsets_json(offsets: DataFrame) -> DataFrame:
    """Per topic, the Kafka ``startingOffsets`` JSON that resumes every partition."""
    per_topic = offsets.groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("partition").cast("string"), "next_offset")))
        .alias("_offsets"))
    return per_topic.select("topic", F.to_json(F.create_map("topic", "_offsets")).alias("starting_offsets"))


def flag_script_mismatch_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day and flag: messages whose dominant script contradicts the flag.

    The dominant script is the one with more letters, Hebrew or Arabic; texts
    with neither, or with as many of each, count as undecided.
    """
    from tidings.operators.flag_model import ARABIC_CLASS, HEBREW_CLASS, letter_count

    text = F.col("text")
    hebrew = letter_count(text, HEBREW_CLASS)
    arabic = letter_count(text, ARABIC_CLASS)
    rows = valid_messages(messages).select(utc_day(F.col("arrival_ts")).alias("day"), "is_hebrew",
                                           hebrew.alias("_h"), arabic.alias("_a"))
    contradicts = F.when(F.col("is_hebrew"), F.col("_a") > F.col("_h")).otherwise(F.col("_h") > F.col("_a"))
    return (rows.groupBy("day", "is_hebrew")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(contradicts).alias("contradicting"),
                 F.count_if(F.col("_h") == F.col("_a")).alias("undecided")))


def busiest_senders_daily(messages: DataFrame, top: int = 3) -> DataFrame:
    """Per UTC day and chat, the ``top`` senders by messages (ties to the smaller sender id).

    Relay bots that dominate a group show up here. The ranking runs over
    per-(day, chat, sender) counts.
    """
    counts = (messages.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "chat_id", "sender")
              .agg(F.count(F.lit(1)).alias("messages")))
    rank = F.row_number().over(Window.partitionBy("day", "chat_id").orderBy(F.desc("messages"), F.asc("sender")))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("day", "chat_id", "rank", "sender", "messages"))


def summary_cost_daily(replies: DataFrame) -> DataFrame:
    """Per UTC day of the call and outcome: calls, digests called, and time spent.

    Exact repeats of a call row count once. Sizes the model budget and shows
    how much of it goes to retries and refusals.
    """
    calls = replies.dropDuplicates(["digest_id", "prompt_kind", "attempt"])
    return (calls.groupBy(utc_day(F.col("called_at")).alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.countDistinct("digest_id").alias("digests"),
                 F.sum("latency_ms").cast("long").alias("latency_ms"),
                 F.max("latency_ms").alias("max_latency_ms")))


def digest_write_delay_daily(digests: DataFrame) -> DataFrame:
    """Per UTC day of the window and route: how long after a window closed its digest was written.

    Uses each digest's first version (smallest batch_id); the delay is
    written_at minus the window end, in milliseconds.
    """
    first = F.min_by(F.struct("written_at", "window_start_ms", "is_hebrew"), "batch_id")
    firsts = digests.groupBy("digest_id").agg(first.alias("_f")).select("_f.*")
    delay = F.unix_millis(F.col("written_at")) - (F.col("window_start_ms") + WINDOW_MS)
    return (firsts.groupBy(utc_day_of_ms(F.col("window_start_ms")).alias("day"), "is_hebrew")
            .agg(F.count(F.lit(1)).alias("digests"),
                 F.avg(delay).alias("avg_delay_ms"),
                 F.max(delay).alias("max_delay_ms")))


def hourly_sources(summaries: DataFrame) -> DataFrame:
    """Each hour's window summaries per route, joined in time order, with their counts.

    Failed digests are counted only; an hour with no other gives no row.
    """
    succeeded = F.col("status").isin(OK, TRUNCATED)
    hour = F.col("window_start_ms") - F.pmod(F.col("window_start_ms"), F.lit(3_600_000))
    rows = summaries.select(hour.alias("hour_start_ms"), "is_hebrew", "message_count", succeeded.alias("_good"),
                            F.struct("window_start_ms", "digest_id").alias("_order"), F.when(succeeded, F.col("text")).alias("_kept"))
    hours = rows.groupBy("hour_start_ms", "is_hebrew").agg(
        ordered_join(collect_kept()).alias("source"), F.count_if("_good").alias("digests"),
        F.sum(F.when(F.col("_good"), F.col("message_count"))).alias("messages"), F.count_if(~F.col("_good")).alias("failed"))
    return hours.filter(F.col("digests") > 0)


def published_record_history(digests: DataFrame, replies: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per digest, the records that reached the output topic, by offset, and whether its newest version did.

    Digests without a receipt and receipts without a digest have a row too.
    """
    newest = evaluate(digests, replies).select("digest_id", "status", "summary", F.col("batch_id").alias("_newest"))
    versions = digests.dropDuplicates(["digest_id", "batch_id"]).withColumn("_known", F.lit(True))
    sent = (receipts.dropDuplicates(["offset"]).select("digest_id", "batch_id", "offset")
            .join(versions, ["digest_id", "batch_id"], "left").join(newest, "digest_id", "left"))
    record = encode_record(F.coalesce("summary", "text"), F.col("date"), F.col("chat_id"), F.col("is_hebrew"), F.col("message_count"))
    records = (sent.select("digest_id", F.struct("offset", "batch_id", F.when(F.col("_known"), record).alias("value")).alias("_record"))
               .groupBy("digest_id").agg(F.sort_array(F.collect_list("_record")).alias("records")))
    both = newest.drop("summary").join(records, "digest_id", "full")
    none = F.array().cast(records.schema["records"].dataType)
    both = both.withColumn("records", F.coalesce("records", none))
    current = F.when(F.col("_newest").isNotNull(), F.exists("records", lambda r: r["batch_id"] == F.col("_newest")))
    return both.select("digest_id", "status", "records", current.alias("current"))
