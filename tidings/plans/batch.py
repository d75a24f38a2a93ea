"""Batch queries over a folder of tables, one function per query.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import text as textfn
from tidings.functions.time import event_time
from tidings.functions.wire import encode_record
from tidings.operators import alerts, dedup, digest, flag_model, ingest, reports, routing, summarize, watermark
from tidings.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_messages")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wire_records")


def _digests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digests")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_replies")


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


# --- messages: routing, words, windows --------------------------------------------------

def filter_hebrew(spark: SparkSession, folder: str) -> DataFrame:
    """Messages routed to the Hebrew summary (flag true)."""
    return routing.filter_hebrew(_messages(spark, folder))


def filter_arabic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages routed to the Arabic summary (flag false)."""
    return routing.filter_arabic(_messages(spark, folder))


def route_and_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Both routes from one scan, as (seq, route)."""
    return routing.route_and_merge(_messages(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per message, as the length band counts them."""
    return _messages(spark, folder).select("seq", textfn.word_count(F.col("text")).alias("words"))


def filter_word_band(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of useful length (5 to 219 words) with their word count."""
    words = _messages(spark, folder).select("seq", textfn.word_count(F.col("text")).alias("words"))
    return words.filter(textfn.in_word_band(F.col("words")))


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's event time, read from ``date`` as epoch milliseconds."""
    return _messages(spark, folder).select("seq", event_time(F.col("date")).alias("event_ts"))


def window_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's 120-second arrival window."""
    return digest.window_assignment(_messages(spark, folder))


def window_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One digest per 120-second arrival window and route."""
    return digest.window_digest(_messages(spark, folder))


def window_digest_split(spark: SparkSession, folder: str, shards: int = 4) -> DataFrame:
    """Window digests cut into shards by seq, for hot windows."""
    return digest.window_digest_split(_messages(spark, folder), shards)


def chat_window_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One digest per 120-second arrival window, route and chat."""
    return digest.chat_window_digest(_messages(spark, folder))


def window_digest_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Window digests packed in arrival order into shards of bounded size."""
    return digest.window_digest_bounded(_messages(spark, folder))


def agg_ordered_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Per window and route, the kept texts joined in arrival order."""
    return digest.ordered_concat(_messages(spark, folder))


def agg_message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per window and route, the count of all messages."""
    return digest.message_count(_messages(spark, folder))


def agg_first_message(spark: SparkSession, folder: str) -> DataFrame:
    """Per window and route, the first message's seq, date and chat."""
    return digest.first_message(_messages(spark, folder))


def dedup_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message at its first delivery."""
    return dedup.first_deliveries(_messages(spark, folder))


# --- messages: counters, watermarks, reports --------------------------------------------

def agg_chat_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with its chat's running count."""
    return alerts.chat_counts(_messages(spark, folder))


def chat_count_alert(spark: SparkSession, folder: str) -> DataFrame:
    """An alert on every fifth message of a chat."""
    return alerts.chat_count_alerts(_messages(spark, folder))


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50-second watermark each message meets, and whether it is late."""
    return watermark.stream_watermark(_messages(spark, folder))


def window_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Whether an event-time window still accepts each message."""
    return watermark.window_late_data(_messages(spark, folder))


def chat_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity per chat."""
    return reports.chat_activity_daily(_messages(spark, folder))


def top_chats_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest chats of each day."""
    return reports.top_chats_daily(_messages(spark, folder))


def hot_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Chats holding at least 1% of all messages."""
    return reports.hot_chats(_messages(spark, folder))


def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct senders per window and route, counted exactly."""
    return reports.approx_distinct_senders(_messages(spark, folder))


def word_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily word-count percentiles per route."""
    return reports.word_count_quantiles(_messages(spark, folder))


def event_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-lag percentiles per route."""
    return reports.event_lag_quantiles(_messages(spark, folder))


def lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lateness counts per route."""
    return reports.lateness_report(_messages(spark, folder))


# --- queue records ------------------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted queue payloads as typed messages."""
    return ingest.decode_messages(_records(spark, folder))


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected queue payloads with a reason each."""
    return ingest.quarantine_messages(_records(spark, folder))


def dedup_wire_replays(spark: SparkSession, folder: str) -> DataFrame:
    """One record per (topic, partition, offset)."""
    return dedup.distinct_records(_records(spark, folder))


def ingest_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily record counts by decode outcome, each record once."""
    return ingest.ingest_quality_daily(dedup.distinct_records(_records(spark, folder)))


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: the resume offset, records and rereads."""
    return reports.resume_offsets(_records(spark, folder))


# --- stored digests and model replies -----------------------------------------------------

def encode_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest rows as the JSON records of the output topic."""
    d = _digests(spark, folder)
    value = encode_record(F.col("text"), F.col("date"), F.col("chat_id"), F.col("is_hebrew"),
                          F.col("message_count"))
    return d.select("digest_id", "batch_id", value.alias("value"))


def build_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Each digest wrapped in the summary instruction as a chat request."""
    d = _digests(spark, folder)
    return d.select("digest_id", "batch_id", textfn.build_prompt(F.col("text")).alias("messages"))


def tail_half(spark: SparkSession, folder: str) -> DataFrame:
    """Each digest cut to its second half."""
    d = _digests(spark, folder)
    return d.select("digest_id", "batch_id", textfn.tail_half(F.col("text")).alias("tail"))


def join_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Completions of each recorded call joined into one summary."""
    r = _replies(spark, folder).filter(F.col("choices").isNotNull())
    return r.select("digest_id", "prompt_kind", "attempt", textfn.join_choices(F.col("choices")).alias("summary"))


def digest_size_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily size profile of the latest digest versions per route."""
    return reports.digest_size_daily(_digests(spark, folder))


def model_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latency percentiles of model calls per outcome."""
    return reports.model_latency_quantiles(_replies(spark, folder))


def summarize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each digest summarised under the policy, recorded replies as the model."""
    return summarize.summarize_rows(_digests(spark, folder), _replies(spark, folder))


def summarize_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Retries on the whole text per digest."""
    return summarize.summarize_retry(_digests(spark, folder), _replies(spark, folder))


def summarize_deadline(spark: SparkSession, folder: str) -> DataFrame:
    """Time spent per digest and whether it ran out of time."""
    return summarize.summarize_deadline(_digests(spark, folder), _replies(spark, folder))


def summarize_refusal_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Refused digests retried on their second half."""
    return summarize.summarize_refusal_fallback(_digests(spark, folder), _replies(spark, folder))


def summarize_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Failed digests published unsummarised, with the reason."""
    return summarize.summarize_passthrough(_digests(spark, folder), _replies(spark, folder))


def summarize_window_drop_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Successful summaries only."""
    return summarize.summarize_window_drop_errors(_digests(spark, folder), _replies(spark, folder))


def summarize_skip_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries with no call for empty digests."""
    return summarize.summarize_skip_empty(_digests(spark, folder), _replies(spark, folder))


def project_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First-attempt summaries in place of the text, count reset to 1."""
    return summarize.project_summary(_digests(spark, folder), _replies(spark, folder))


def summary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summary metrics per route and status."""
    return summarize.summary_audit(_digests(spark, folder), _replies(spark, folder))


# --- transactions -------------------------------------------------------------------------

def keyed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per transaction."""
    return alerts.keyed_alerts(_transactions(spark, folder))


def small_then_large_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Small charges directly followed by large ones within a minute."""
    return alerts.small_then_large_alerts(_transactions(spark, folder))


def alerts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily card-testing alerts and accounts."""
    return alerts.alerts_daily(alerts.small_then_large_alerts(_transactions(spark, folder)))


def infer_missing_flag(spark: SparkSession, folder: str) -> DataFrame:
    """A route flag predicted from text for every message with text."""
    return flag_model.infer_missing_flag(_messages(spark, folder))


def event_time_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time digests in batch: late messages left out, every window emitted."""
    return watermark.event_time_digest(_messages(spark, folder))


def flag_script_mismatch_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count of messages whose script contradicts their route flag."""
    return reports.flag_script_mismatch_daily(_messages(spark, folder))


def busiest_senders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest senders of each chat and day."""
    return reports.busiest_senders_daily(_messages(spark, folder))


def summary_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Model calls, digests and time spent per day and outcome."""
    return reports.summary_cost_daily(_replies(spark, folder))


def summary_records_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The records published for each digest, and whether its newest version is among them."""
    return reports.published_record_history(_digests(spark, folder), _replies(spark, folder),
                                            read_table(spark, folder, "publish_receipts"))


def digest_write_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Delay between a window's end and its digest's first write, per day and route."""
    return reports.digest_write_delay_daily(_digests(spark, folder))
