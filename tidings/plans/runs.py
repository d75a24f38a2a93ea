"""The writing jobs and streams as (session, folder) runs over a folder of tables.

Each run keeps its outputs and checkpoints in a stable folder under the
cluster's checkpoint root (see :func:`tidings.session.job_folder`), derived
from the job's name and its input folder: running again over the same input
resumes or reuses what is there instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.digest import MAX_DIGEST_CHARS
from tidings.plans import jobs
from tidings.session import job_folder
from tidings.sources.tables import read_table
from tidings.sources.queue import subscribe_files
from tidings.streaming import alert_streams, bounded_stream, digest_streams, event_time, queue_streams, summary_metrics, wire_job


def digest_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write the digest and quarantine tables of the message log; return the digests."""
    out = job_folder(spark, "digest_backfill", folder)
    return jobs.digest_backfill(spark, read_table(spark, folder, "chat_messages"), out)


def message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land queue records as typed messages plus quarantine; return the messages."""
    out = job_folder(spark, "message_ingest", folder)
    return jobs.message_ingest(spark, read_table(spark, folder, "wire_records"), out)


def digest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the digest log into the keyed digest table; return the current table."""
    target = job_folder(spark, "digest_upsert", folder)
    return jobs.digest_upsert(spark, read_table(spark, folder, "digests"), target)


def summarize_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise stored digests with recorded replies as the model; return the summary table."""
    out = job_folder(spark, "summarize_digests_job", folder)
    return jobs.summarize_digests_job(spark, read_table(spark, folder, "digests"),
                                      read_table(spark, folder, "model_replies"), out)


def hanging_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise stored digests although some model calls never return; each digest has two seconds."""
    tables = [read_table(spark, folder, name) for name in ("digests", "model_replies")]
    return jobs.given_up_summaries(spark, *tables, job_folder(spark, "hanging_model_job", folder), deadline_s=2.0)


def digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job over queue records with the local extractive model."""
    out = job_folder(spark, "digest_job", folder)
    return jobs.digest_job(spark, read_table(spark, folder, "wire_records"), out)


def read_wire_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the queue records of ``folder`` as a checkpointed stream; return them read back."""
    return queue_streams.read_wire_stream(spark, folder, job_folder(spark, "read_wire_stream", folder))


def sink_digest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the digest log into encoded JSON records; return the records written."""
    return queue_streams.sink_digest_stream(spark, folder, job_folder(spark, "sink_digest_stream", folder))


def digest_stream_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log into window digests, flushing at the end of input."""
    out = job_folder(spark, "digest_stream_from_messages", folder)
    return digest_streams.digest_stream_from_messages(spark, folder, out)


def chat_count_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log through the per-chat counter; return the alerts."""
    return alert_streams.chat_count_alert_job(spark, folder, job_folder(spark, "chat_count_alert_job", folder))


def fraud_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transactions through the card-testing tracker; return the standing alerts."""
    return alert_streams.fraud_alert_job(spark, folder, job_folder(spark, "fraud_alert_job", folder))


def digest_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job as checkpointed streams over the record files, with the local model."""
    return wire_job.digest_stream_job(spark, folder, job_folder(spark, "digest_stream_job", folder))


def live_processing_time_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded digests per wall-clock window of processing, over everything available now."""
    out = job_folder(spark, "live_processing_time_digest", folder)
    return wire_job.live_processing_time_digest(spark, subscribe_files(spark, folder), out, max_digest_chars=MAX_DIGEST_CHARS)


def event_time_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time digests as a stream with a late-message side output; all windows at the end."""
    return event_time.event_time_digest_job(spark, folder, job_folder(spark, "event_time_digest_job", folder))


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Store where a restarted reader resumes, per queue partition; return the stored offsets."""
    out = job_folder(spark, "resume_offsets", folder)
    return jobs.store_resume_offsets(spark, read_table(spark, folder, "wire_records"), out)


def bounded_digest_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log into size-bounded digest shards."""
    out = job_folder(spark, "bounded_digest_stream_job", folder)
    return bounded_stream.bounded_digest_job(spark, folder, out)


def bounded_summary_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job as streams, with digests of at most 4,000 characters."""
    out = job_folder(spark, "bounded_summary_stream_job", folder)
    return wire_job.digest_stream_job(spark, folder, out, max_digest_chars=4000)


def live_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries per wall-clock window of processing, published as JSON records."""
    return wire_job.live_summary_job(spark, subscribe_files(spark, folder), job_folder(spark, "live_summary_job", folder))


def republish_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the record of every digest whose newest version never reached the output topic."""
    tables = [read_table(spark, folder, name) for name in ("digests", "model_replies", "publish_receipts")]
    return jobs.republish_summaries(spark, *tables, job_folder(spark, "republish_summaries_job", folder))


def hourly_brief_job(spark: SparkSession, folder: str) -> DataFrame:
    """One brief per hour and route, made from the hour's window summaries."""
    tables = [read_table(spark, folder, name) for name in ("digests", "model_replies")]
    return jobs.hourly_briefs(spark, *tables, job_folder(spark, "hourly_brief_job", folder))


def late_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the event-time digests that lost late messages by complete ones; return those."""
    return jobs.correct_late_digests(spark, read_table(spark, folder, "chat_messages"), job_folder(spark, "late_correction_job", folder))


def summary_metrics_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors and results of the streaming summary step per hour and route."""
    return summary_metrics.summary_metrics_job(spark, folder, read_table(spark, folder, "model_replies"),
                                               job_folder(spark, "summary_metrics_stream_job", folder))
