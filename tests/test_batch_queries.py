"""Every batch query against the SQL of its expected result, on regular and on odd tables."""

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck, folder
from tidings.plans import batch
from tidings.plans import expected_sql as sql

QUANTILE_TOLERANCE = {"p50": 0.05, "p90": 0.05, "p95": 0.05, "p99": 0.05}

CASES = [
    ("filter_hebrew", batch.filter_hebrew, sql.FILTER_HEBREW_SQL, None),
    ("filter_arabic", batch.filter_arabic, sql.FILTER_ARABIC_SQL, None),
    ("route_and_merge", batch.route_and_merge, sql.ROUTE_AND_MERGE_SQL, None),
    ("word_count", batch.word_count, sql.WORD_COUNT_SQL, None),
    ("filter_word_band", batch.filter_word_band, sql.FILTER_WORD_BAND_SQL, None),
    ("assign_event_time", batch.assign_event_time, sql.ASSIGN_EVENT_TIME_SQL, None),
    ("window_processing_time", batch.window_processing_time, sql.WINDOW_PROCESSING_TIME_SQL, None),
    ("window_digest", batch.window_digest, sql.WINDOW_DIGEST_SQL, None),
    ("window_digest_split", batch.window_digest_split, sql.WINDOW_DIGEST_SPLIT_SQL, None),
    ("chat_window_digest", batch.chat_window_digest, sql.CHAT_WINDOW_DIGEST_SQL, None),
    ("agg_ordered_concat", batch.agg_ordered_concat, sql.AGG_ORDERED_CONCAT_SQL, None),
    ("agg_message_count", batch.agg_message_count, sql.AGG_MESSAGE_COUNT_SQL, None),
    ("agg_first_message", batch.agg_first_message, sql.AGG_FIRST_MESSAGE_SQL, None),
    ("dedup_redelivered_messages", batch.dedup_redelivered_messages, sql.DEDUP_REDELIVERED_MESSAGES_SQL, None),
    ("agg_chat_count", batch.agg_chat_count, sql.AGG_CHAT_COUNT_SQL, None),
    ("chat_count_alert", batch.chat_count_alert, sql.CHAT_COUNT_ALERT_SQL, None),
    ("stream_watermark", batch.stream_watermark, sql.STREAM_WATERMARK_SQL, None),
    ("window_late_data", batch.window_late_data, sql.WINDOW_LATE_DATA_SQL, None),
    ("chat_activity_daily", batch.chat_activity_daily, sql.CHAT_ACTIVITY_DAILY_SQL, None),
    ("top_chats_daily", batch.top_chats_daily, sql.TOP_CHATS_DAILY_SQL, None),
    ("hot_chats", batch.hot_chats, sql.HOT_CHATS_SQL, None),
    ("approx_distinct_senders", batch.approx_distinct_senders, sql.APPROX_DISTINCT_SENDERS_SQL,
     {"senders_est": 0.05}),
    ("word_count_quantiles", batch.word_count_quantiles, sql.WORD_COUNT_QUANTILES_SQL, QUANTILE_TOLERANCE),
    ("event_lag_quantiles", batch.event_lag_quantiles, sql.EVENT_LAG_QUANTILES_SQL, QUANTILE_TOLERANCE),
    ("lateness_report", batch.lateness_report, sql.LATENESS_REPORT_SQL, None),
    ("decode_messages", batch.decode_messages, sql.DECODE_MESSAGES_SQL, None),
    ("quarantine_messages", batch.quarantine_messages, sql.QUARANTINE_MESSAGES_SQL, None),
    ("dedup_wire_replays", batch.dedup_wire_replays, sql.DEDUP_WIRE_REPLAYS_SQL, None),
    ("ingest_quality_daily", batch.ingest_quality_daily, sql.INGEST_QUALITY_DAILY_SQL, None),
    ("resume_offsets", batch.resume_offsets, sql.RESUME_OFFSETS_SQL, None),
    ("tail_half", batch.tail_half, sql.TAIL_HALF_SQL, None),
    ("join_choices", batch.join_choices, sql.JOIN_CHOICES_SQL, None),
    ("digest_size_daily", batch.digest_size_daily, sql.DIGEST_SIZE_DAILY_SQL, None),
    ("model_latency_quantiles", batch.model_latency_quantiles, sql.MODEL_LATENCY_QUANTILES_SQL,
     QUANTILE_TOLERANCE),
    ("summarize_rows", batch.summarize_rows, sql.SUMMARIZE_ROWS_SQL, None),
    ("summarize_retry", batch.summarize_retry, sql.SUMMARIZE_RETRY_SQL, None),
    ("summarize_deadline", batch.summarize_deadline, sql.SUMMARIZE_DEADLINE_SQL, None),
    ("summarize_refusal_fallback", batch.summarize_refusal_fallback, sql.SUMMARIZE_REFUSAL_FALLBACK_SQL, None),
    ("summarize_passthrough", batch.summarize_passthrough, sql.SUMMARIZE_PASSTHROUGH_SQL, None),
    ("summarize_window_drop_errors", batch.summarize_window_drop_errors,
     sql.SUMMARIZE_WINDOW_DROP_ERRORS_SQL, None),
    ("summarize_skip_empty", batch.summarize_skip_empty, sql.SUMMARIZE_SKIP_EMPTY_SQL, None),
    ("project_summary", batch.project_summary, sql.PROJECT_SUMMARY_SQL, None),
    ("summary_records_replay", batch.summary_records_replay, sql.SUMMARY_RECORDS_REPLAY_SQL, None),
    ("summary_audit", batch.summary_audit, sql.SUMMARY_AUDIT_SQL, None),
    ("keyed_alerts", batch.keyed_alerts, sql.KEYED_ALERTS_SQL, None),
    ("small_then_large_alerts", batch.small_then_large_alerts, sql.SMALL_THEN_LARGE_ALERTS_SQL, None),
    ("alerts_daily", batch.alerts_daily, sql.ALERTS_DAILY_SQL, None),
    ("event_time_digest", batch.event_time_digest, sql.EVENT_TIME_DIGEST_SQL, None),
    ("flag_script_mismatch_daily", batch.flag_script_mismatch_daily, sql.FLAG_SCRIPT_MISMATCH_DAILY_SQL, None),
    ("busiest_senders_daily", batch.busiest_senders_daily, sql.BUSIEST_SENDERS_DAILY_SQL, None),
    ("summary_cost_daily", batch.summary_cost_daily, sql.SUMMARY_COST_DAILY_SQL, None),
    ("digest_write_delay_daily", batch.digest_write_delay_daily, sql.DIGEST_WRITE_DELAY_DAILY_SQL, None),
    ("encode_digests", batch.encode_digests, sql.ENCODE_DIGESTS_SQL, None),
    ("build_prompt", batch.build_prompt, sql.BUILD_PROMPT_SQL, None),
    ("window_digest_bounded", batch.window_digest_bounded, sql.WINDOW_DIGEST_BOUNDED_SQL, None),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,expected,approx", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, tables, name, query, expected, approx):
    where = folder(tables)
    con = duck(where)
    assert_same_rows(spark_rows(query(spark, where)), duck_rows(con, expected), approx_columns=approx)


@pytest.mark.parametrize("max_chars", [300, 2000])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bounded_digests_pack_shards_in_arrival_order(spark, tables, max_chars):
    from tidings.operators import digest
    from tidings.sources.tables import read_table

    where = folder(tables)
    got = digest.window_digest_bounded(read_table(spark, where, "chat_messages"), max_chars=max_chars,
                                       block_us=5_000_000)
    rows = spark_rows(got)
    assert_same_rows(rows, duck_rows(duck(where), sql.window_digest_bounded_sql(max_chars)))
    assert any(r[2] > 0 for r in rows[1])
