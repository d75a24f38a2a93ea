"""Streams equal their batch forms, for any split into micro-batches and across restarts."""

import os
import tempfile

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import folder
from tests.streams import split_table
from tidings.plans import batch
from tidings.sources.tables import read_table
from tidings.streaming import alert_streams, bounded_stream, digest_streams, queue_streams


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tidings-stream-")


@pytest.mark.parametrize("parts", [1, 4])
def test_read_wire_stream_lands_every_row_once(spark, parts):
    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "wire_records", src, parts, ["partition", "offset"])
    landed = queue_streams.read_wire_stream(spark, src, out, max_files_per_trigger=1)
    expected = read_table(spark, folder("odd"), "wire_records")
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_read_wire_stream_restart_neither_loses_nor_repeats(spark):
    src, out = _fresh(), _fresh()
    split_table(folder("sf0.01"), "wire_records", src, 6, ["timestamp"], stop=3)
    queue_streams.read_wire_stream(spark, src, out, max_files_per_trigger=1)
    split_table(folder("sf0.01"), "wire_records", src, 6, ["timestamp"], start=3)
    landed = queue_streams.read_wire_stream(spark, src, out, max_files_per_trigger=1)
    expected = read_table(spark, folder("sf0.01"), "wire_records")
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_sink_digest_stream_writes_each_record_once(spark):
    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "digests", src, 3, ["written_at", "digest_id"])
    written = queue_streams.sink_digest_stream(spark, src, out, max_files_per_trigger=1)
    expected = spark_rows(batch.encode_digests(spark, folder("odd")).select("value"))
    assert_same_rows(spark_rows(written), expected)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_streaming_digests_equal_backfill(spark, tables):
    src, out = _fresh(), _fresh()
    split_table(folder(tables), "chat_messages", src, 5, ["arrival_ts", "seq"])
    streamed = digest_streams.digest_stream_from_messages(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(streamed), spark_rows(batch.window_digest(spark, folder(tables))))


def test_streaming_digests_restart_emits_each_window_once(spark):
    src, out = _fresh(), _fresh()
    split_table(folder("sf0.01"), "chat_messages", src, 6, ["arrival_ts", "seq"], stop=2)
    first = digest_streams.digest_stream_from_messages(spark, src, out, max_files_per_trigger=1)
    emitted_early = first.count()
    split_table(folder("sf0.01"), "chat_messages", src, 6, ["arrival_ts", "seq"], start=2)
    streamed = digest_streams.digest_stream_from_messages(spark, src, out, max_files_per_trigger=1)
    assert emitted_early > 0
    assert_same_rows(spark_rows(streamed), spark_rows(batch.window_digest(spark, folder("sf0.01"))))


def test_chat_count_alert_stream_continues_across_restart(spark):
    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "chat_messages", src, 6, ["arrival_ts", "seq"], stop=3)
    alert_streams.chat_count_alert_job(spark, src, out, max_files_per_trigger=1)
    split_table(folder("odd"), "chat_messages", src, 6, ["arrival_ts", "seq"], start=3)
    alerts = alert_streams.chat_count_alert_job(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(alerts.select("chat_id", "seq", "chat_count")),
                     spark_rows(batch.chat_count_alert(spark, folder("odd"))))


@pytest.mark.parametrize("parts", [1, 7])
def test_fraud_alert_stream_handles_late_rows(spark, parts):
    src, out = _fresh(), _fresh()
    # Arrival order is seq order; about 3% of rows arrive hours after their ts.
    split_table(folder("sf0.01"), "transactions", src, parts, ["seq"])
    alerts = alert_streams.fraud_alert_job(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(alerts), spark_rows(batch.small_then_large_alerts(spark, folder("sf0.01"))))


def test_wire_stream_job_equals_batch_job_and_restart_calls_nothing_again(spark):
    from pyspark.sql import functions as F

    from tidings.plans import jobs
    from tidings.streaming import wire_job

    src, out = _fresh(), _fresh()
    # Replays make some records appear twice, possibly in different files.
    split_table(folder("odd"), "wire_records", src, 6, ["timestamp", "partition", "offset"], stop=3)
    wire_job.digest_stream_job(spark, src, out, max_files_per_trigger=1, end_of_input=False)
    split_table(folder("odd"), "wire_records", src, 6, ["timestamp", "partition", "offset"], start=3)
    streamed = wire_job.digest_stream_job(spark, src, out, max_files_per_trigger=1)
    batch_out = jobs.digest_job(spark, read_table(spark, folder("odd"), "wire_records"), _fresh())
    cols = ["window_start_ms", "is_hebrew", "digest", "date", "chat_id", "message_count"]
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch_out.select(*cols)))

    class Refuse:
        def complete(self, request):
            raise AssertionError("a published digest was sent again")

    published = []
    again = wire_job.digest_stream_job(spark, src, out, model_factory=Refuse,
                                       publish=lambda records: published.append(records.count()))
    assert again.count() == streamed.count()
    assert sum(published) == 0
    quarantine = wire_job.landed_quarantine(spark, out)
    distinct = read_table(spark, folder("odd"), "wire_records").dropDuplicates(["topic", "partition", "offset"])
    rejected = batch.ingest.quarantine_messages(distinct)
    assert_same_rows(spark_rows(quarantine), spark_rows(rejected))
    assert streamed.filter(F.col("status") != "ok").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_event_time_stream_equals_batch_and_expected_sql(spark, tables):
    from tests.compare import duck_rows
    from tests.conftest import duck
    from tidings.operators import watermark
    from tidings.plans import expected_sql
    from tidings.streaming import event_time

    src, out = _fresh(), _fresh()
    split_table(folder(tables), "chat_messages", src, 5, ["arrival_ts", "seq"])
    streamed = spark_rows(event_time.event_time_digest_job(spark, src, out, max_files_per_trigger=1))
    expected = duck_rows(duck(folder(tables)), expected_sql.EVENT_TIME_DIGEST_SQL)
    assert_same_rows(streamed, expected)
    batch_form = spark_rows(watermark.event_time_digest(read_table(spark, folder(tables), "chat_messages")))
    assert_same_rows(batch_form, expected)
    late = event_time.late_messages(spark, out).count()
    marked = watermark.window_late_data(read_table(spark, folder(tables), "chat_messages"))
    assert late == marked.filter("dropped").count()


def test_chat_count_alert_stream_prints_and_writes(spark):
    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "chat_messages", src, 3, ["arrival_ts", "seq"])
    alerts = alert_streams.chat_count_alert_job(spark, src, out, max_files_per_trigger=1, console=True)
    assert_same_rows(spark_rows(alerts), spark_rows(batch.chat_count_alert(spark, folder("odd"))))


def test_wire_stream_job_publishes_each_record_once(spark):
    src, out = _fresh(), _fresh()
    split_table(folder("sf0.01"), "wire_records", src, 3, ["timestamp", "partition", "offset"])
    from tidings.streaming import wire_job

    published = []
    results = wire_job.digest_stream_job(spark, src, out, max_files_per_trigger=1,
                                         publish=lambda records: published.extend(r.value for r in records.collect()))
    assert len(published) == results.count()


def _wire_digests(results):
    keys = [c for c in ("window_start_ms", "is_hebrew", "shard") if c in results.columns]
    return spark_rows(results.select(*keys, "digest", "date", "chat_id", "message_count"))


def test_long_running_digest_stream_matches_the_batch_job(spark):
    from tidings.plans import jobs
    from tidings.sources.queue import subscribe_files
    from tidings.streaming import wire_job

    src, out = _fresh(), _fresh()
    split_table(folder("sf0.01"), "wire_records", src, 3, ["timestamp", "partition", "offset"])
    source = subscribe_files(spark, src, max_files_per_trigger=1)
    queries = wire_job.start_digest_stream(spark, source, out, trigger="1 second", delay_ms=0)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    live = jobs.window_summaries(spark, out, jobs.window_keys())
    batch_out = jobs.digest_job(spark, read_table(spark, folder("sf0.01"), "wire_records"), _fresh())
    assert 0 < live.count() < batch_out.count()
    wire_job.close_open_windows(spark, out)
    live = jobs.window_summaries(spark, out, jobs.window_keys())
    assert_same_rows(_wire_digests(live), _wire_digests(batch_out))


@pytest.mark.parametrize("order", [["timestamp"], ["partition", "offset"]])
def test_wire_stream_job_equals_batch_for_any_order_and_for_input_added_later(spark, order):
    from tidings.plans import jobs
    from tidings.streaming import wire_job

    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "wire_records", src, 4, order, start=2, reverse=True)
    wire_job.digest_stream_job(spark, src, out, max_files_per_trigger=1)
    split_table(folder("odd"), "wire_records", src, 4, order, stop=2, reverse=True)
    streamed = wire_job.digest_stream_job(spark, src, out, max_files_per_trigger=1)
    batch_out = jobs.digest_job(spark, read_table(spark, folder("odd"), "wire_records"), _fresh())
    assert_same_rows(_wire_digests(streamed), _wire_digests(batch_out))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bounded_digest_stream_equals_batch_packing(spark, tables):
    from tidings.operators import digest
    from tidings.streaming import bounded_stream

    src, out = _fresh(), _fresh()
    split_table(folder(tables), "chat_messages", src, 3, ["arrival_ts", "seq"])
    streamed = bounded_stream.bounded_digest_job(spark, src, out, max_chars=400, max_files_per_trigger=1)
    batch_form = digest.window_digest_bounded(read_table(spark, folder(tables), "chat_messages"), max_chars=400)
    assert_same_rows(spark_rows(streamed), spark_rows(batch_form))


def test_wire_stream_job_with_bounded_digests_equals_batch_packing(spark):
    from tidings.plans import jobs
    from tidings.streaming import wire_job

    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "wire_records", src, 3, ["timestamp", "partition", "offset"])
    streamed = wire_job.digest_stream_job(spark, src, out, max_files_per_trigger=1, max_digest_chars=400)
    batch_out = jobs.digest_job(spark, read_table(spark, folder("odd"), "wire_records"), _fresh(),
                                max_digest_chars=400)
    cols = ["window_start_ms", "is_hebrew", "shard", "digest", "date", "chat_id", "message_count"]
    assert streamed.filter("shard > 0").count() > 0
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch_out.select(*cols)))


MESSAGE_JOBS = {
    "digests": (digest_streams.digest_stream_from_messages, batch.window_digest),
    "bounded": (bounded_stream.bounded_digest_job, batch.window_digest_bounded),
    "chats": (alert_streams.chat_count_alert_job, batch.chat_count_alert),
}


@pytest.mark.parametrize("job", sorted(MESSAGE_JOBS))
def test_message_streams_equal_batch_for_files_in_reverse_and_added_later(spark, job):
    stream, expected = MESSAGE_JOBS[job]
    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "chat_messages", src, 4, ["arrival_ts", "seq"], start=2, reverse=True)
    stream(spark, src, out, max_files_per_trigger=1)
    split_table(folder("odd"), "chat_messages", src, 4, ["arrival_ts", "seq"], stop=2, reverse=True)
    assert_same_rows(spark_rows(stream(spark, src, out, max_files_per_trigger=1)), spark_rows(expected(spark, folder("odd"))))


def test_fraud_alerts_equal_batch_for_files_in_reverse_order_of_time(spark):
    src, out = _fresh(), _fresh()
    split_table(folder("odd"), "transactions", src, 5, ["ts", "seq"], reverse=True)
    alerts = alert_streams.fraud_alert_job(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(alerts), spark_rows(batch.small_then_large_alerts(spark, folder("odd"))))


def test_streams_read_a_table_stored_as_a_folder(spark):
    src = _fresh()
    for name, order in (("chat_messages", ["seq"]), ("wire_records", ["offset"])):
        parts = os.path.join(src, f"{name}.parquet")
        os.mkdir(parts)
        split_table(folder("odd"), name, parts, 3, order)
    digests = digest_streams.digest_stream_from_messages(spark, src, _fresh())
    assert_same_rows(spark_rows(digests), spark_rows(batch.window_digest(spark, folder("odd"))))
    landed = queue_streams.read_wire_stream(spark, src, _fresh())
    assert landed.count() == read_table(spark, folder("odd"), "wire_records").count()
