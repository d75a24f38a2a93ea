"""Writing jobs: results, reruns that change nothing, and the live model path."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck, folder
from tidings.functions.text import DIGEST_SEPARATOR
from tidings.operators import digest, model_calls, watermark
from tidings.plans import batch, jobs
from tidings.plans import expected_sql as sql
from tidings.sources.files import child_dirs, latest_snapshot, next_snapshot
from tidings.sources.queue import subscribe_files
from tidings.sources.tables import read_table
from tidings.streaming import wire_job


def test_digest_backfill_writes_digests_and_quarantine_and_rerun_is_stable(spark, scratch):
    where = folder("odd")
    messages = read_table(spark, where, "chat_messages")
    first = spark_rows(jobs.digest_backfill(spark, messages, scratch))
    assert_same_rows(first, duck_rows(duck(where), sql.WINDOW_DIGEST_SQL))
    again = spark_rows(jobs.digest_backfill(spark, messages, scratch))
    assert_same_rows(again, first)
    quarantine = jobs.backfill_quarantine(spark, scratch)
    expected = messages.filter(F.col("text").isNull() | F.col("is_hebrew").isNull()).count()
    assert quarantine.count() == expected
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_flag", "null_text"}


def test_message_ingest_lands_every_distinct_record_once(spark, scratch):
    where = folder("odd")
    records = read_table(spark, where, "wire_records")
    messages = jobs.message_ingest(spark, records, scratch)
    first_count = messages.count()
    again = jobs.message_ingest(spark, records, scratch)
    assert again.count() == first_count
    quarantine = jobs.landed_quarantine(spark, scratch)
    distinct = records.dropDuplicates(["topic", "partition", "offset"]).count()
    assert messages.count() + quarantine.count() == distinct
    assert_same_rows(spark_rows(quarantine), duck_rows(duck(where), sql.QUARANTINE_MESSAGES_SQL.replace(
        "FROM wire_records", 'FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM wire_records)')))
    keys = messages.select("topic", "partition", "offset").unionByName(
        quarantine.select("topic", "partition", "offset"))
    assert keys.distinct().count() == distinct
    assert_same_rows(spark_rows(messages),
                     duck_rows(duck(where), sql.DECODE_MESSAGES_SQL.replace(
                         "FROM wire_records", 'FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM wire_records)')))


def test_message_ingest_resumes_after_partial_run(spark, scratch):
    where = folder("sf0.01")
    records = read_table(spark, where, "wire_records")
    part = records.filter(F.col("partition") < 6)
    jobs.message_ingest(spark, part, scratch)
    full = jobs.message_ingest(spark, records, scratch)
    quarantine = jobs.landed_quarantine(spark, scratch)
    distinct = records.dropDuplicates(["topic", "partition", "offset"]).count()
    assert full.count() + quarantine.count() == distinct


def test_digest_upsert_keeps_latest_version_and_replay_changes_nothing(spark, scratch):
    digests = read_table(spark, folder("odd"), "digests")
    early = digests.filter(F.col("batch_id") < 100)
    jobs.digest_upsert(spark, early, scratch)
    merged = jobs.digest_upsert(spark, digests, scratch)
    replayed = jobs.digest_upsert(spark, digests, scratch)
    expected = batch.dedup.latest_digests(digests)
    for table in (merged, replayed):
        assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    assert merged.select("digest_id").distinct().count() == merged.count()


def test_digest_upsert_rewrites_only_touched_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "DIGESTS_PER_BUCKET", 10)
    digests = read_table(spark, folder("sf0.01"), "digests")
    low, high = digests.agg(F.min("digest_id"), F.max("digest_id")).first()
    jobs.digest_upsert(spark, digests, scratch)
    newer = digests.filter(F.col("digest_id").isin(low, high)).withColumn("batch_id", F.lit(10**6)).withColumn("text", F.lit("new"))
    merged = jobs.digest_upsert(spark, newer, scratch)
    expected = batch.dedup.latest_digests(digests.unionByName(newer))
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    assert set(child_dirs(spark, latest_snapshot(spark, scratch))) == {f"bucket={low // 10}", f"bucket={high // 10}"}


def test_digest_upsert_ignores_an_unfinished_merge_and_takes_empty_updates(spark, scratch):
    digests = read_table(spark, folder("odd"), "digests")
    assert jobs.digest_upsert(spark, digests.limit(0), scratch).count() == 0
    count = jobs.digest_upsert(spark, digests, scratch).count()
    assert jobs.digest_upsert(spark, digests.limit(0), scratch).count() == count
    # Made up for the test: a merge that stopped before it was committed.
    digests.limit(1).write.parquet(next_snapshot(spark, scratch) + "/bucket=0")
    assert jobs.current_digests(spark, scratch).count() == count


def test_live_policy_engine_equals_column_policy(spark, scratch):
    where = folder("odd")
    live = jobs.summarize_digests_job(spark, read_table(spark, where, "digests"),
                                      read_table(spark, where, "model_replies"), scratch)
    columns = batch.summarize_rows(spark, where)
    assert live.exceptAll(columns).count() == 0 and columns.exceptAll(live).count() == 0


def test_summarize_job_rerun_makes_no_new_calls(spark, scratch):
    where = folder("sf0.01")
    digests, replies = read_table(spark, where, "digests"), read_table(spark, where, "model_replies")
    first = jobs.summarize_digests_job(spark, digests, replies, scratch)
    n = first.count()

    class Refuse:
        def complete(self, request):
            raise AssertionError("no call expected on a rerun")

    again = jobs.summarize_digests_job(spark, digests, replies, scratch, model_factory=Refuse)
    assert again.count() == n
    records = jobs.published_records(spark, scratch)
    assert records.count() == n


def test_digest_job_summarises_every_window_once(spark, scratch):
    where = folder("sf0.01")
    out = jobs.digest_job(spark, read_table(spark, where, "wire_records"), scratch,
                          model_factory=model_calls.ExtractiveModel)
    keys = out.select("window_start_ms", "is_hebrew")
    assert keys.distinct().count() == out.count()
    got = out.select("window_start_ms", "is_hebrew", "digest", "date", "chat_id", "message_count")
    assert_same_rows(spark_rows(got), duck_rows(duck(where), sql.WIRE_DIGESTS_SQL))
    assert out.filter(F.col("status") == "failed").filter(F.col("text") != F.col("digest")).count() == 0


def test_resume_offsets_are_stored_with_kafka_starting_offsets(spark, scratch):
    import json as _json

    where = folder("odd")
    stored = jobs.store_resume_offsets(spark, read_table(spark, where, "wire_records"), scratch)
    assert_same_rows(spark_rows(stored), duck_rows(duck(where), sql.RESUME_OFFSETS_SQL))
    starting = spark.read.json(jobs.latest_snapshot(spark, os.path.join(scratch, "starting_offsets"))).collect()
    by_topic = {r.topic: _json.loads(r.starting_offsets)[r.topic] for r in starting}
    for row in stored.collect():
        assert by_topic[row.topic][str(row.partition)] == row.next_offset


def test_summary_job_drop_and_reset_options(spark, scratch):
    import json as _json

    where = folder("sf0.01")
    digests, replies = read_table(spark, where, "digests"), read_table(spark, where, "model_replies")
    results = jobs.summarize_digests_job(spark, digests, replies, scratch, on_error="drop", reset_count=True)
    failed = results.filter(F.col("status") == "failed").count()
    records = [_json.loads(r.value) for r in jobs.published_records(spark, scratch).collect()]
    assert len(records) == results.count() - failed
    assert all(r["message_count"] == 1 for r in records)


def test_live_processing_time_digest_keeps_every_accepted_message(spark, scratch):
    from tidings.operators import ingest
    from tidings.sources.queue import subscribe_files
    from tidings.streaming import wire_job

    where = folder("odd")
    digests = wire_job.live_processing_time_digest(spark, subscribe_files(spark, where), scratch)
    accepted = ingest.decode_messages(read_table(spark, where, "wire_records")
                                      .dropDuplicates(["topic", "partition", "offset"]))
    per_route = {r.is_hebrew: r["count"] for r in accepted.groupBy("is_hebrew").count().collect()}
    counted = {r.is_hebrew: r.n for r in digests.groupBy("is_hebrew").agg(F.sum("message_count").alias("n")).collect()}
    assert counted == per_route
    assert digests.select("window_start_ms", "is_hebrew").distinct().count() == digests.count()


def test_digest_job_with_bounded_digests(spark, scratch):
    where = folder("sf0.01")
    out = jobs.digest_job(spark, read_table(spark, where, "wire_records"), scratch,
                          model_factory=model_calls.ExtractiveModel, max_digest_chars=400)
    assert "shard" in out.columns
    assert out.select("window_start_ms", "is_hebrew", "shard").distinct().count() == out.count()
    assert out.filter(F.col("shard") > 0).count() > 0
    whole = out.groupBy("window_start_ms", "is_hebrew").agg(F.sum("message_count").alias("n"))
    expected = duck_rows(duck(where), "SELECT window_start_ms, is_hebrew, message_count AS n FROM ("
                         + sql.WIRE_DIGESTS_SQL + ")")
    assert_same_rows(spark_rows(whole), expected)
    longest = out.agg(F.max(F.char_length("digest"))).first()[0]
    alone = out.filter(F.char_length("digest") > 400).filter(F.col("digest").contains(DIGEST_SEPARATOR))
    assert longest <= 6000 and alone.count() == 0


def test_jobs_take_up_new_records_and_newer_digest_versions(spark, scratch):
    where = folder("odd")
    records, digests, replies = (read_table(spark, where, name) for name in ("wire_records", "digests", "model_replies"))
    jobs.digest_job(spark, records.where("offset % 2 = 0"), scratch)
    again = jobs.digest_job(spark, records, scratch)
    assert_same_rows(spark_rows(again), spark_rows(jobs.digest_job(spark, records, scratch + "-fresh")))
    middle = digests.approxQuantile("batch_id", [0.5], 0)[0]
    jobs.summarize_digests_job(spark, digests.where(digests["batch_id"] <= middle), replies, scratch + "-2")
    again = jobs.summarize_digests_job(spark, digests, replies, scratch + "-2")
    assert_same_rows(spark_rows(again), spark_rows(jobs.summarize_digests_job(spark, digests, replies, scratch + "-3")))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_republishing_appends_each_due_record_once(spark, scratch, tables):
    inputs = [read_table(spark, folder(tables), name) for name in ("digests", "model_replies", "publish_receipts")]
    expected = duck_rows(duck(folder(tables)), sql.REPUBLISH_SUMMARIES_SQL)
    for _ in range(2):
        assert_same_rows(spark_rows(jobs.republish_summaries(spark, *inputs, scratch)), expected)
        records = sorted(r.value for r in jobs.published_records(spark, scratch).collect())
        assert records == sorted(row[3] for row in expected[1])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_hourly_briefs_join_the_summaries_and_call_no_model_twice(spark, scratch, tables):
    class Refuse:
        def complete(self, request):
            raise AssertionError("an unchanged source was sent again")

    inputs = [read_table(spark, folder(tables), name) for name in ("digests", "model_replies")]
    briefs = jobs.hourly_briefs(spark, *inputs, scratch)
    assert_same_rows(spark_rows(briefs.drop("brief")), duck_rows(duck(folder(tables)), sql.HOURLY_SOURCES_SQL))
    again = jobs.hourly_briefs(spark, *inputs, scratch, model_factory=Refuse)
    assert_same_rows(spark_rows(again), spark_rows(briefs))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_late_corrections_replace_only_the_windows_that_lost_messages(spark, scratch, tables):
    messages = read_table(spark, folder(tables), "chat_messages")
    expected = duck_rows(duck(folder(tables)), sql.LATE_CORRECTION_SQL)
    for _ in range(2):
        corrected = jobs.correct_late_digests(spark, messages, scratch)
        assert_same_rows(spark_rows(corrected), expected)
    stored = jobs.corrected_digests(spark, scratch)
    keys = ["window_start_ms", "is_hebrew"]
    before = batch.event_time_digest(spark, folder(tables))
    unchanged = before.join(corrected, keys, "left_anti")
    assert_same_rows(spark_rows(stored), spark_rows(unchanged.unionByName(corrected.drop("late_count"))))


def test_known_late_windows_spare_the_watermark(spark, scratch):
    """Rows made up for the test: repeated ones, null values, no event time, and a clock that is ahead."""
    minute, words = 60_000, "a b c d e"
    rows = [(1, 0, words, 5, True), (2, 1, words, 0, True), (3, 2, words, 4 * minute, True), (4, 3, "late " + words, 6, True),
            (4, 3, "late " + words, 6, True), (5, 3, words, 7, False), (6, 4, None, 8, True), (7, None, words, 9, True),
            (8, 5, words, None, True), (9, 6, words, 0, False), (10, 7, words, 4 * minute + 1, None), (11, 8, words, 90 * minute, False),
            (12, 8, words, 4 * minute + 2, True), (13, 9, words, 90 * minute + 1, False)]
    messages = spark.createDataFrame(rows, "seq long, second long, text string, date long, is_hebrew boolean").select(
        "*", F.timestamp_seconds("second").alias("arrival_ts"), F.col("seq").alias("chat_id"))
    watermark.late_windows(messages).write.parquet(f"{scratch}/late")
    late = spark.read.parquet(f"{scratch}/late")
    counts = {(r.window_start_ms, r.is_hebrew): r.late_count for r in late.collect()}
    assert counts == {(0, True): 2, (0, False): 1, (4 * minute, True): 1}
    digests = watermark.event_time_digest(messages, late=late)
    assert_same_rows(spark_rows(digests), spark_rows(watermark.event_time_digest(messages)))
    assert "Window" not in digests._jdf.queryExecution().optimizedPlan().toString()
    corrected = {(r.window_start_ms, r.is_hebrew): r.message_count for r in watermark.late_corrections(messages, late).collect()}
    assert corrected == {(0, True): 4, (0, False): 1, (4 * minute, True): 2}
    assert watermark.late_corrections(messages.limit(0), late.limit(0)).count() == 0


def test_packed_digests_fill_shards_in_order(spark):
    texts = ["a b c d e", "f g h i j", "short", "k l m n o", "p q r s t " + "u" * 50, "v w x y z"]
    rows = [(i, 0, t, 1, i, False) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "n int, s int, text string, date long, chat_id long, is_hebrew boolean")
    messages = messages.withColumn("arrival_ts", F.timestamp_seconds("n")).withColumn("seq", F.col("n"))
    packed = digest.packed_digests(messages, 22).orderBy("shard").collect()
    assert [r.text for r in packed] == [texts[0] + ". \n " + texts[1], texts[3], texts[4], texts[5]]
    assert [(r.chat_id, r.message_count) for r in packed] == [(0, 3), (3, 1), (4, 1), (5, 1)]


def test_live_summaries_are_published_once(spark, scratch):
    records = subscribe_files(spark, folder("odd"))
    results = wire_job.live_summary_job(spark, records, scratch)
    again = wire_job.live_summary_job(spark, records, scratch)
    assert again.count() == results.count() == jobs.published_records(spark, scratch).count() > 0


def test_live_digests_are_bounded(spark, scratch):
    records = subscribe_files(spark, folder("odd"))
    results = wire_job.live_summary_job(spark, records, scratch, max_digest_chars=400).collect()
    longest = batch.decode_messages(spark, folder("odd")).agg(F.max(F.length("text"))).first()[0]
    assert len(results) > 2 and max(len(r.digest) for r in results) <= max(400, longest)
    accepted = batch.decode_messages(spark, folder("odd")).select(*jobs.RECORD_KEY).distinct().count()
    assert sum(r.message_count for r in results) == accepted


def test_ingestion_writes_few_files(spark, scratch):
    records = read_table(spark, folder("sf0.01"), "wire_records").repartition(50)
    jobs.message_ingest(spark, records, scratch)
    queue_partitions = records.select("topic", "partition").distinct().count()
    outcomes = len(os.listdir(os.path.join(scratch, "landed")))
    files = sum(f.endswith(".parquet") for _, _, names in os.walk(scratch) for f in names)
    assert files <= outcomes * (queue_partitions + 8)
