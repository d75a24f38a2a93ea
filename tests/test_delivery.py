"""Nothing is published or digested twice when batches fail or the queue delivers again."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tidings.plans import batch, jobs
from tidings.sources.queue import subscribe_files
from tidings.sources.tables import read_table
from tidings.streaming import wire_job
from tidings.streaming.common import run_available
from tidings.streaming.queue_streams import Outbox, record_writer


def test_a_batch_that_fails_half_way_publishes_nothing_twice(spark, scratch):
    table, topic = os.path.join(scratch, "summaries"), os.path.join(scratch, "topic")
    values = [f"record {i // 2}" for i in range(200)]
    spark.createDataFrame([(v,) for v in values] + [(None,)], "value string").write.parquet(table)
    failures = [True]

    def send(records):
        if failures:
            failures.pop()
            records.limit(70).write.mode("append").parquet(topic)
            raise RuntimeError("connection lost")
        records.write.mode("append").parquet(topic)

    outbox = Outbox(send, lambda session: session.read.parquet(topic))
    with pytest.raises(Exception, match="connection lost"):
        run_available(record_writer(spark, table, scratch, outbox))
    run_available(record_writer(spark, table, scratch, outbox))
    assert sorted(r["value"] for r in spark.read.parquet(topic).collect()) == sorted(values)


def test_records_delivered_again_later_are_not_counted_again(spark, scratch, tmp_path):
    records = read_table(spark, folder("sf0.01"), "wire_records").coalesce(1)
    source, expected = str(tmp_path), batch.decode_messages(spark, folder("sf0.01")).select(*jobs.RECORD_KEY).distinct().count()
    for run, part in enumerate((records.where("offset % 3 != 0"), records)):
        part.write.mode("append").parquet(os.path.join(source, "wire_records.parquet"))
        digests = wire_job.live_processing_time_digest(spark, subscribe_files(spark, source), scratch)
    assert digests.agg(F.sum("message_count")).first()[0] == expected
