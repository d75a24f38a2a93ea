"""Streams read only what a micro-batch can change, and write each closed window once."""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import folder
from tests.streams import split_table
from tidings.plans import batch
from tidings.streaming import alert_streams, digest_streams


def test_every_window_is_written_once_after_it_closed(spark, scratch, tmp_path):
    source = str(tmp_path)
    split_table(folder("sf0.01"), "chat_messages", source, 4, ["arrival_ts", "seq"], stop=2)
    early = digest_streams.digest_stream_from_messages(spark, source, scratch, max_files_per_trigger=1, end_of_input=False)
    assert early.count() > 0
    split_table(folder("sf0.01"), "chat_messages", source, 4, ["arrival_ts", "seq"], start=2)
    found = digest_streams.digest_stream_from_messages(spark, source, scratch, max_files_per_trigger=1)
    assert_same_rows(spark_rows(found), spark_rows(batch.window_digest(spark, folder("sf0.01"))))
    written = digest_streams.written_digests(spark, scratch)
    assert written.count() == found.count()
    again = digest_streams.digest_stream_from_messages(spark, source, scratch)
    assert again.count() == digest_streams.written_digests(spark, scratch).count() == written.count()


def spoil(table, keep):
    """Overwrite the files of all hours for which ``keep`` is false, so that reading them fails."""
    spoilt = 0
    for hour in os.listdir(table):
        if hour.startswith("hour=") and not keep(int(hour[5:])):
            for place, _, files in os.walk(os.path.join(table, hour)):
                for name in files:
                    open(os.path.join(place, name), "wb").close()
                    spoilt += 1
    return spoilt


JOBS = {
    "chat_messages": (alert_streams.chat_count_alert_job, batch.chat_count_alert, "arrival_ts"),
    "transactions": (alert_streams.fraud_alert_job, batch.small_then_large_alerts, "ts"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_a_late_batch_reads_only_the_hours_it_can_change(spark, scratch, tmp_path, name):
    job, expected, ts = JOBS[name]
    table = pq.read_table(os.path.join(folder("odd"), f"{name}.parquet")).sort_by(ts)
    at = table.num_rows * 3 // 4
    late = table.slice(at, 1)
    rest = table.filter([i != at for i in range(table.num_rows)])
    hour = int(late[ts][0].as_py().timestamp() // 3600)
    for part, rows in enumerate((rest, late)):
        if part:
            near = (lambda h: h >= hour) if name == "chat_messages" else (lambda h: abs(h - hour) <= 1)
            assert spoil(os.path.join(scratch, "landed"), near) > 10
        pq.write_table(rows, tmp_path / f"{name}-{part}.parquet")
        found = job(spark, str(tmp_path), scratch)
    assert_same_rows(spark_rows(found), spark_rows(expected(spark, folder("odd"))))
