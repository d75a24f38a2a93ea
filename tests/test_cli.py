"""The command-line runner finds every query and job and writes results."""

import os

from tests.conftest import folder
from tidings import cli


def test_every_query_and_job_is_runnable_by_name():
    names = set(cli.available())
    for expected in ("window_digest", "build_prompt", "tail_half", "join_choices", "decode_messages",
                     "digest_backfill", "digest_stream_job", "event_time_digest_job", "fraud_alert_job"):
        assert expected in names


def test_cli_writes_a_result(spark, scratch):
    out = os.path.join(scratch, "hot")
    cli.main(["hot_chats", folder("sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() > 0
