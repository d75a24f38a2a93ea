"""Metrics of the streaming summary step against the audit of the same requests."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import folder
from tests.streams import split_table
from tidings.operators.summarize import summary_audit
from tidings.sources.tables import read_table
from tidings.streaming.summary_metrics import COUNTED, summary_metrics_job


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_metrics_equal_the_audit_of_its_requests(spark, scratch, tmp_path, tables):
    replies = read_table(spark, folder(tables), "model_replies")
    reports = []
    split_table(folder(tables), "digests", str(tmp_path), 4, ["written_at", "digest_id"], stop=2)
    summary_metrics_job(spark, str(tmp_path), replies, scratch, 1)
    split_table(folder(tables), "digests", str(tmp_path), 4, ["written_at", "digest_id"], start=1)
    found = summary_metrics_job(spark, str(tmp_path), replies, scratch, 1, lambda _, totals: reports.append(totals)).cache()
    assert found.where("ok + truncated + failed != requests OR hour_start_ms % 3600000 != 0").count() == 0
    assert len(reports) >= 2 and all(r["requests"] >= r["ok"] for r in reports)

    # The audit looks at one version of each digest, so each becomes a digest of its own.
    digests = read_table(spark, folder(tables), "digests").dropDuplicates(["digest_id", "batch_id"])
    name = F.concat_ws("-", "digest_id", "batch_id")
    calls = replies.dropDuplicates(["digest_id", "prompt_kind", "attempt"]).join(digests.select("digest_id", name.alias("name")), "digest_id")
    audit = summary_audit(digests.withColumn("digest_id", name), calls.drop("digest_id").withColumnRenamed("name", "digest_id"))
    by_route = found.groupBy("is_hebrew").agg(*[F.sum(c).alias(c) for c in COUNTED if c != "errors"])
    count = lambda status: F.sum(F.when(F.col("status") == status, F.col("digests")).otherwise(0)).alias(status)
    expected = audit.groupBy("is_hebrew").agg(F.sum("digests").alias("requests"), F.sum("messages").alias("messages"), *map(
        count, ("ok", "truncated", "failed")), F.sum("calls").alias("calls"), F.sum("latency_ms").alias("latency_ms"))
    assert_same_rows(spark_rows(by_route), spark_rows(expected))
    never_sent = digests.join(replies, "digest_id", "left_anti").count()
    assert found.agg(F.sum("errors")).first()[0] >= max(1, never_sent)
