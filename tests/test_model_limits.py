"""Model calls that hang, and jobs that are stopped between calls.

The digests and answers are made up for the tests.
"""

import os
import threading
import time
import uuid

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import folder
from tidings.operators import model_calls
from tidings.plans import batch, jobs, slices
from tidings.schemas import MODEL_REPLIES
from tidings.sources.tables import read_table


class Sleeper:
    """Answers after the given time, or never."""

    def __init__(self, seconds):
        self.seconds, self.abandoned = seconds, []

    def complete(self, request):
        time.sleep(self.seconds)
        return ["late"]

    def abandon(self, request):
        self.abandoned.append(request)


def test_a_late_answer_is_not_waited_for():
    model = Sleeper(30)
    start = time.monotonic()
    result = model_calls.run_policy(model, "text", {}, deadline_s=0.3)
    assert time.monotonic() - start < 5
    assert (result.status, result.attempts, result.last_outcome, result.summary) == ("failed", 1, "gave_up", None)
    time.sleep(0.1)
    assert len(model.abandoned) == 1
    assert model_calls.run_policy(Sleeper(0), "text", {}, deadline_s=5).status == "ok"


def test_hanging_calls_fail_their_digest_only(spark, scratch):
    where = folder("odd")
    found = jobs.given_up_summaries(spark, read_table(spark, where, "digests"), read_table(spark, where, "model_replies"), scratch, deadline_s=3.0)
    expected = batch.summarize_rows(spark, where)
    assert_same_rows(spark_rows(found.select("digest_id", "status", "attempts", "text")),
                     spark_rows(expected.select("digest_id", "status", "attempts", "text")))
    timed_out = batch.summarize_deadline(spark, where).where("timed_out")
    assert sorted(r[0] for r in found.where("gave_up").select("digest_id").collect()) == sorted(r[0] for r in timed_out.select("digest_id").collect())
    assert not os.listdir(os.path.join(scratch, "pending"))


class Counted:
    """Notes every call in a folder; a task that starts after ``limit`` of them fails, as in a stopped job."""

    def __init__(self, notes, limit):
        if len(os.listdir(notes)) >= limit:
            raise RuntimeError("stopped")
        self.notes = notes

    def complete(self, request):
        open(os.path.join(self.notes, uuid.uuid4().hex), "w").close()
        return ["a summary"]


def test_a_stopped_job_repeats_one_slice_at_most(spark, scratch, tmp_path):
    digests = spark.range(300).selectExpr(
        "id AS digest_id", "1L AS batch_id", "current_timestamp() AS written_at", "0L AS window_start_ms", "true AS is_hebrew",
        "'some text' AS text", "0L AS date", "1L AS chat_id", "1L AS message_count")
    notes, none = str(tmp_path), spark.createDataFrame([], MODEL_REPLIES)
    run = lambda limit: jobs.summarize_digests_job(spark, digests, none, scratch, lambda: Counted(notes, limit), slice_rows=50)
    with pytest.raises(Exception, match="stopped"):
        run(120)
    saved = spark.read.parquet(os.path.join(scratch, "summaries")).count()
    assert 100 <= saved < 300
    assert run(10**6).where("status = 'ok'").count() == 300
    assert 300 <= len(os.listdir(notes)) <= 300 + 50


def test_slices_grow_while_calls_are_fast(spark, scratch, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_ROWS", 10)
    sizes = []

    def answer(part):
        sizes.append(part.count())
        return part

    slices.save_in_slices(spark, spark.range(0, 300, 1, 1), os.path.join(scratch, "done"), answer)
    assert sum(sizes) == spark.read.parquet(os.path.join(scratch, "done")).distinct().count() == 300
    assert sizes == [10, 20, 40, 80, 150]


def test_results_leave_a_task_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(model_calls, "OUTPUT_ROWS", 5)
    digests = spark.range(0, 100, 1, 1).selectExpr("id AS digest_id", "CAST(id AS string) AS text")
    answers = model_calls.summarize_with_model(digests, lambda: Sleeper(0), partitions=1, max_in_flight=4)
    assert answers.where("status = 'ok' AND text = CAST(digest_id AS string)").count() == 100


class Threads:
    """Answers with the name of the thread that makes the call; a text of ``hang`` takes a second."""

    def complete(self, request):
        if "hang" in request.messages[0]["content"]:
            time.sleep(1)
        return [threading.current_thread().name]


def test_calls_share_threads(spark):
    digests = spark.range(0, 100, 1, 1).selectExpr("id AS digest_id", "CAST(id AS string) AS text")
    answers = model_calls.summarize_with_model(digests, Threads, partitions=1, max_in_flight=4)
    assert len({row.summary for row in answers.collect()}) <= 4


def test_a_late_answer_reaches_no_other_digest():
    with model_calls.CallThreads() as threads:
        ask = lambda text: model_calls.run_policy(Threads(), text, {}, deadline_s=0.3, threads=threads)
        first, hung, second, third = [ask(text) for text in ("a", "hang", "b", "c")]
        time.sleep(1)
        fourth = ask("d")
    assert (hung.status, hung.attempts, hung.last_outcome, hung.summary) == ("failed", 1, "gave_up", None)
    assert first.summary != second.summary
    assert second.summary == third.summary == fourth.summary


def test_rows_keep_their_columns_beside_the_results(spark):
    digests = spark.sql("""SELECT * FROM VALUES (1L, 'a', array(named_struct('n', 1, 's', array('x', NULL)))), (NULL, NULL, NULL),
        (2L, '', array()), (2L, '', array()), (3L, 'b', array(NULL)) AS t(digest_id, text, more)""")
    answers = model_calls.summarize_with_model(digests, lambda: Sleeper(0), context_cols=("more",), partitions=2)
    assert_same_rows(spark_rows(answers.select(digests.columns)), spark_rows(digests))
    assert answers.where("status = 'ok' AND attempts = 1 AND summary = 'late'").count() == 5
    assert model_calls.summarize_with_model(digests.limit(0), lambda: Sleeper(0)).count() == 0
