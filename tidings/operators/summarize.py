"""Summarising digests under the retry, refusal-fallback and passthrough policy.

The policy, per digest:

* Start with the whole text (prompt kind ``full``), call 1.
* ``ok`` with at least one choice succeeds.
* ``ok`` without choices, ``empty`` and ``transient`` lead to the next call;
  after call 3 the digest fails.
* ``refused`` on the whole text switches to its second half (kind ``tail``),
  call 1, under the same rules, except that a refusal there fails.
* ``error``, ``timeout`` and any other outcome fail at once.
* A failed digest is published unsummarised, with its true message count.

This module evaluates the policy over recorded replies - one row per
(digest, kind, attempt) call, a missing row meaning ``error`` - entirely with
column expressions: the replies of a digest are pivoted into six call slots
by one aggregation, joined to the digest on its id, and the policy is a
fixed chain of conditionals. Live model calls use the same policy in
:mod:`tidings.operators.model_calls`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import join_choices, tail_half
from tidings.operators.dedup import latest_digests

MAX_ATTEMPTS = 3
KINDS = ("full", "tail")
OK, TRUNCATED, FAILED, SKIPPED = "ok", "truncated", "failed", "skipped"
RETRYABLE = ("empty", "transient")
MISSING_OUTCOME = "error"
EXHAUSTED = "exhausted"

SUMMARY_COLUMNS = ["digest_id", "window_start_ms", "is_hebrew", "text", "date", "chat_id",
                   "message_count", "status", "attempts"]


def _slot(kind: str, attempt: int) -> str:
    return f"_{kind}{attempt}"


def reply_slots(replies: DataFrame) -> DataFrame:
    """One row per digest_id with a struct per call slot (null when not recorded).

    Rows equal in (digest_id, prompt_kind, attempt) are copies, so taking any
    of them is exact. The aggregation is partial on the map side.
    """
    reply = F.struct("outcome", "choices", "latency_ms")
    slots = [
        F.first(F.when((F.col("prompt_kind") == kind) & (F.col("attempt") == n), reply), ignorenulls=True)
        .alias(_slot(kind, n))
        for kind in KINDS for n in range(1, MAX_ATTEMPTS + 1)
    ]
    return replies.groupBy("digest_id").agg(*slots)


def _outcome(slot: Column) -> Column:
    return F.coalesce(slot["outcome"], F.lit(MISSING_OUTCOME))


def _succeeded(slot: Column) -> Column:
    return F.coalesce((slot["outcome"] == "ok") & (F.size(slot["choices"]) > 0), F.lit(False))


def _retry(slot: Column) -> Column:
    no_choices = (slot["outcome"] == "ok") & F.coalesce(F.size(slot["choices"]) <= 0, F.lit(True))
    return F.coalesce(slot["outcome"].isin(*RETRYABLE) | no_choices, F.lit(False))


def _run(kind: str) -> tuple[Column, Column]:
    """Calls made for one prompt kind, and the slot of its last call."""
    s1, s2, s3 = (F.col(_slot(kind, n)) for n in range(1, MAX_ATTEMPTS + 1))
    calls = F.when(~_retry(s1), 1).when(~_retry(s2), 2).otherwise(3)
    last = F.when(calls == 1, s1).when(calls == 2, s2).otherwise(s3)
    return calls, last


def _latency(kind: str, calls: Column) -> Column:
    total = F.lit(0).cast("long")
    for n in range(1, MAX_ATTEMPTS + 1):
        slot = F.col(_slot(kind, n))
        total = total + F.when(calls >= n, F.coalesce(slot["latency_ms"], F.lit(0))).otherwise(0)
    return total


def apply_policy(slots: DataFrame) -> DataFrame:
    """Evaluate the policy over a digest joined with its reply slots.

    Adds: status, attempts, summary (null unless succeeded), full_calls,
    full_last_outcome, refused, tail_calls, last_outcome, latency_ms.
    """
    full_calls, full_last = _run("full")
    tail_calls, tail_last = _run("tail")
    refused = _outcome(full_last) == "refused"
    tail_calls = F.when(refused, tail_calls).otherwise(0)
    last = F.when(refused, tail_last).otherwise(full_last)
    status = (F.when(_succeeded(full_last), F.lit(OK))
              .when(refused & _succeeded(tail_last), F.lit(TRUNCATED))
              .otherwise(F.lit(FAILED)))
    summary = (F.when(_succeeded(full_last), join_choices(full_last["choices"]))
               .when(refused & _succeeded(tail_last), join_choices(tail_last["choices"])))
    latency = _latency("full", full_calls) + F.when(refused, _latency("tail", tail_calls)).otherwise(0)
    return slots.select(
        "*",
        status.alias("status"),
        (full_calls + tail_calls).cast("int").alias("attempts"),
        summary.alias("summary"),
        full_calls.cast("int").alias("full_calls"),
        _outcome(full_last).alias("full_last_outcome"),
        refused.alias("refused"),
        tail_calls.cast("int").alias("tail_calls"),
        _outcome(last).alias("last_outcome"),
        F.when(_retry(last), F.lit(True)).otherwise(F.lit(False)).alias("last_retryable"),
        latency.alias("latency_ms"),
    )


FAILED_CALLS = ("refused", "transient", "error", "timeout")


def failed_calls() -> Column:
    """Calls of an evaluated digest that brought neither an answer nor an empty one; an unrecorded call is an error."""
    total = F.lit(0)
    for kind in KINDS:
        for n in range(1, MAX_ATTEMPTS + 1):
            made = F.col(f"{kind}_calls") >= n
            total = total + F.when(made & _outcome(F.col(_slot(kind, n))).isin(*FAILED_CALLS), 1).otherwise(0)
    return total


def evaluate(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """Latest digest versions joined with their reply slots and the policy's decision.

    Both sides are aggregated by digest_id first, so the join needs no
    further shuffle; digests never sent keep all slots null.
    """
    latest = latest_digests(digests)
    return apply_policy(latest.join(reply_slots(replies), "digest_id", "left"))


def published_text(evaluated: DataFrame) -> Column:
    """The summary when one succeeded, else the digest text unchanged."""
    return F.coalesce(evaluated["summary"], evaluated["text"])


def summarize_rows(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """One result per digest: summary or passthrough text, status and calls made."""
    ev = evaluate(digests, replies)
    return ev.select("digest_id", "window_start_ms", "is_hebrew", published_text(ev).alias("text"),
                     "date", "chat_id", "message_count", "status", "attempts")


def summarize_retry(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per digest: calls on the whole text, the last one's outcome, whether it retried."""
    ev = evaluate(digests, replies)
    return ev.select("digest_id", F.col("full_calls").alias("full_attempts"),
                     F.col("full_last_outcome").alias("last_outcome"),
                     (F.col("full_calls") > 1).alias("retried"))


def summarize_deadline(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per digest: time spent over all calls made, and whether the last call timed out."""
    ev = evaluate(digests, replies)
    return ev.select("digest_id", F.col("latency_ms").alias("elapsed_ms"),
                     (F.col("last_outcome") == "timeout").alias("timed_out"))


def summarize_refusal_fallback(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """Digests refused on the whole text: the second half sent instead, and its result."""
    ev = evaluate(digests, replies).filter(F.col("refused"))
    return ev.select("digest_id", tail_half(F.col("text")).alias("tail"),
                     F.col("tail_calls").alias("tail_attempts"), "status",
                     published_text(ev).alias("text"))


def summarize_passthrough(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """Failed digests, published unsummarised with their true count and why they failed."""
    ev = evaluate(digests, replies).filter(F.col("status") == FAILED)
    reason = F.when(F.col("last_retryable"), F.lit(EXHAUSTED)).otherwise(F.col("last_outcome"))
    return ev.select("digest_id", "text", "date", "chat_id", "is_hebrew", "message_count",
                     reason.alias("reason"))


def summarize_window_drop_errors(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """Only successful summaries, as (summary, date, chat); failed digests vanish."""
    ev = evaluate(digests, replies).filter(F.col("status").isin(OK, TRUNCATED))
    return ev.select("digest_id", F.col("summary").alias("text"), "date", "chat_id")


def summarize_skip_empty(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """As :func:`summarize_rows`, but an empty digest makes no call and is marked skipped."""
    ev = evaluate(digests, replies)
    empty = F.col("text") == ""
    return ev.select(
        "digest_id", "window_start_ms", "is_hebrew",
        F.when(empty, F.lit("")).otherwise(published_text(ev)).alias("text"),
        "date", "chat_id", "message_count",
        F.when(empty, F.lit(SKIPPED)).otherwise(F.col("status")).alias("status"),
        F.when(empty, F.lit(0)).otherwise(F.col("attempts")).cast("int").alias("attempts"))


def project_summary(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """The first-attempt summary in place of the text, the count reset to 1.

    Only digests whose first call on the whole text returned at least one
    choice give a row.
    """
    first = F.col(_slot("full", 1))
    ev = latest_digests(digests).join(reply_slots(replies), "digest_id")
    return (ev.filter(_succeeded(first))
            .select("digest_id", join_choices(first["choices"]).alias("text"), "date", "chat_id",
                    "is_hebrew", F.lit(1).cast("long").alias("message_count")))


def summary_audit(digests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per route and status: digests, messages, calls, the most calls, time spent."""
    ev = evaluate(digests, replies)
    return (ev.groupBy("is_hebrew", "status")
            .agg(F.count(F.lit(1)).alias("digests"),
                 F.sum("message_count").alias("messages"),
                 F.sum("attempts").cast("long").alias("calls"),
                 F.max("attempts").alias("max_attempts"),
                 F.sum("latency_ms").cast("long").alias("latency_ms")))
