"""Live summaries: calling a chat model from executors under the summary policy.

The model is the one plug-in point. A caller passes a picklable factory that
builds a :class:`ChatModel` once per partition; its ``complete`` returns the
completions of one request and raises :class:`ModelRefusal`,
:class:`TransientModelError` or :class:`ModelTimeout` for those outcomes -
any other exception is a permanent error.

``summarize_with_model`` runs the same policy as
:mod:`tidings.operators.summarize` (three attempts 100 ms apart on empty or
transient answers, the second half of the text after a refusal, passthrough
on failure) inside ``mapInArrow``. A digest has one time limit over all its
calls, and it holds for calls that never return too: a watchdog gives them up. Each task owns a bounded thread pool, and
the input is repartitioned so that tasks times pool size never exceeds the
number of calls allowed in flight. Results are side effects: callers write
them to a table before reading them more than once.
"""

from __future__ import annotations

import concurrent.futures
import dataclasses
import queue
import sys
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.text import CHOICE_SEPARATOR, PROMPT_PREFIX, PROMPT_SUFFIX
from tidings.session import ship_with_tasks

MAX_IN_FLIGHT = 100
DEADLINE_SECONDS = 1000.0
MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 0.1
# A task hands its results on in batches of about this size.
OUTPUT_BYTES = 4_000_000
OUTPUT_ROWS = 1000


class ModelRefusal(Exception):
    """The model refused the request on content policy."""


class TransientModelError(Exception):
    """A failure worth retrying: rate limits, overload, dropped connections."""


class ModelTimeout(Exception):
    """The call did not finish within the time left for the digest."""


@dataclasses.dataclass(frozen=True)
class ModelRequest:
    messages: list[dict[str, str]]
    timeout_s: float
    kind: str
    attempt: int
    context: dict[str, Any]


class ChatModel(Protocol):
    """Answers requests, several at once. A model may also define ``abandon(request)``.

    It is told there that nobody waits for a request any more, and can close the connection.
    """

    def complete(self, request: ModelRequest) -> list[str | None]: ...


GAVE_UP = "gave_up"


class _GivenUp(Exception):
    """The call was still open when the digest's time was over."""


class CallThreads:
    """Makes model calls and waits for none longer than its request's ``timeout_s``.

    Calls run in threads that each take one call after another. One that does not end
    in time is left behind with its thread and its late answer ignored, so the caller
    goes on either way. Leaving the ``with`` block ends the idle threads.
    """

    def __init__(self) -> None:
        self.idle: list[queue.SimpleQueue] = []

    def __enter__(self) -> CallThreads:
        return self

    def __exit__(self, *failure: object) -> None:
        for calls in self.idle:
            calls.put(None)

    def complete(self, model: ChatModel, request: ModelRequest) -> list[str | None]:
        """The model's answer, or what it raised; :class:`_GivenUp` if there is none in time."""
        try:
            calls = self.idle.pop()
        except IndexError:
            calls = queue.SimpleQueue()
            threading.Thread(target=_make_calls, args=(calls,), daemon=True).start()
        answer: queue.SimpleQueue = queue.SimpleQueue()
        calls.put((model, request, answer))
        try:
            choices, failure = answer.get(timeout=request.timeout_s)
        except queue.Empty:
            calls.put(None)
            abandon = getattr(model, "abandon", None)
            if abandon is not None:
                threading.Thread(target=abandon, args=(request,), daemon=True).start()
            raise _GivenUp from None
        self.idle.append(calls)
        if failure is not None:
            try:
                raise failure
            finally:
                del failure  # else it and this frame keep each other, and the text, in memory
        return choices


def _make_calls(calls: queue.SimpleQueue) -> None:
    """Answer the calls of one thread until there is a None among them."""
    while (call := calls.get()) is not None:
        model, request, answer = call
        try:
            answer.put((model.complete(request), None))
        except BaseException as failure:
            answer.put((None, failure))
        del call, model, request, answer


@dataclasses.dataclass
class PolicyResult:
    status: str
    attempts: int
    summary: str | None
    last_outcome: str
    elapsed_ms: int


def tail_half_text(text: str) -> str:
    """Second half of a text by code points, as the column form does."""
    return text[len(text) // 2:]


def join_completions(choices: list[str | None]) -> str:
    return CHOICE_SEPARATOR.join("null" if c is None else c for c in choices)


def run_policy(model: ChatModel, text: str, context: dict[str, Any], prefix: str = PROMPT_PREFIX,
               suffix: str = PROMPT_SUFFIX, max_attempts: int = MAX_ATTEMPTS,
               retry_delay_s: float = RETRY_DELAY_SECONDS, deadline_s: float = DEADLINE_SECONDS,
               sleep: Callable[[float], None] = time.sleep, threads: CallThreads | None = None) -> PolicyResult:
    """Summarise one digest under the retry, fallback and deadline policy; ``threads`` can serve many digests."""
    if threads is None:
        with CallThreads() as threads:
            return run_policy(model, text, context, prefix, suffix, max_attempts, retry_delay_s, deadline_s, sleep, threads)
    start = time.monotonic()
    calls = 0

    def attempt_kind(kind: str, body: str) -> tuple[str, list[str | None] | None]:
        nonlocal calls
        outcome = "error"
        for attempt in range(1, max_attempts + 1):
            remaining = deadline_s - (time.monotonic() - start)
            if remaining <= 0:
                return "timeout", None
            calls += 1
            request = ModelRequest([{"role": "user", "content": prefix + body + suffix}],
                                   remaining, kind, attempt, context)
            try:
                choices = threads.complete(model, request)
            except _GivenUp:
                return GAVE_UP, None
            except ModelRefusal:
                return "refused", None
            except TransientModelError:
                outcome = "transient"
            except ModelTimeout:
                return "timeout", None
            except Exception:
                return "error", None
            else:
                if choices:
                    return "ok", list(choices)
                outcome = "empty"
            if attempt < max_attempts:
                sleep(retry_delay_s)
        return outcome, None

    outcome, choices = attempt_kind("full", text)
    status, summary = "failed", None
    if outcome == "ok":
        status, summary = "ok", join_completions(choices)
    elif outcome == "refused":
        outcome, choices = attempt_kind("tail", tail_half_text(text))
        if outcome == "ok":
            status, summary = "truncated", join_completions(choices)
    elapsed = int((time.monotonic() - start) * 1000)
    return PolicyResult(status, calls, summary, outcome, elapsed)


RESULT_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("last_outcome", T.StringType()),
    T.StructField("elapsed_ms", T.LongType()),
]


def summarize_with_model(digests: DataFrame, model_factory: Callable[[], ChatModel], *,
                         key: str = "digest_id", text: str = "text",
                         context_cols: tuple[str, ...] = (), max_in_flight: int = MAX_IN_FLIGHT,
                         partitions: int | None = None, prefix: str = PROMPT_PREFIX,
                         suffix: str = PROMPT_SUFFIX, deadline_s: float = DEADLINE_SECONDS,
                         max_attempts: int = MAX_ATTEMPTS, retry_delay_s: float = RETRY_DELAY_SECONDS,
                         skip_empty: bool = False) -> DataFrame:
    """Add status, attempts, summary, last_outcome and elapsed_ms to every digest.

    At most ``max_in_flight`` calls run at once across the whole job: the
    digests are spread over ``partitions`` tasks (no more than
    ``max_in_flight``) and each task runs a pool of
    ``max_in_flight // partitions`` threads. A task takes up digests as calls end and
    hands results on in small batches, so it never holds the texts of a whole partition.
    """
    partitions = max(1, min(partitions or digests.sparkSession.sparkContext.defaultParallelism,
                            max_in_flight))
    pool_size = max(1, max_in_flight // partitions)
    schema = T.StructType(list(digests.schema.fields) + RESULT_FIELDS)

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()

        def one(row: pa.StructArray) -> PolicyResult:
            body = row.field(text)[0].as_py() or ""
            if skip_empty and body == "":
                return PolicyResult("skipped", 0, None, "skipped", 0)
            context = {c: row.field(c)[0].as_py() for c in context_cols}
            return run_policy(model, body, context, prefix, suffix, max_attempts, retry_delay_s, deadline_s, threads=threads)

        rows = (row for batch in batches for row in _copied_rows(batch))
        with CallThreads() as threads, concurrent.futures.ThreadPoolExecutor(max_workers=pool_size) as pool:
            waiting: dict[concurrent.futures.Future, pa.StructArray] = {}
            ended: queue.SimpleQueue = queue.SimpleQueue()
            answered: list[tuple[pa.StructArray, PolicyResult]] = []
            held = 0
            for row in rows:
                call = pool.submit(one, row)
                waiting[call] = row
                call.add_done_callback(ended.put)
                if len(waiting) < 2 * pool_size:
                    continue
                call = ended.get()
                answered.append((waiting.pop(call), call.result()))
                held += answered[-1][0].nbytes
                if held > OUTPUT_BYTES or len(answered) >= OUTPUT_ROWS:
                    yield _with_results(answered)
                    answered, held = [], 0
            answered += [(row, call.result()) for call, row in waiting.items()]
            if answered:
                yield _with_results(answered)

    ship_with_tasks(sys.modules[__name__])
    spread = digests.repartition(partitions, key)
    return spread.mapInArrow(summarize_partition, schema)


def _copied_rows(batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
    """Each row in memory of its own, so that a slow call doesn't hold on to the whole batch."""
    rows = batch.to_struct_array()
    for i in range(len(rows)):
        # A slice alone shares the batch's memory; joining it to an empty one copies it.
        yield pa.concat_arrays([rows.slice(i, 1), rows.slice(0, 0)])


def _with_results(answered: list[tuple[pa.StructArray, PolicyResult]]) -> pa.RecordBatch:
    """The rows with the results of their calls as further columns."""
    rows = pa.RecordBatch.from_struct_array(pa.concat_arrays([row for row, _ in answered]))
    types = {"attempts": pa.int32(), "elapsed_ms": pa.int64()}
    for field in RESULT_FIELDS:
        values = [getattr(result, field.name) for _, result in answered]
        rows = rows.append_column(field.name, pa.array(values, types.get(field.name, pa.string())))
    return rows


class RecordedModel:
    """Answers from replies recorded for each digest, one per (kind, attempt).

    With ``timeouts_hang`` a call recorded as timed out never returns, to
    rehearse a provider that stops answering. The digest's replies travel with it in a ``replies`` column (joined on
    its id), so no table is broadcast to the tasks. A call with no recorded
    reply is an error, as an unanswered request would be.
    """

    def __init__(self, timeouts_hang: bool = False):
        self.timeouts_hang = timeouts_hang

    def complete(self, request: ModelRequest) -> list[str | None]:
        reply = None
        recorded = request.context.get("replies")
        for r in (() if recorded is None else recorded):
            if r["prompt_kind"] == request.kind and r["attempt"] == request.attempt:
                reply = r
                break
        if reply is None:
            raise RuntimeError("no recorded reply")
        outcome = reply["outcome"]
        if outcome == "ok":
            return list(reply["choices"]) if reply["choices"] is not None else []
        if outcome == "empty":
            return []
        if outcome == "transient":
            raise TransientModelError(reply["error"] or "transient")
        if outcome == "refused":
            raise ModelRefusal(reply["error"] or "refused")
        if outcome == "timeout" and self.timeouts_hang:
            threading.Event().wait()
        if outcome == "timeout":
            raise ModelTimeout(reply["error"] or "timeout")
        raise RuntimeError(reply["error"] or outcome)


class ExtractiveModel:
    """A local stand-in model: picks the most representative messages of a digest.

    Every message between the prompt's markers is scored by how common its
    words are across the whole digest, per word; the top ``sentences``
    messages are returned in their original order. Deterministic, no network.
    """

    def __init__(self, sentences: int = 3, separator: str = ". \n "):
        self.sentences = sentences
        self.separator = separator

    def complete(self, request: ModelRequest) -> list[str | None]:
        content = request.messages[-1]["content"]
        start = content.find("<<<MESSAGES\n")
        end = content.rfind("\nMESSAGES>>>")
        body = content[start + len("<<<MESSAGES\n"):end] if start >= 0 and end >= start else content
        messages = [m for m in body.split(self.separator) if m.strip()]
        if not messages:
            return [""]
        freq = Counter(w for m in messages for w in m.split())
        scored = sorted(range(len(messages)),
                        key=lambda i: -sum(freq[w] for w in messages[i].split()) / max(1, len(messages[i].split())))
        keep = sorted(scored[: self.sentences])
        return [" ".join(messages[i].strip() for i in keep)]


def recorded_replies(replies: DataFrame) -> DataFrame:
    """Per digest_id, its distinct recorded calls as an array column ``replies``."""
    call = F.struct("prompt_kind", "attempt", "outcome", "choices", "error", "latency_ms")
    return (replies.dropDuplicates(["digest_id", "prompt_kind", "attempt"])
            .groupBy("digest_id").agg(F.collect_list(call).alias("replies")))
