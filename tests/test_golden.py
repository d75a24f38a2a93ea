"""Small hand-built inputs with known answers, edge cases included.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidings.functions.wire import payload_map
from tidings.functions.text import build_prompt, join_choices, tail_half, word_count
from tidings.operators import alerts, digest, ingest, summarize, watermark
from tidings.operators import model_calls
from tidings.schemas import DIGESTS, MESSAGES, MODEL_REPLIES, TRANSACTIONS, WIRE_RECORDS

UTC = dt.timezone.utc


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


@pytest.mark.parametrize("text,words", [
    ("", 0), (" \t\n", 0), ("\ta b c d", 4), ("a  b\n\nc", 3), ("a\xa0b", 1), ("a\x0bb", 2),
    ("\x01 a b \x01", 2), ("a \x01 b", 3), ("a b", 1), ("\r\na\fb\r", 2), (None, None),
])
def test_word_count(spark, text, words):
    got = spark.createDataFrame([(text,)], "t string").select(word_count(F.col("t"))).first()[0]
    assert got == words


@pytest.mark.parametrize("text,tail", [
    ("abcde", "cde"), ("a", "a"), ("", ""), ("\U0001F600\U0001F600ab", "ab"), ("abcd", "cd"), (None, None),
])
def test_tail_half(spark, text, tail):
    assert spark.createDataFrame([(text,)], "t string").select(tail_half(F.col("t"))).first()[0] == tail


@pytest.mark.parametrize("choices,joined", [(["a", "b"], "a, b"), ([], ""), (["a", None], "a, null")])
def test_join_choices(spark, choices, joined):
    got = spark.createDataFrame([(choices,)], "c array<string>").select(join_choices(F.col("c"))).first()[0]
    assert got == joined


def test_build_prompt_wraps_text_in_one_user_message(spark):
    df = spark.createDataFrame([("",), ("hello",)], "t string")
    got = df.select(build_prompt(F.col("t"), prefix="P[", suffix="]S").alias("m")).collect()
    assert [r.m[0].asDict() for r in got] == [{"role": "user", "content": "P[]S"},
                                               {"role": "user", "content": "P[hello]S"}]


def _messages(spark, rows):
    data = [(seq, ts(arrival), text, date, chat, 1, flag) for seq, arrival, date, chat, flag, text in rows]
    return spark.createDataFrame(data, MESSAGES)


def test_golden_digest(spark):
    words219 = " ".join(["w"] * 219)
    words220 = " ".join(["w"] * 220)
    hebrew = "אחת שתיים שלוש ארבע חמש"
    arabic = "واحد اثنان ثلاثة أربعة خمسة"
    rows = [
        (1, 0, 5000, 10, True, "one two three four"),
        (2, 30000, 1000, 11, True, "a b c d e"),
        (3, 60000, 2000, 20, False, "too short"),
        (4, 119999, 3000, 10, True, hebrew),
        (5, 120000, 4000, 11, True, words219),
        (6, 130000, 6000, 11, True, words220),
        (7, 400000, 7000, 21, False, arabic),
        # Not messages: left out entirely.
        (8, 1000, 8000, 30, None, "x y z w v"),
        (9, 2000, 9000, 31, True, None),
    ]
    got = {(r.window_start_ms, r.is_hebrew): r for r in digest.window_digest(_messages(spark, rows)).collect()}
    assert set(got) == {(0, True), (0, False), (120000, True), (360000, False)}
    assert got[(0, True)].text == "a b c d e" + ". \n " + hebrew
    assert (got[(0, True)].date, got[(0, True)].chat_id, got[(0, True)].message_count) == (5000, 10, 3)
    assert (got[(0, False)].text, got[(0, False)].date, got[(0, False)].chat_id) == ("", 2000, 20)
    assert (got[(120000, True)].text, got[(120000, True)].message_count) == (words219, 2)
    assert (got[(360000, False)].text, got[(360000, False)].chat_id) == (arabic, 21)


def test_digest_orders_ties_by_seq_and_split_shards_sum_up(spark):
    rows = [(seq, 5000, 1, 1, True, f"m{seq} b c d e") for seq in (7, 3, 5, -4)]
    msgs = _messages(spark, rows)
    row = digest.window_digest(msgs).first()
    assert row.text == ". \n ".join(f"m{s} b c d e" for s in (-4, 3, 5, 7))
    shards = digest.window_digest_split(msgs, shards=4).collect()
    assert sum(r.message_count for r in shards) == 4
    assert {r.shard for r in shards} == {0, 1, 3}
    one = digest.window_digest_split(msgs, shards=1).drop("shard")
    assert one.exceptAll(digest.window_digest(msgs)).count() == 0


WIRE_CASES = [
    ('{"text":"a","date":1,"chat_id":-1001234567890,"sender":2,"is_hebrew":true}', None, ("a", 1, -1001234567890, 2, True)),
    ('{"text":"a","is_hebrew":false}', None, ("a", 0, 0, 0, False)),
    ('{"text":"a","date":"12","is_hebrew":"true"}', None, ("a", 12, 0, 0, True)),
    ('{"text":"a","date":1.5,"is_hebrew":true}', None, ("a", 1, 0, 0, True)),
    ('{"text":"a","date":-1.5,"chat_id":"-0.5","sender":".5","is_hebrew":true}', None, ("a", -1, 0, 0, True)),
    ('{"text":"a","date":null,"is_hebrew":true}', None, ("a", 0, 0, 0, True)),
    ('{"is_hebrew":true,"text":"\\u05d0 \\n"}', None, ("א \n", 0, 0, 0, True)),
    ('{"text":"a","is_hebrew":true,"message_count":1}', "unknown_field", None),
    ('{"text":"a","date":"soon","is_hebrew":true}', "bad_type", None),
    ('{"text":"a","date":"1e3","is_hebrew":true}', "bad_type", None),
    ('{"text":"a","date":99999999999999999999,"is_hebrew":true}', "bad_type", None),
    ('{"text":"a","date":true,"is_hebrew":true}', "bad_type", None),
    ('{"text":5,"is_hebrew":true}', "bad_type", None),
    ('{"text":"a","is_hebrew":"True"}', "bad_type", None),
    ('{"text":"a","is_hebrew":1}', "bad_type", None),
    ('{"text":"a"}', "null_flag", None),
    ('{"text":"a","is_hebrew":null}', "null_flag", None),
    ('{"is_hebrew":true}', "null_text", None),
    ('{"text":null,"is_hebrew":true}', "null_text", None),
    ("{'text':'a'}", "malformed", None),
    ("{bad", "malformed", None),
    ("", "malformed", None),
    (None, "malformed", None),
    ("[1, 2]", "malformed", None),
    ("null", "malformed", None),
    ('"hello"', "malformed", None),
    ('{"text":"a","is_hebrew":true} trailing', "malformed", None),
    ('{"text":"a","bad":1,"date":"soon"}', "unknown_field", None),
    ('{"date":"soon"}', "bad_type", None),
]


def test_wire_payload_outcomes(spark):
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, ts(0), 0) for i, (v, _, _) in enumerate(WIRE_CASES)]
    records = spark.createDataFrame(rows, WIRE_RECORDS)
    classified = {r.offset: r for r in ingest.classify_records(records).collect()}
    for i, (payload, reason, decoded) in enumerate(WIRE_CASES):
        row = classified[i]
        assert row.reason == reason, payload
        if decoded is not None:
            assert (row.text, row.date, row.chat_id, row.sender, row.is_hebrew) == decoded, payload
    accepted = ingest.decode_messages(records).count()
    rejected = ingest.quarantine_messages(records).count()
    assert accepted + rejected == len(WIRE_CASES)


def test_late_data_example(spark):
    event_seconds = [10, 171, 171, 20, 173, 174, 30, 400]
    rows = [(i + 1, 1000 * (i + 1), s * 1000, 1, True, "x") for i, s in enumerate(event_seconds)]
    msgs = _messages(spark, rows)
    dropped = {r.seq for r in watermark.window_late_data(msgs).filter("dropped").collect()}
    assert dropped == {7}
    strict = {r.seq for r in watermark.window_late_data(msgs, lateness_ms=0).filter("dropped").collect()}
    assert strict == {4, 7}
    marks = {r.seq: r for r in watermark.stream_watermark(msgs).collect()}
    assert marks[1].watermark_ms is None and marks[1].late is False
    assert marks[4].watermark_ms == 171000 - 50000 and marks[4].late is True


def test_chat_count_alerts_every_fifth_message(spark):
    rows = [(i, 1000 * i, 0, 100, True, "x") for i in range(1, 12)]
    rows += [(100 + i, 1000 * i + 1, 0, 200, None, None) for i in range(1, 5)]
    got = alerts.chat_count_alerts(_messages(spark, rows)).collect()
    assert sorted((r.chat_id, r.seq, r.chat_count) for r in got) == [(100, 5, 5), (100, 10, 10)]


def _tx(spark, rows):
    return spark.createDataFrame([(seq, acct, ts(s * 1000), amt) for seq, acct, s, amt in rows], TRANSACTIONS)


def test_small_then_large_rule_edges(spark):
    rows = [
        (1, 1, 0, 0.50), (2, 1, 59, 600.0),           # alerts
        (3, 2, 0, 0.50), (4, 2, 60, 600.0),           # too slow
        (5, 3, 0, 0.50), (6, 3, 10, 20.0), (7, 3, 20, 600.0),  # not adjacent
        (8, 4, 0, 1.00), (9, 4, 10, 600.0),           # bound is strict
        (10, 5, 0, 0.50), (11, 5, 10, 500.0),         # bound is strict
        (13, 6, 5, 0.10), (12, 6, 30, 900.0),         # seq order is not time order
        (14, 7, 0, 0.10), (15, 7, 1, None), (16, 7, 2, 700.0),  # a null amount is ignored
        (17, 8, 0, 0.20), (18, 8, 0, 800.0),          # same instant, ordered by seq
    ]
    got = alerts.small_then_large_alerts(_tx(spark, rows)).collect()
    assert sorted((r.account_id, r.seq, r.small_seq) for r in got) == [(1, 2, 1), (6, 12, 13), (7, 16, 14), (8, 18, 17)]
    keyed = alerts.keyed_alerts(_tx(spark, rows)).count()
    assert keyed == len(rows)


def test_small_then_large_across_block_boundaries(spark):
    # Tiny blocks force predecessors to come from earlier blocks.
    rows = [(1, 1, 0, 0.5), (2, 1, 30, 600.0), (3, 1, 100, 0.4), (4, 1, 150, 700.0), (5, 1, 400, 900.0)]
    got = alerts.small_then_large_alerts(_tx(spark, rows), block_us=10_000_000).collect()
    assert sorted((r.seq, r.small_seq) for r in got) == [(2, 1), (4, 3)]


def _digests(spark, rows):
    data = [(d, b, ts(0), 0, True, text, 1, 2, 3) for d, b, text in rows]
    return spark.createDataFrame(data, DIGESTS)


def _replies(spark, rows):
    data = [(d, k, a, o, c, None, lat, ts(0)) for d, k, a, o, c, lat in rows]
    return spark.createDataFrame(data, MODEL_REPLIES)


POLICY_DIGESTS = [(1, 0, "one"), (2, 0, "two"), (3, 0, "three"), (4, 0, "four"), (5, 0, "abcdef"),
                  (6, 0, "six"), (7, 0, "seven"), (8, 0, "eight"), (9, 0, "nine"), (10, 0, ""),
                  (10, 1, "ten later")]
POLICY_REPLIES = [
    (1, "full", 1, "ok", ["s1", None], 10),                       # ok, null choice
    (2, "full", 1, "empty", [], 10), (2, "full", 2, "empty", [], 10), (2, "full", 3, "empty", [], 10),
    (3, "full", 1, "transient", None, 10), (3, "full", 2, "ok", ["s3"], 20),
    (4, "full", 1, "refused", None, 10), (4, "tail", 1, "ok", ["t4"], 5),
    (5, "full", 1, "refused", None, 10), (5, "tail", 1, "refused", None, 5),
    (6, "full", 1, "error", None, 10),
    (7, "full", 1, "timeout", None, 1000),
    (9, "full", 1, "ok", [], 10), (9, "full", 2, "transient", None, 10), (9, "full", 3, "ok", ["s9"], 10),
    (9, "full", 3, "ok", ["s9"], 10),                              # an exact repeat
    (10, "full", 1, "ok", ["s10"], 7),
]
# digest_id: (status, attempts, text, elapsed, retry reason when failed)
POLICY_EXPECTED = {
    1: ("ok", 1, "s1, null", 10, None),
    2: ("failed", 3, "two", 30, "exhausted"),
    3: ("ok", 2, "s3", 30, None),
    4: ("truncated", 2, "t4", 15, None),
    5: ("failed", 2, "abcdef", 15, "refused"),
    6: ("failed", 1, "six", 10, "error"),
    7: ("failed", 1, "seven", 1000, "timeout"),
    8: ("failed", 1, "eight", 0, "error"),
    9: ("ok", 3, "s9", 30, None),
    10: ("ok", 1, "s10", 7, None),
}


def test_summary_policy_every_branch(spark):
    d, r = _digests(spark, POLICY_DIGESTS), _replies(spark, POLICY_REPLIES)
    rows = {x.digest_id: x for x in summarize.summarize_rows(d, r).collect()}
    deadline = {x.digest_id: x for x in summarize.summarize_deadline(d, r).collect()}
    passthrough = {x.digest_id: x.reason for x in summarize.summarize_passthrough(d, r).collect()}
    for digest_id, (status, attempts, text, elapsed, reason) in POLICY_EXPECTED.items():
        row = rows[digest_id]
        assert (row.status, row.attempts, row.text) == (status, attempts, text), digest_id
        assert deadline[digest_id].elapsed_ms == elapsed, digest_id
        assert passthrough.get(digest_id) == reason, digest_id
    assert deadline[7].timed_out is True and deadline[6].timed_out is False
    fallback = {x.digest_id: x for x in summarize.summarize_refusal_fallback(d, r).collect()}
    assert set(fallback) == {4, 5} and fallback[5].tail == "def" and fallback[4].tail_attempts == 1
    skip = {x.digest_id: x for x in summarize.summarize_skip_empty(d, r).collect()}
    assert skip[10].status == "ok"   # the latest version of digest 10 is not empty
    dropped = {x.digest_id for x in summarize.summarize_window_drop_errors(d, r).collect()}
    assert dropped == {1, 3, 4, 9, 10}
    projected = {x.digest_id: x for x in summarize.project_summary(d, r).collect()}
    assert set(projected) == {1, 10} and projected[1].message_count == 1


def test_live_engine_follows_the_same_policy(spark):
    d, r = _digests(spark, POLICY_DIGESTS), _replies(spark, POLICY_REPLIES)
    todo = summarize.latest_digests(d).join(model_calls.recorded_replies(r), "digest_id", "left")
    live = model_calls.summarize_with_model(todo, model_calls.RecordedModel, context_cols=("replies",),
                                            max_in_flight=4, retry_delay_s=0.0)
    got = {x.digest_id: x for x in live.collect()}
    for digest_id, (status, attempts, text, _, _) in POLICY_EXPECTED.items():
        row = got[digest_id]
        assert (row.status, row.attempts) == (status, attempts), digest_id
        assert (row.summary if row.summary is not None else row.text) == text, digest_id


def test_run_policy_deadline_stops_retrying():
    class Slow:
        def complete(self, request):
            raise model_calls.TransientModelError("busy")

    result = model_calls.run_policy(Slow(), "text", {}, deadline_s=0.0, sleep=lambda s: None)
    assert result.status == "failed" and result.attempts == 0 and result.last_outcome == "timeout"


def test_encoded_records_follow_the_escaping_rules(spark):
    text = 'q"b\\s\x01\x1f\b\t\n\f\rא\U0001F600/\x7f'
    rows = [(1, 0, ts(0), 0, True, text, 5, -7, 2), (2, 0, ts(0), 0, False, "", 0, 0, 0),
            (3, 0, ts(0), 0, None, None, None, 1, None)]
    from tidings.streaming.queue_streams import encoded_digests
    values = [r.value for r in encoded_digests(spark.createDataFrame(rows, DIGESTS)).collect()]
    expected = ('{"text":"q\\"b\\\\s\\u0001\\u001F\\b\\t\\n\\f\\rא\U0001F600/\x7f",'
                '"date":5,"chat_id":-7,"is_hebrew":true,"message_count":2}')
    assert values[0] == expected
    assert json.loads(values[0])["text"] == text
    assert values[1] == '{"text":"","date":0,"chat_id":0,"is_hebrew":false,"message_count":0}'
    assert values[2] == '{"text":null,"date":null,"chat_id":1,"is_hebrew":null,"message_count":null}'


class CountingModel:
    """A test model that answers with the number of its calls in flight at that moment."""

    def __init__(self):
        import threading

        self.lock = threading.Lock()
        self.active = 0

    def complete(self, request):
        import time

        with self.lock:
            self.active += 1
            now = self.active
        time.sleep(0.02)
        with self.lock:
            self.active -= 1
        return [str(now)]


@pytest.mark.parametrize("cap,partitions", [(4, 1), (6, 3)])
def test_calls_in_flight_never_exceed_the_cap(spark, cap, partitions):
    rows = [(i, 0, ts(0), 0, True, f"digest {i}", 1, 2, 3) for i in range(60)]
    digests = spark.createDataFrame(rows, DIGESTS)
    out = model_calls.summarize_with_model(digests, CountingModel, max_in_flight=cap, partitions=partitions)
    seen = [int(r.summary) for r in out.select("summary").collect()]
    assert len(seen) == 60
    assert max(seen) <= cap // partitions
    assert max(seen) > 1


def test_refusal_then_tail_and_transient_retries_with_a_live_model():
    class Scripted:
        def __init__(self):
            self.calls = []

        def complete(self, request):
            self.calls.append((request.kind, request.attempt))
            if request.kind == "full":
                raise model_calls.ModelRefusal("filtered by content policy")
            if request.attempt == 1:
                raise model_calls.TransientModelError("rate limited")
            assert request.messages[0]["content"].startswith("P") and request.messages[0]["content"] == "PdefS"
            return ["tail summary"]

    model = Scripted()
    result = model_calls.run_policy(model, "abcdef", {}, prefix="P", suffix="S", sleep=lambda s: None)
    assert (result.status, result.attempts, result.summary) == ("truncated", 3, "tail summary")
    assert model.calls == [("full", 1), ("tail", 1), ("tail", 2)]


def test_strict_decoding_fails_on_a_rejected_payload(spark):
    good = (None, b'{"text":"a","is_hebrew":true}', "t", 0, 1, ts(0), 0)
    bad = (None, b"{bad", "t", 0, 2, ts(0), 0)
    assert ingest.decode_messages(spark.createDataFrame([good], WIRE_RECORDS), strict=True).count() == 1
    with pytest.raises(Exception, match="malformed"):
        ingest.decode_messages(spark.createDataFrame([good, bad], WIRE_RECORDS), strict=True).collect()


def test_running_counts_keep_rows_with_a_null_key(spark):
    from tidings.operators.ordered import running_count

    rows = [(1, None, ts(0)), (2, None, ts(1000)), (3, 7, ts(500)), (4, None, ts(5000))]
    df = spark.createDataFrame(rows, "seq long, k long, t timestamp")
    got = {r.seq: r.n for r in running_count(df, "k", "t", "seq", "n", block_us=2_000_000).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 3}


def test_only_white_space_may_follow_a_payload(spark):
    good = '{"text":"a b","date":1,"chat_id":2,"sender":3,"is_hebrew":true}'
    endings = {"": True, "\n": True, " \t\r\n": True, '{"x":1}': False, " }": False, ",": False, "," + good: False,
               "],[1": False, "], {}": False, " x": False, "]": False}
    rows = spark.createDataFrame([(i, (good + end).encode()) for i, end in enumerate(endings)], "i int, value binary")
    accepted = {r["i"]: r["ok"] for r in rows.select("i", payload_map(rows["value"]).isNotNull().alias("ok")).collect()}
    assert list(endings.values()) == [accepted[i] for i in range(len(endings))]
