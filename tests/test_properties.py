"""Property tests: random inputs against brute-force statements of the rules.

All rows are generated for the tests.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidings.operators import digest, ingest
from tidings.schemas import MESSAGES, WIRE_RECORDS

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

WORD_CHARS = st.sampled_from(["a", "ב", "ج", "\x01", "\xa0", "😀"])
SPACES = st.sampled_from([" ", "\t", "\n", "\x0b", "\f", "\r", "  "])


@st.composite
def texts(draw):
    words = draw(st.lists(st.text(WORD_CHARS, min_size=1, max_size=3), min_size=0, max_size=8))
    seps = [draw(SPACES) for _ in words]
    body = "".join(w + s for w, s in zip(words, seps))
    return draw(SPACES) + body if draw(st.booleans()) else body


def brute_word_count(text):
    if text is None:
        return None
    stripped = text.strip("".join(chr(c) for c in range(0x21)))
    return len(re.findall(r"[^ \t\n\x0b\f\r]+", stripped))


message_rows = st.lists(
    st.tuples(st.integers(0, 400_000), st.one_of(st.none(), texts()), st.integers(0, 10**6),
              st.integers(-3, 3), st.one_of(st.none(), st.booleans())),
    min_size=0, max_size=40)


def brute_digests(rows, low=3, high=5):
    groups = {}
    for seq, (arrival, text, date, chat, flag) in enumerate(rows):
        if text is None or flag is None:
            continue
        key = (arrival - arrival % 120000, flag)
        groups.setdefault(key, []).append((arrival, seq, text, date, chat))
    out = {}
    for key, msgs in groups.items():
        msgs.sort(key=lambda m: (m[0], m[1]))
        kept = [m[2] for m in msgs if low <= brute_word_count(m[2]) <= high]
        out[key] = (". \n ".join(kept), msgs[0][3], msgs[0][4], len(msgs))
    return out


@SETTINGS
@given(message_rows)
def test_digests_equal_brute_force(spark, rows):
    data = [(seq, dt.datetime.fromtimestamp(a / 1000, UTC), t, d, c, 1, f)
            for seq, (a, t, d, c, f) in enumerate(rows)]
    df = spark.createDataFrame(data, MESSAGES).repartition(3)
    got = digest.window_digests(digest.valid_messages(df), low=3, high=5).collect()
    assert {(r.window_start_ms, r.is_hebrew): (r.text, r.date, r.chat_id, r.message_count) for r in got} \
        == brute_digests(rows)


def brute_decode(value):
    """The decoding rules in plain Python: (reason, decoded)."""
    if value is None or value == b"":
        return "malformed", None
    try:
        text = value.decode("utf-8")
        parsed = json.loads(text, object_pairs_hook=lambda pairs: ("object", pairs))
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not (isinstance(parsed, tuple) and parsed[0] == "object"):
        return "malformed", None
    pairs = parsed[1]
    if len({k for k, _ in pairs}) != len(pairs):
        return "malformed", None
    fields = dict(pairs)
    if set(fields) - {"text", "date", "chat_id", "sender", "is_hebrew"}:
        return "unknown_field", None
    bad = False
    numbers = {}
    for name in ("date", "chat_id", "sender"):
        v = fields.get(name)
        if v is None:
            numbers[name] = 0
        elif isinstance(v, bool):
            bad = True
        elif isinstance(v, (int, float)):
            n = int(v)
            bad |= not (-(2 ** 63) <= n < 2 ** 63)
            numbers[name] = n
        elif isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", v):
            n = int(v.split(".")[0]) if v.split(".")[0] not in ("", "+", "-") else 0
            bad |= not (-(2 ** 63) <= n < 2 ** 63)
            numbers[name] = n
        else:
            bad = True
    t = fields.get("text")
    bad |= t is not None and not isinstance(t, str)
    flag = fields.get("is_hebrew")
    if isinstance(flag, str):
        flag = {"true": True, "false": False}.get(flag, "bad")
    bad |= flag is not None and not isinstance(flag, bool)
    if bad:
        return "bad_type", None
    if flag is None:
        return "null_flag", None
    if t is None:
        return "null_text", None
    return None, (t, numbers["date"], numbers["chat_id"], numbers["sender"], flag)


json_values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2 ** 64), 2 ** 64),
    st.floats(allow_nan=False, allow_infinity=False, width=32).filter(lambda x: abs(x) < 1e17),
    st.text(st.sampled_from("0123456789.-+eaטrue"), max_size=6), st.sampled_from(["true", "false", "True"]),
    st.lists(st.integers(), max_size=2))
payload_dicts = st.dictionaries(st.sampled_from(["text", "date", "chat_id", "sender", "is_hebrew", "extra"]),
                                json_values, max_size=5)
payloads = st.one_of(
    payload_dicts.map(lambda d: json.dumps(d).encode("utf-8")),
    payload_dicts.map(lambda d: json.dumps(d, ensure_ascii=False, separators=(",", ":")).encode("utf-8")),
    st.sampled_from([b"", b"{", b"[]", b"null", b"{'a': 1}", b'"x"', b"\xff\xfe"]),
    st.none())


@SETTINGS
@given(st.lists(payloads, min_size=1, max_size=30))
def test_decoding_follows_the_rules(spark, values):
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 1, 1, tzinfo=UTC), 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, WIRE_RECORDS).repartition(2)
    got = {r.offset: r for r in ingest.classify_records(records).collect()}
    assert len(got) == len(values)
    for i, value in enumerate(values):
        reason, decoded = brute_decode(value)
        row = got[i]
        assert row.reason == reason, value
        if decoded is not None:
            assert (row.text, row.date, row.chat_id, row.sender, row.is_hebrew) == decoded, value


from pyspark.sql import functions as F

from tidings.operators.ordered import previous_in_key, prior_max, running_count

ordered_rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 40), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0, max_size=40)


def _ordered_df(spark, rows):
    data = [(seq, key, dt.datetime.fromtimestamp(t, UTC), v) for seq, (key, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k long, ts timestamp, v long").repartition(3)


@SETTINGS
@given(ordered_rows, st.sampled_from([1_000_000, 3_000_000, 7_000_000]))
def test_block_wise_running_count_and_prior_max(spark, rows, block_us):
    df = _ordered_df(spark, rows)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], i))
    counts, seen = {}, {}
    best, before = None, {}
    for i in order:
        key = rows[i][0]
        seen[key] = seen.get(key, 0) + 1
        counts[i] = seen[key]
        before[i] = best
        v = rows[i][2]
        if v is not None:
            best = v if best is None else max(best, v)
    got = {r.seq: r.n for r in running_count(df, "k", "ts", "seq", "n", block_us).collect()}
    assert got == counts
    got = {r.seq: r.m for r in prior_max(df, "v", "ts", "seq", "m", block_us, super_block=2).collect()}
    assert got == before


@SETTINGS
@given(ordered_rows, st.sampled_from([1_000_000, 5_000_000]))
def test_block_wise_predecessor(spark, rows, block_us):
    df = _ordered_df(spark, rows)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], i))
    last, expected = {}, {}
    for i in order:
        key = rows[i][0]
        expected[i] = last.get(key)
        last[key] = i
    got = previous_in_key(df, "k", "ts", "seq", payload=F.struct("seq"), block_us=block_us).collect()
    assert {r.row.seq: (r.prev.seq if r.prev is not None else None) for r in got} == expected
