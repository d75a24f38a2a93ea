"""Expected results as SQL, in DuckDB's dialect: what each batch query returns.

Each constant is an independent, brute-force statement of one query over the
tables registered as views under their own names. It is written for
clarity, not speed: whole-table windows and sorts that would not scale are
fine here, because it only checks results on small tables.
"""

from tidings.functions.text import PROMPT_PREFIX, PROMPT_SUFFIX


# Words: strip U+0000..U+0020 at both ends, then count runs of characters
# other than space, tab, LF, VT, FF and CR.
_WORDS = (r"len(regexp_extract_all(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), "
          r"'[^ \t\n\x0B\f\r]+'))")
_MS = "(epoch_us(arrival_ts) // 1000)"
_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us(arrival_ts) / 86400000000) AS INTEGER))"
_SEP = "'. ' || chr(10) || ' '"

FILTER_HEBREW_SQL = "SELECT * FROM chat_messages WHERE is_hebrew"

FILTER_ARABIC_SQL = "SELECT * FROM chat_messages WHERE NOT is_hebrew"

ROUTE_AND_MERGE_SQL = """
SELECT seq, 'hebrew' AS route FROM chat_messages WHERE is_hebrew
UNION ALL
SELECT seq, 'arabic' AS route FROM chat_messages WHERE NOT is_hebrew
"""

WORD_COUNT_SQL = f"SELECT seq, CAST({_WORDS} AS INTEGER) AS words FROM chat_messages"

FILTER_WORD_BAND_SQL = f"""
SELECT seq, words FROM (SELECT seq, CAST({_WORDS} AS INTEGER) AS words FROM chat_messages)
WHERE words BETWEEN 5 AND 219
"""

ASSIGN_EVENT_TIME_SQL = "SELECT seq, make_timestamp(date * 1000) AS event_ts FROM chat_messages"

WINDOW_PROCESSING_TIME_SQL = f"""
SELECT seq, {_MS} - {_MS} % 120000 AS window_start_ms, {_MS} - {_MS} % 120000 + 120000 AS window_end_ms
FROM chat_messages
"""

_VALID_MESSAGES = f"""
WITH m AS (
  SELECT *, {_MS} - {_MS} % 120000 AS window_start_ms, {_WORDS} AS words
  FROM chat_messages WHERE text IS NOT NULL AND is_hebrew IS NOT NULL
)
"""

WINDOW_DIGEST_SQL = _VALID_MESSAGES + f"""
SELECT window_start_ms, is_hebrew,
       coalesce(string_agg(text, {_SEP} ORDER BY arrival_ts, seq) FILTER (WHERE words BETWEEN 5 AND 219), '') AS text,
       first(date ORDER BY arrival_ts, seq) AS date,
       first(chat_id ORDER BY arrival_ts, seq) AS chat_id,
       count(*) AS message_count
FROM m GROUP BY window_start_ms, is_hebrew
"""

WINDOW_DIGEST_SPLIT_SQL = _VALID_MESSAGES + f"""
SELECT window_start_ms, is_hebrew, CAST(((seq % 4) + 4) % 4 AS INTEGER) AS shard,
       coalesce(string_agg(text, {_SEP} ORDER BY arrival_ts, seq) FILTER (WHERE words BETWEEN 5 AND 219), '') AS text,
       first(date ORDER BY arrival_ts, seq) AS date,
       first(chat_id ORDER BY arrival_ts, seq) AS chat_id,
       count(*) AS message_count
FROM m GROUP BY window_start_ms, is_hebrew, shard
"""

CHAT_WINDOW_DIGEST_SQL = _VALID_MESSAGES + f"""
SELECT window_start_ms, is_hebrew, chat_id,
       coalesce(string_agg(text, {_SEP} ORDER BY arrival_ts, seq) FILTER (WHERE words BETWEEN 5 AND 219), '') AS text,
       first(date ORDER BY arrival_ts, seq) AS date,
       count(*) AS message_count
FROM m GROUP BY window_start_ms, is_hebrew, chat_id
"""

AGG_ORDERED_CONCAT_SQL = _VALID_MESSAGES + f"""
SELECT window_start_ms, is_hebrew,
       coalesce(string_agg(text, {_SEP} ORDER BY arrival_ts, seq) FILTER (WHERE words BETWEEN 5 AND 219), '') AS text
FROM m GROUP BY window_start_ms, is_hebrew
"""

AGG_MESSAGE_COUNT_SQL = _VALID_MESSAGES + """
SELECT window_start_ms, is_hebrew, count(*) AS message_count FROM m GROUP BY window_start_ms, is_hebrew
"""

AGG_FIRST_MESSAGE_SQL = _VALID_MESSAGES + """
SELECT window_start_ms, is_hebrew, first(seq ORDER BY arrival_ts, seq) AS seq,
       first(date ORDER BY arrival_ts, seq) AS date, first(chat_id ORDER BY arrival_ts, seq) AS chat_id
FROM m GROUP BY window_start_ms, is_hebrew
"""

DEDUP_REDELIVERED_MESSAGES_SQL = """
SELECT seq, arrival_ts, text, date, chat_id, sender, is_hebrew FROM (
  SELECT *, row_number() OVER (PARTITION BY text, date, chat_id, sender, is_hebrew ORDER BY arrival_ts, seq) AS rn
  FROM chat_messages)
WHERE rn = 1
"""

AGG_CHAT_COUNT_SQL = """
SELECT seq, chat_id, count(*) OVER (PARTITION BY chat_id ORDER BY arrival_ts, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chat_count
FROM chat_messages
"""

CHAT_COUNT_ALERT_SQL = f"""
SELECT chat_id, seq, chat_count FROM ({AGG_CHAT_COUNT_SQL}) WHERE chat_count % 5 = 0
"""

STREAM_WATERMARK_SQL = """
SELECT seq, watermark_ms, coalesce(date < watermark_ms, false) AS late FROM (
  SELECT seq, date, max(date) OVER (ORDER BY arrival_ts, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 50000 AS watermark_ms
  FROM chat_messages WHERE text IS NOT NULL AND is_hebrew IS NOT NULL)
"""

WINDOW_LATE_DATA_SQL = """
SELECT seq, window_start_ms, watermark_ms, coalesce(window_start_ms + 120000 <= watermark_ms, false) AS dropped FROM (
  SELECT seq, date - ((date % 120000) + 120000) % 120000 AS window_start_ms,
         max(date) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 52000 AS watermark_ms
  FROM chat_messages WHERE text IS NOT NULL AND is_hebrew IS NOT NULL)
"""

CHAT_ACTIVITY_DAILY_SQL = f"""
SELECT {_DAY} AS day, chat_id, count(*) AS messages,
       count(*) FILTER (WHERE {_WORDS} BETWEEN 5 AND 219) AS kept,
       count(DISTINCT sender) AS senders,
       count(*) FILTER (WHERE is_hebrew) AS hebrew,
       count(*) FILTER (WHERE NOT is_hebrew) AS arabic,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM chat_messages GROUP BY 1, 2
"""

TOP_CHATS_DAILY_SQL = f"""
SELECT day, rank, chat_id, messages FROM (
  SELECT day, chat_id, messages,
         CAST(row_number() OVER (PARTITION BY day ORDER BY messages DESC, chat_id) AS INTEGER) AS rank
  FROM (SELECT {_DAY} AS day, chat_id, count(*) AS messages FROM chat_messages GROUP BY 1, 2))
WHERE rank <= 10
"""

HOT_CHATS_SQL = """
SELECT chat_id, messages, messages / (SELECT count(*) FROM chat_messages) AS share
FROM (SELECT chat_id, count(*) AS messages FROM chat_messages GROUP BY chat_id)
WHERE messages / (SELECT count(*) FROM chat_messages) >= 0.01
"""

APPROX_DISTINCT_SENDERS_SQL = _VALID_MESSAGES + """
SELECT window_start_ms, is_hebrew, CAST(count(DISTINCT sender) AS DOUBLE) AS senders_est
FROM m GROUP BY window_start_ms, is_hebrew
"""


def _exact_quantiles(value: str, groups: str, names_and_qs: list[tuple[str, float]], source: str) -> str:
    """The smallest value v such that at least a fraction q of the group is <= v."""
    picks = ", ".join(
        f"CAST(min(v) FILTER (WHERE rn >= ceil({q} * n)) AS DOUBLE) AS {name}" for name, q in names_and_qs)
    return f"""
SELECT {groups}, max(n) AS messages, {picks} FROM (
  SELECT {groups}, {value} AS v,
         row_number() OVER (PARTITION BY {groups} ORDER BY {value}) AS rn,
         count(*) OVER (PARTITION BY {groups}) AS n
  FROM {source})
GROUP BY {groups}
"""


WORD_COUNT_QUANTILES_SQL = _exact_quantiles(
    "words", "day, is_hebrew", [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)],
    f"(SELECT {_DAY} AS day, is_hebrew, {_WORDS} AS words FROM chat_messages "
    "WHERE text IS NOT NULL AND is_hebrew IS NOT NULL)")

EVENT_LAG_QUANTILES_SQL = _exact_quantiles(
    "lag_ms", "is_hebrew", [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)],
    f"(SELECT is_hebrew, {_MS} - date AS lag_ms FROM chat_messages "
    "WHERE text IS NOT NULL AND is_hebrew IS NOT NULL)")

LATENESS_REPORT_SQL = f"""
SELECT day, is_hebrew, count(*) AS messages,
       count(*) FILTER (WHERE lag_ms > 50000) AS late_50s,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late_hour,
       count(*) FILTER (WHERE lag_ms < 0) AS ahead,
       max(lag_ms) AS max_lag_ms
FROM (SELECT {_DAY} AS day, is_hebrew, {_MS} - date AS lag_ms FROM chat_messages
      WHERE text IS NOT NULL AND is_hebrew IS NOT NULL)
GROUP BY day, is_hebrew
"""

# Decoding, restated with DuckDB's JSON functions: type of each field, then
# the first rejection reason in the fixed order.
_CLASSIFIED_RECORDS = r"""
WITH src AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS s FROM wire_records
), checked AS (
  SELECT *, CASE WHEN coalesce(json_valid(s), false) THEN s END AS js FROM src
), parsed AS (
  SELECT * EXCLUDE (s), coalesce(json_type(js) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(js) = 'OBJECT' THEN js END AS s FROM checked
), typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(s, '$.text') END AS t_text,
    CASE WHEN is_obj THEN json_type(s, '$.is_hebrew') END AS t_flag,
    CASE WHEN is_obj THEN json_type(s, '$.date') END AS t_date,
    CASE WHEN is_obj THEN json_type(s, '$.chat_id') END AS t_chat,
    CASE WHEN is_obj THEN json_type(s, '$.sender') END AS t_sender,
    CASE WHEN is_obj THEN list_filter(json_keys(s), lambda k: k NOT IN ('text', 'date', 'chat_id', 'sender', 'is_hebrew')) END AS extra
  FROM parsed
), valued AS (
  SELECT *,
    CASE WHEN t_text = 'VARCHAR' THEN json_extract_string(s, '$.text') END AS v_text,
    CASE WHEN t_flag = 'BOOLEAN' THEN CAST(json_extract(s, '$.is_hebrew') AS BOOLEAN)
         WHEN t_flag = 'VARCHAR' AND json_extract_string(s, '$.is_hebrew') = 'true' THEN true
         WHEN t_flag = 'VARCHAR' AND json_extract_string(s, '$.is_hebrew') = 'false' THEN false END AS v_flag,
    list_transform([['date', t_date], ['chat_id', t_chat], ['sender', t_sender]], lambda p:
      CASE WHEN p[2] IS NULL OR p[2] = 'NULL' THEN 0
           WHEN p[2] IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.' || p[1]) AS BIGINT)
           WHEN p[2] = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(s, '$.' || p[1]) AS DOUBLE)) AS BIGINT)
           WHEN p[2] = 'VARCHAR' AND regexp_full_match(json_extract_string(s, '$.' || p[1]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN CASE WHEN regexp_extract(json_extract_string(s, '$.' || p[1]), '^[+-]?([0-9]*)', 1) = '' THEN 0
                       ELSE TRY_CAST(regexp_extract(json_extract_string(s, '$.' || p[1]), '^([+-]?[0-9]*)', 1) AS BIGINT) END
      END) AS nums
  FROM typed
), classified AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed'
         WHEN len(extra) > 0 THEN 'unknown_field'
         WHEN (t_text IS NOT NULL AND t_text NOT IN ('VARCHAR', 'NULL'))
           OR (t_flag IS NOT NULL AND t_flag <> 'NULL' AND v_flag IS NULL)
           OR nums[1] IS NULL OR nums[2] IS NULL OR nums[3] IS NULL THEN 'bad_type'
         WHEN v_flag IS NULL THEN 'null_flag'
         WHEN v_text IS NULL THEN 'null_text' END AS reason
  FROM valued
)
"""

DECODE_MESSAGES_SQL = _CLASSIFIED_RECORDS + """
SELECT topic, partition, "offset", timestamp, v_text AS text, nums[1] AS date, nums[2] AS chat_id,
       nums[3] AS sender, v_flag AS is_hebrew
FROM classified WHERE reason IS NULL
"""

QUARANTINE_MESSAGES_SQL = _CLASSIFIED_RECORDS + """
SELECT topic, partition, "offset", timestamp, value, reason FROM classified WHERE reason IS NOT NULL
"""

DEDUP_WIRE_REPLAYS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") * FROM wire_records
"""

INGEST_QUALITY_DAILY_SQL = _CLASSIFIED_RECORDS.replace(
    "FROM wire_records", 'FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM wire_records)') + """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000) AS INTEGER) AS day,
       coalesce(reason, 'accepted') AS outcome, count(*) AS records
FROM classified GROUP BY 1, 2
"""

RESUME_OFFSETS_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS reread
FROM wire_records GROUP BY topic, partition
"""

TAIL_HALF_SQL = """
SELECT digest_id, batch_id, substring(text, CAST(floor(length(text) / 2) AS INTEGER) + 1) AS tail FROM digests
"""

JOIN_CHOICES_SQL = """
SELECT digest_id, prompt_kind, attempt,
       array_to_string(list_transform(choices, lambda c: coalesce(c, 'null')), ', ') AS summary
FROM model_replies WHERE choices IS NOT NULL
"""

_LATEST_DIGESTS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY digest_id ORDER BY batch_id DESC) AS rn FROM digests)
  WHERE rn = 1)
"""

DIGEST_SIZE_DAILY_SQL = "WITH " + _LATEST_DIGESTS + """
SELECT DATE '1970-01-01' + CAST(floor(window_start_ms / 86400000) AS INTEGER) AS day, is_hebrew,
       count(*) AS digests, count(*) FILTER (WHERE text = '') AS empty_digests,
       sum(message_count) AS messages, sum(length(text)) AS total_chars, max(length(text)) AS max_chars
FROM latest GROUP BY 1, 2
"""

MODEL_LATENCY_QUANTILES_SQL = _exact_quantiles(
    "latency_ms", "outcome", [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)],
    '(SELECT DISTINCT ON (digest_id, prompt_kind, attempt) * FROM model_replies)').replace(
        "max(n) AS messages", "max(n) AS calls")

# The summary policy over recorded replies, restated as one row per call made.
_POLICY = "WITH " + _LATEST_DIGESTS + r""",
calls AS (SELECT DISTINCT ON (digest_id, prompt_kind, attempt) * FROM model_replies),
slot AS (
  SELECT l.digest_id, k.kind, a.n,
         coalesce(c.outcome, 'error') AS outcome, c.choices, coalesce(c.latency_ms, 0) AS latency_ms,
         coalesce(c.outcome = 'ok' AND len(c.choices) > 0, false) AS success,
         coalesce(c.outcome IN ('empty', 'transient') OR (c.outcome = 'ok' AND coalesce(len(c.choices), 0) = 0), false) AS retry
  FROM latest l, (VALUES ('full'), ('tail')) k(kind), (VALUES (1), (2), (3)) a(n)
  LEFT JOIN calls c ON c.digest_id = l.digest_id AND c.prompt_kind = k.kind AND c.attempt = a.n
),
made AS (
  -- a call is made when every earlier call of its kind asked for a retry
  SELECT s.*, bool_and(coalesce(p.retry, true)) AS reached
  FROM slot s LEFT JOIN slot p ON p.digest_id = s.digest_id AND p.kind = s.kind AND p.n < s.n
  GROUP BY ALL
),
ends AS (
  SELECT digest_id, kind, max(n) FILTER (WHERE reached) AS calls FROM made GROUP BY digest_id, kind
),
last_call AS (
  SELECT m.* FROM made m JOIN ends e ON e.digest_id = m.digest_id AND e.kind = m.kind AND e.calls = m.n
),
decided AS (
  SELECT l.*, f.n AS full_calls, f.outcome AS full_outcome, f.success AS full_success, f.choices AS full_choices,
         f.outcome = 'refused' AS refused,
         CASE WHEN f.outcome = 'refused' THEN t.n ELSE 0 END AS tail_calls,
         t.success AS tail_success, t.choices AS tail_choices,
         CASE WHEN f.outcome = 'refused' THEN t.outcome ELSE f.outcome END AS last_outcome,
         CASE WHEN f.outcome = 'refused' THEN t.retry ELSE f.retry END AS last_retry,
         (SELECT sum(latency_ms) FROM made m WHERE m.digest_id = l.digest_id AND m.reached
            AND (m.kind = 'full' OR f.outcome = 'refused')) AS latency_ms
  FROM latest l
  JOIN last_call f ON f.digest_id = l.digest_id AND f.kind = 'full'
  JOIN last_call t ON t.digest_id = l.digest_id AND t.kind = 'tail'
),
result AS (
  SELECT *,
    CASE WHEN full_success THEN 'ok' WHEN refused AND tail_success THEN 'truncated' ELSE 'failed' END AS status,
    CAST(full_calls + tail_calls AS INTEGER) AS attempts,
    CASE WHEN full_success THEN array_to_string(list_transform(full_choices, lambda c: coalesce(c, 'null')), ', ')
         WHEN refused AND tail_success THEN array_to_string(list_transform(tail_choices, lambda c: coalesce(c, 'null')), ', ')
    END AS summary
  FROM decided
)
"""

SUMMARIZE_ROWS_SQL = _POLICY + """
SELECT digest_id, window_start_ms, is_hebrew, coalesce(summary, text) AS text, date, chat_id, message_count,
       status, attempts FROM result
"""

SUMMARIZE_RETRY_SQL = _POLICY + """
SELECT digest_id, CAST(full_calls AS INTEGER) AS full_attempts, full_outcome AS last_outcome,
       full_calls > 1 AS retried FROM result
"""

SUMMARIZE_DEADLINE_SQL = _POLICY + """
SELECT digest_id, CAST(latency_ms AS BIGINT) AS elapsed_ms, last_outcome = 'timeout' AS timed_out FROM result
"""

SUMMARIZE_REFUSAL_FALLBACK_SQL = _POLICY + """
SELECT digest_id, substring(text, CAST(floor(length(text) / 2) AS INTEGER) + 1) AS tail,
       CAST(tail_calls AS INTEGER) AS tail_attempts, status, coalesce(summary, text) AS text
FROM result WHERE refused
"""

SUMMARIZE_PASSTHROUGH_SQL = _POLICY + """
SELECT digest_id, text, date, chat_id, is_hebrew, message_count,
       CASE WHEN last_retry THEN 'exhausted' ELSE last_outcome END AS reason
FROM result WHERE status = 'failed'
"""

SUMMARIZE_WINDOW_DROP_ERRORS_SQL = _POLICY + """
SELECT digest_id, summary AS text, date, chat_id FROM result WHERE status IN ('ok', 'truncated')
"""

SUMMARIZE_SKIP_EMPTY_SQL = _POLICY + """
SELECT digest_id, window_start_ms, is_hebrew, CASE WHEN text = '' THEN '' ELSE coalesce(summary, text) END AS text,
       date, chat_id, message_count,
       CASE WHEN text = '' THEN 'skipped' ELSE status END AS status,
       CASE WHEN text = '' THEN 0 ELSE attempts END AS attempts
FROM result
"""

PROJECT_SUMMARY_SQL = "WITH " + _LATEST_DIGESTS + """,
first_call AS (SELECT DISTINCT ON (digest_id) * FROM model_replies
               WHERE prompt_kind = 'full' AND attempt = 1 AND outcome = 'ok' AND len(choices) > 0)
SELECT l.digest_id, array_to_string(list_transform(f.choices, lambda c: coalesce(c, 'null')), ', ') AS text,
       l.date, l.chat_id, l.is_hebrew, CAST(1 AS BIGINT) AS message_count
FROM latest l JOIN first_call f USING (digest_id)
"""

SUMMARY_AUDIT_SQL = _POLICY + """
SELECT is_hebrew, status, count(*) AS digests, sum(message_count) AS messages, sum(attempts) AS calls,
       max(attempts) AS max_attempts, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
FROM result GROUP BY is_hebrew, status
"""

KEYED_ALERTS_SQL = "SELECT seq, account_id AS id FROM transactions"

SMALL_THEN_LARGE_ALERTS_SQL = """
SELECT account_id, seq, ts, amount, prev_seq AS small_seq FROM (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(ts) OVER w AS prev_ts, lag(seq) OVER w AS prev_seq
  FROM transactions WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq))
WHERE amount > 500.0 AND prev_amount < 1.0 AND epoch_us(ts) - epoch_us(prev_ts) < 60000000
"""

ALERTS_DAILY_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day,
       count(*) AS alerts, count(DISTINCT account_id) AS accounts
FROM ({SMALL_THEN_LARGE_ALERTS_SQL}) GROUP BY 1
"""

EVENT_TIME_DIGEST_SQL = f"""
WITH m AS (
  SELECT *, {_WORDS} AS words, date - ((date % 120000) + 120000) % 120000 AS window_start_ms,
         max(date) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 52000 AS wm
  FROM chat_messages WHERE text IS NOT NULL AND is_hebrew IS NOT NULL
), accepted AS (SELECT * FROM m WHERE NOT coalesce(window_start_ms + 120000 <= wm, false))
SELECT window_start_ms, is_hebrew,
       coalesce(string_agg(text, {_SEP} ORDER BY arrival_ts, seq) FILTER (WHERE words BETWEEN 5 AND 219), '') AS text,
       first(date ORDER BY arrival_ts, seq) AS date, first(chat_id ORDER BY arrival_ts, seq) AS chat_id,
       count(*) AS message_count
FROM accepted GROUP BY window_start_ms, is_hebrew
"""

DIGEST_UPSERT_SQL = "WITH " + _LATEST_DIGESTS + "SELECT * FROM latest"

FLAG_SCRIPT_MISMATCH_DAILY_SQL = f"""
SELECT day, is_hebrew, count(*) AS messages,
       count(*) FILTER (WHERE CASE WHEN is_hebrew THEN a > h ELSE h > a END) AS contradicting,
       count(*) FILTER (WHERE h = a) AS undecided
FROM (SELECT {_DAY} AS day, is_hebrew,
             len(regexp_extract_all(text, '[\\x{{0590}}-\\x{{05FF}}]')) AS h,
             len(regexp_extract_all(text, '[\\x{{0600}}-\\x{{06FF}}]')) AS a
      FROM chat_messages WHERE text IS NOT NULL AND is_hebrew IS NOT NULL)
GROUP BY day, is_hebrew
"""

BUSIEST_SENDERS_DAILY_SQL = f"""
SELECT day, chat_id, rank, sender, messages FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, chat_id ORDER BY messages DESC, sender) AS INTEGER) AS rank
  FROM (SELECT {_DAY} AS day, chat_id, sender, count(*) AS messages FROM chat_messages GROUP BY 1, 2, 3))
WHERE rank <= 3
"""

# Digests of decoded queue messages, each record once, windows of the record
# timestamp, record order (timestamp, partition, offset): the digest columns
# of the whole job, whose summary text depends on the model.
WIRE_DIGESTS_SQL = _CLASSIFIED_RECORDS.replace(
    "FROM wire_records", 'FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM wire_records)') + f"""
, accepted AS (
  SELECT *, (epoch_us(timestamp) // 1000) - (epoch_us(timestamp) // 1000) % 120000 AS window_start_ms,
         {_WORDS.replace("text", "v_text")} AS words
  FROM classified WHERE reason IS NULL
)
SELECT window_start_ms, v_flag AS is_hebrew,
       coalesce(string_agg(v_text, {_SEP} ORDER BY timestamp, partition, "offset")
                FILTER (WHERE words BETWEEN 5 AND 219), '') AS digest,
       first(nums[1] ORDER BY timestamp, partition, "offset") AS date,
       first(nums[2] ORDER BY timestamp, partition, "offset") AS chat_id,
       count(*) AS message_count
FROM accepted GROUP BY window_start_ms, v_flag
"""

SUMMARY_COST_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(called_at) / 86400000000) AS INTEGER) AS day, outcome,
       count(*) AS calls, count(DISTINCT digest_id) AS digests,
       CAST(sum(latency_ms) AS BIGINT) AS latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT ON (digest_id, prompt_kind, attempt) * FROM model_replies)
GROUP BY 1, 2
"""

DIGEST_WRITE_DELAY_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(window_start_ms / 86400000) AS INTEGER) AS day, is_hebrew,
       count(*) AS digests, avg(delay) AS avg_delay_ms, max(delay) AS max_delay_ms
FROM (SELECT window_start_ms, is_hebrew,
             epoch_us(written_at) // 1000 - (window_start_ms + 120000) AS delay
      FROM (SELECT *, row_number() OVER (PARTITION BY digest_id ORDER BY batch_id) AS rn FROM digests)
      WHERE rn = 1)
GROUP BY 1, 2
"""

MESSAGE_INGEST_SQL = DECODE_MESSAGES_SQL.replace(
    "FROM wire_records", 'FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM wire_records)')


def _json_string(column: str) -> str:
    """SQL for a JSON string literal: escape the backslash and the double quote, the
    five short-form controls, and every other character below U+0020 as \\u00XX."""
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    expr = f"replace(replace({column}, '\\', '\\\\'), '\"', '\\\"')"
    for code in range(0x20):
        escaped = short.get(code, f"\\u{code:04X}")
        expr = f"replace({expr}, chr({code}), '{escaped}')"
    return f"('\"' || {expr} || '\"')"


def _json_or_null(expr: str) -> str:
    return f"coalesce({expr}, 'null')"


ENCODE_DIGESTS_SQL = f"""
SELECT digest_id, batch_id,
       '{{"text":' || {_json_or_null(_json_string("text"))} ||
       ',"date":' || {_json_or_null("CAST(date AS VARCHAR)")} ||
       ',"chat_id":' || {_json_or_null("CAST(chat_id AS VARCHAR)")} ||
       ',"is_hebrew":' || {_json_or_null("CASE WHEN is_hebrew THEN 'true' WHEN NOT is_hebrew THEN 'false' END")} ||
       ',"message_count":' || {_json_or_null("CAST(message_count AS VARCHAR)")} || '}}' AS value
FROM digests
"""

SINK_DIGEST_STREAM_SQL = f"SELECT value FROM ({ENCODE_DIGESTS_SQL})"


def _sql_string(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def build_prompt_sql(prefix: str, suffix: str) -> str:
    """The chat request of each digest for a given instruction prefix and suffix."""
    return f"""
SELECT digest_id, batch_id,
       [{{'role': 'user', 'content': {_sql_string(prefix)} || text || {_sql_string(suffix)}}}] AS messages
FROM digests
"""


BUILD_PROMPT_SQL = build_prompt_sql(PROMPT_PREFIX, PROMPT_SUFFIX)


def window_digest_bounded_sql(max_chars: int) -> str:
    """Digests packed in arrival order into shards of at most ``max_chars`` characters of kept text."""
    return _VALID_MESSAGES.replace("WITH", "WITH RECURSIVE", 1) + f"""
, sized AS (
  SELECT *, CASE WHEN words BETWEEN 5 AND 219 THEN length(text) + 4 ELSE 0 END AS size,
         sum(size) OVER (PARTITION BY window_start_ms, is_hebrew ORDER BY arrival_ts, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS past
  FROM m
), jumps AS (
  SELECT a.window_start_ms, a.is_hebrew, a.past - a.size AS begins, min(b.past - b.size) AS next_begins
  FROM sized a JOIN sized b ON a.window_start_ms = b.window_start_ms AND a.is_hebrew = b.is_hebrew
   AND a.size > 0 AND b.size > 0 AND b.past > a.past AND b.past > a.past - a.size + {max_chars} + 4
  GROUP BY ALL
), shards AS (
  SELECT DISTINCT window_start_ms, is_hebrew, 0 AS shard, CAST(0 AS HUGEINT) AS begins FROM m
  UNION ALL
  SELECT window_start_ms, is_hebrew, shard + 1, next_begins FROM shards JOIN jumps USING (window_start_ms, is_hebrew, begins)
), packed AS (
  SELECT s.*, (SELECT max(shard) FROM shards h WHERE h.window_start_ms = s.window_start_ms AND h.is_hebrew = s.is_hebrew
               AND h.begins <= greatest(s.past - greatest(s.size, 1), 0)) AS shard
  FROM sized s
)
SELECT window_start_ms, is_hebrew, shard,
       coalesce(string_agg(text, {_SEP} ORDER BY arrival_ts, seq) FILTER (WHERE words BETWEEN 5 AND 219), '') AS text,
       first(date ORDER BY arrival_ts, seq) AS date, first(chat_id ORDER BY arrival_ts, seq) AS chat_id,
       count(*) AS message_count
FROM packed GROUP BY window_start_ms, is_hebrew, shard
"""


WINDOW_DIGEST_BOUNDED_SQL = window_digest_bounded_sql(16_000)


_RECORD = ENCODE_DIGESTS_SQL.split("batch_id,", 1)[1].rsplit(" AS value", 1)[0]

SUMMARY_RECORDS_REPLAY_SQL = _POLICY + f""",
newest AS (SELECT digest_id, max(batch_id) AS batch_id FROM digests GROUP BY digest_id),
sent AS (SELECT DISTINCT "offset", digest_id, batch_id FROM publish_receipts),
versions AS (
  SELECT DISTINCT d.digest_id, d.batch_id, coalesce(r.summary, d.text) AS text, d.date, d.chat_id, d.is_hebrew, d.message_count
  FROM digests d JOIN result r USING (digest_id)),
encoded AS (SELECT digest_id, batch_id, {_RECORD} AS value FROM versions),
records AS (
  SELECT s.digest_id, list({{'offset': s."offset", 'batch_id': s.batch_id, 'value': e.value}} ORDER BY s."offset") AS records,
         list(s.batch_id) AS batches
  FROM sent s LEFT JOIN encoded e ON e.digest_id = s.digest_id AND e.batch_id = s.batch_id GROUP BY s.digest_id)
SELECT digest_id, r.status, coalesce(c.records, []) AS records,
       CASE WHEN n.batch_id IS NOT NULL THEN coalesce(list_contains(c.batches, n.batch_id), false) END AS current
FROM newest n LEFT JOIN result r USING (digest_id) FULL JOIN records c USING (digest_id)
"""

REPUBLISH_SUMMARIES_SQL = _POLICY + f""",
newest AS (SELECT digest_id, max(batch_id) AS batch_id FROM digests GROUP BY digest_id),
due AS (
  SELECT digest_id, n.batch_id, r.status, coalesce(r.summary, r.text) AS text, r.date, r.chat_id, r.is_hebrew, r.message_count
  FROM newest n JOIN result r USING (digest_id)
  WHERE NOT EXISTS (SELECT 1 FROM publish_receipts p WHERE p.digest_id = n.digest_id AND p.batch_id = n.batch_id))
SELECT digest_id, batch_id, status, {_RECORD} AS value FROM due
"""

#: The hourly briefs without the model's wording.
HOURLY_SOURCES_SQL = f"""
WITH s AS (SELECT *, status <> 'failed' AS good FROM ({SUMMARIZE_ROWS_SQL}))
SELECT window_start_ms - ((window_start_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms, is_hebrew,
       string_agg(text, {_SEP} ORDER BY window_start_ms, digest_id) FILTER (WHERE good) AS source,
       count(*) FILTER (WHERE good) AS digests, CAST(sum(message_count) FILTER (WHERE good) AS BIGINT) AS messages,
       count(*) FILTER (WHERE NOT good) AS failed
FROM s GROUP BY ALL HAVING count(*) FILTER (WHERE good) > 0
"""

LATE_CORRECTION_SQL = f"""
WITH m AS (
  SELECT *, {_WORDS} AS words, date - ((date % 120000) + 120000) % 120000 AS window_start_ms,
         max(date) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 52000 AS wm
  FROM chat_messages WHERE text IS NOT NULL AND is_hebrew IS NOT NULL)
SELECT window_start_ms, is_hebrew,
       coalesce(string_agg(text, {_SEP} ORDER BY arrival_ts, seq) FILTER (WHERE words BETWEEN 5 AND 219), '') AS text,
       first(date ORDER BY arrival_ts, seq) AS date, first(chat_id ORDER BY arrival_ts, seq) AS chat_id,
       count(*) AS message_count, count(*) FILTER (WHERE window_start_ms + 120000 <= wm) AS late_count
FROM m WHERE date <> 0 GROUP BY window_start_ms, is_hebrew HAVING late_count > 0
"""
