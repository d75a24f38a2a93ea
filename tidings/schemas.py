"""Declared schemas of every table and stream the jobs read or write.

Schemas are declared, never inferred: a stream must have one up front, and a
batch read with the same schema keeps backfills and streams identical.
"""

from pyspark.sql import types as T

# The typed message log: one row per delivered chat message.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("sender", T.LongType()),
    T.StructField("is_hebrew", T.BooleanType()),
])

# Raw queue records, with the columns a Kafka source returns.
WIRE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Stored window digests; a digest_id can be rewritten by later batches.
DIGESTS = T.StructType([
    T.StructField("digest_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("is_hebrew", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("message_count", T.LongType()),
])

# Which digest version each offset of the output topic carries.
PUBLISH_RECEIPTS = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("digest_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

# Recorded answers of the summarising model, one row per call.
MODEL_REPLIES = T.StructType([
    T.StructField("digest_id", T.LongType()),
    T.StructField("prompt_kind", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("choices", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("called_at", T.TimestampType()),
])

# Card transactions.
TRANSACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
])

# Decoded messages as the wire decoder emits them.
DECODED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("sender", T.LongType()),
    T.StructField("is_hebrew", T.BooleanType()),
])

# One digest per window and route.
DIGEST_ROWS = T.StructType([
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("is_hebrew", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("message_count", T.LongType()),
])

TABLES = {
    "chat_messages": MESSAGES,
    "wire_records": WIRE_RECORDS,
    "digests": DIGESTS,
    "model_replies": MODEL_REPLIES,
    "transactions": TRANSACTIONS,
    "publish_receipts": PUBLISH_RECEIPTS,
}

# Queue records set aside by the decoder, with the reason.
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

# Landed queue records: typed fields when accepted, the payload when not.
LANDED_RECORDS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("offset", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("sender", T.LongType()),
    T.StructField("is_hebrew", T.BooleanType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
])
