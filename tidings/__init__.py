"""tidings: chat-message digests on Spark.

Messages arrive on a queue as JSON records, get decoded and validated, are
routed by a language flag, grouped into arrival-time windows, joined into
digests, summarised by a caller-supplied chat model and published again as
JSON. Per-chat counters and card-transaction alerts run on the same stack.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own expressions, usable on batch tables (backfills) and on
Structured Streaming DataFrames alike.
"""

__version__ = "0.1.0"
