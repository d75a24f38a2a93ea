"""Decoding queue records into typed messages, and quarantining the rest.

Each payload is parsed once into a map of its top-level fields; the checks
and conversions are then plain column expressions, so decoding runs inside
whole-stage code generation with no Python on the data path. Every record
gets exactly one outcome: accepted, or the first rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import utc_day
from tidings.functions.wire import (ACCEPTED, NUMERIC_FIELDS, flag_field, number_field, payload_map,
                                    reject_reason, text_field)

RECORD_META = ["topic", "partition", "offset", "timestamp"]
DECODED_COLUMNS = [*RECORD_META, "text", "date", "chat_id", "sender", "is_hebrew"]
QUARANTINE_COLUMNS = [*RECORD_META, "value", "reason"]


def classify_records(records: DataFrame) -> DataFrame:
    """Records with their decoded fields and ``reason`` (null when accepted).

    All checks are plain expressions in one projection, so whole-stage code
    generation evaluates the payload parse and each field's type once per
    record. The result passes through a one-row ``inline``: filters on
    ``reason`` then stay above it instead of being pushed down and inlined,
    which would evaluate the whole classification a second time.
    """
    parsed = records.select(*RECORD_META, "value", payload_map(F.col("value")).alias("_fields"))
    fields = F.col("_fields")
    text = text_field(fields.getItem("text"))
    flag = flag_field(fields.getItem("is_hebrew"))
    numbers = {name: number_field(fields.getItem(name)) for name in NUMERIC_FIELDS}
    decoded = F.struct(
        reject_reason(fields, text, flag, list(numbers.values())).alias("reason"),
        text["value"].alias("text"),
        *[numbers[name]["value"].alias(name) for name in NUMERIC_FIELDS],
        flag["value"].alias("is_hebrew"),
    )
    typed = parsed.select(*RECORD_META, "value", decoded.alias("_d"))
    return typed.select(*RECORD_META, "value", F.inline(F.array("_d")))


def decode_messages(records: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted records as typed messages; every input row is kept or rejected once.

    With ``strict`` a rejected record fails the job, naming its position and
    reason, instead of being left to the quarantine.
    """
    classified = classify_records(records)
    if strict:
        failure = F.raise_error(F.concat(
            F.lit("rejected queue record "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
            F.lit("@"), F.col("offset").cast("string"), F.lit(": "), F.col("reason")))
        classified = classified.filter(F.when(F.col("reason").isNotNull(), failure).isNull())
    return classified.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Rejected records with their payload unchanged and one reason each."""
    return classify_records(records).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def record_outcome(classified: DataFrame) -> F.Column:
    """``accepted`` or the rejection reason of a classified record."""
    return F.coalesce(classified["reason"], F.lit(ACCEPTED))


def ingest_quality_daily(records: DataFrame) -> DataFrame:
    """Per UTC day of the record timestamp: records by decode outcome.

    Callers pass distinct records, so a replayed record counts once.
    """
    classified = classify_records(records)
    return (classified.groupBy(utc_day(F.col("timestamp")).alias("day"),
                               record_outcome(classified).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records")))
