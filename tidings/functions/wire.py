"""The wire format: decoding queue payloads and encoding digest records.

A payload is accepted when it is UTF-8 text holding one JSON object in
standard syntax whose keys all belong to the closed five-field message schema.
Numbers are lenient: JSON numbers or strings holding a plain decimal number,
truncated toward zero, within the 64-bit range; absent or null numbers are 0.
The flag may be a boolean or the lower-case strings "true" and "false".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The closed set of keys a message payload may carry.
MESSAGE_FIELDS = ("text", "date", "chat_id", "sender", "is_hebrew")
NUMERIC_FIELDS = ("date", "chat_id", "sender")

# Rejection reasons, in the order they are tested; the first that applies wins.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"
NULL_FLAG = "null_flag"
NULL_TEXT = "null_text"
ACCEPTED = "accepted"

# A string holding a plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Keys of an encoded digest record, in output order.
RECORD_FIELDS = ("text", "date", "chat_id", "is_hebrew", "message_count")

_NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def payload_map(value: Column) -> Column:
    """Top-level fields of a payload as ``map<string, variant>``; null unless a JSON object.

    Invalid UTF-8, empty or null bytes, invalid JSON (single quotes included),
    duplicate keys and JSON values other than an object all give null.
    """
    text = value.cast("string")
    # The parser ignores what follows the first value. Inside an array, text after
    # the object is a syntax error or a second element, unless it closes the array
    # itself; only then is the payload parsed once more, as a member of an object.
    only = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    second = F.try_variant_get(only, "$[1]", "variant")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    complete = second.isNull() & (~text.rlike(r"\}[ \t\r\n]*\]") | member.isNotNull())
    # Only an object converts to a map, so the conversion also rejects
    # arrays, strings, numbers and the JSON null.
    as_map = F.try_variant_get(only, "$[0]", "map<string,variant>")
    return F.when(F.is_valid_utf8(text) & complete, as_map)


def _kind(field: Column) -> Column:
    return F.schema_of_variant(field)


def _is_json_null(field: Column) -> Column:
    return field.isNull() | (_kind(field) == "VOID")


def number_field(field: Column) -> Column:
    """``struct(ok, value)`` for a numeric field given as a variant (null when absent)."""
    kind = _kind(field)
    as_string = F.try_variant_get(field, "$", "string")
    digits = F.regexp_extract(as_string, r"^[+-]?([0-9]*)", 1)
    sign = F.when(as_string.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    from_string = F.when(digits == "", F.lit(0).cast("long")).otherwise(
        F.concat(sign, digits).try_cast("long"))
    is_number = kind.isin(*_NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
    value = (
        F.when(_is_json_null(field), F.lit(0).cast("long"))
        .when(is_number, F.try_variant_get(field, "$", "bigint"))
        .when((kind == "STRING") & as_string.rlike(PLAIN_DECIMAL), from_string)
    )
    return F.struct(value.isNotNull().alias("ok"), value.alias("value"))


def text_field(field: Column) -> Column:
    """``struct(ok, value)`` for the text field: a string or null; any other JSON type is bad."""
    kind = _kind(field)
    value = F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))
    ok = _is_json_null(field) | (kind == "STRING")
    return F.struct(ok.alias("ok"), value.alias("value"))


def flag_field(field: Column) -> Column:
    """``struct(ok, value)`` for the flag: a boolean, "true", "false" or null."""
    kind = _kind(field)
    as_string = F.try_variant_get(field, "$", "string")
    value = (
        F.when(kind == "BOOLEAN", F.try_variant_get(field, "$", "boolean"))
        .when((kind == "STRING") & (as_string == "true"), F.lit(True))
        .when((kind == "STRING") & (as_string == "false"), F.lit(False))
    )
    ok = _is_json_null(field) | value.isNotNull()
    return F.struct(ok.alias("ok"), value.alias("value"))


def unknown_keys(fields: Column) -> Column:
    """Keys of a payload map outside the closed message schema."""
    return F.array_except(F.map_keys(fields), F.array(*[F.lit(k) for k in MESSAGE_FIELDS]))


def reject_reason(fields: Column, text: Column, flag: Column, numbers: list[Column]) -> Column:
    """The first rejection reason that applies, or null when the payload is accepted.

    ``text``, ``flag`` and ``numbers`` are the ``struct(ok, value)`` columns of
    :func:`text_field`, :func:`flag_field` and :func:`number_field`.
    """
    bad = ~text["ok"] | ~flag["ok"]
    for number in numbers:
        bad = bad | ~number["ok"]
    return (
        F.when(fields.isNull(), F.lit(MALFORMED))
        .when(F.size(unknown_keys(fields)) > 0, F.lit(UNKNOWN_FIELD))
        .when(bad, F.lit(BAD_TYPE))
        .when(flag["value"].isNull(), F.lit(NULL_FLAG))
        .when(text["value"].isNull(), F.lit(NULL_TEXT))
    )


def encode_record(text: Column, date: Column, chat_id: Column, is_hebrew: Column,
                  message_count: Column) -> Column:
    """Compact JSON record with keys text, date, chat_id, is_hebrew, message_count.

    Null fields are written as ``null``, never dropped. Strings escape only the
    double quote, the backslash and control characters below U+0020.
    """
    record = F.struct(text.alias("text"), date.alias("date"), chat_id.alias("chat_id"),
                      is_hebrew.alias("is_hebrew"), message_count.alias("message_count"))
    return F.to_json(record, {"ignoreNullFields": "false"})
