"""Routing by the upstream language flag.

The flag alone decides the route; the script of the text plays no part. A
null flag belongs to no route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEBREW = "hebrew"
ARABIC = "arabic"


def filter_hebrew(messages: DataFrame, flag: str = "is_hebrew") -> DataFrame:
    """Messages for the Hebrew summary: flag true."""
    return messages.filter(F.col(flag))


def filter_arabic(messages: DataFrame, flag: str = "is_hebrew") -> DataFrame:
    """Messages for the Arabic summary: every message whose flag is false."""
    return messages.filter(~F.col(flag))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Rows that are messages at all: both text and flag present."""
    return messages.filter(F.col("text").isNotNull() & F.col("is_hebrew").isNotNull())


def route_name(flag: F.Column) -> F.Column:
    """Lower-case route name of a flag; null for a null flag."""
    return F.when(flag, F.lit(HEBREW)).when(~flag, F.lit(ARABIC))


def route_and_merge(messages: DataFrame, flag: str = "is_hebrew") -> DataFrame:
    """Both routes from one scan: the route is a column, not a second pass.

    Equal to the union of :func:`filter_hebrew` and :func:`filter_arabic`,
    but the table is read once and no union is needed.
    """
    return (messages.filter(F.col(flag).isNotNull())
            .select("seq", route_name(F.col(flag)).alias("route")))
