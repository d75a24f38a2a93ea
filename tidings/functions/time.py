"""Time expressions: epoch milliseconds, tumbling windows and UTC days.

All of them are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a digest window: two minutes, in milliseconds.
WINDOW_MS = 120_000

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch, truncated."""
    return F.unix_millis(ts)


def window_start(ms: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def arrival_window(ts: Column, size_ms: int = WINDOW_MS) -> Column:
    """Window start, in epoch ms, of a timestamp's tumbling window."""
    return window_start(epoch_ms(ts), size_ms)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / MILLIS_PER_DAY).cast("int"))


def event_time(date_ms: Column) -> Column:
    """The instant ``date_ms`` milliseconds after the epoch, uncorrected."""
    return F.timestamp_millis(date_ms)


def time_block(ts: Column, block_us: int) -> Column:
    """Index of the fixed-length block of time holding ``ts``.

    Ordered analytics over a hot key work block by block, so that no single
    task ever holds all rows of one key.
    """
    # Never null (a null time falls in block 0), so joins on the block infer
    # no extra filters and every use of the same rows plans identically.
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(block_us)).cast("long"), F.lit(0).cast("long"))
