"""Event-time parsing, window bounds as text, and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional fraction and optional Z or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Stored window bounds as text: milliseconds and a literal Z (session time zone is UTC).
WINDOW_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Event timestamps written by producers: whole seconds, no zone.
EVENT_TEXT = "yyyy-MM-dd'T'HH:mm:ss"


def event_time(ts: Column) -> Column:
    """Event time from the payload's timestamp text; anything but ISO-8601 gives NULL.

    Text without an offset is read as UTC (the session time zone).
    """
    return F.when(ts.rlike(ISO_DATETIME), ts.try_cast("timestamp"))


def window_text(ts: Column) -> Column:
    """A window bound as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return F.date_format(ts, WINDOW_TEXT)


def event_text(ts: Column) -> Column:
    """An instant as whole-second ISO text without a zone."""
    return F.date_format(ts, EVENT_TEXT)


def bucket_start(ts: Column, width_s) -> Column:
    """Start of the epoch-aligned bucket of ``width_s`` seconds holding ``ts``.

    ``width_s`` may be an int or a Column (for a width chosen from the data).
    """
    micros = F.unix_micros(ts)
    width = (F.lit(width_s) if not isinstance(width_s, Column) else width_s).cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def auto_width(lo: Column, hi: Column, widths, max_buckets: int) -> Column:
    """The smallest width in ``widths`` that splits [lo, hi] into at most ``max_buckets``.

    Falls back to the largest width when none does.
    """
    span = (F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(1_000_000.0)
    choice = F.lit(widths[-1])
    for w in reversed(widths):
        choice = F.when(span / F.lit(float(w)) <= F.lit(float(max_buckets)), F.lit(w)).otherwise(choice)
    return choice.cast("int")
