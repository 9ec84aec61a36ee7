"""ISO-8601 parsing and UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended form: 2026-03-25T10:11:12[.ffffff][Z|+hh:mm|+hhmm|+hh]; a space may replace the T.
_EXTENDED = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]{1,9})?)?"
             r"(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?$")
# Basic form: 20260325T101112[.ffffff][Z|+hhmm|+hh:mm|+hh].
_BASIC = (r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})?(\.[0-9]{1,9})?"
          r"(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?$")


# A trailing UTC offset: Z, +hh:mm, +hhmm or +hh.
_ZONE_TAIL = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_BASIC_HEAD = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})?"


def parse_iso8601(text: Column, basic: bool = True) -> Column:
    """Instant of an ISO-8601 date-time text; null for anything else.

    The offset is honoured and a text without one is read as UTC. ``basic`` also accepts
    the compact form without separators (``20260325T101112``). A pattern test guards a
    single cast, so the parse stays inside generated code.
    """
    extended = F.when(text.rlike(_EXTENDED), text)
    if basic:
        extended = extended.when(text.rlike(_BASIC), F.regexp_replace(text, _BASIC_HEAD, "$1-$2-$3T$4:$5:$6"))
    extended = F.regexp_replace(extended, r"(T[0-9]{2}:[0-9]{2}):?(?![0-9:])", "$1:00")  # seconds may be left out
    zoned = F.when(extended.rlike(_ZONE_TAIL), extended).otherwise(F.concat(extended, F.lit("Z")))
    return zoned.try_cast("timestamp")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, fraction cut."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """An instant written as UTC wall-clock text in ``pattern``."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def utc_iso_millis(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with milliseconds and a Z suffix."""
    return utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
