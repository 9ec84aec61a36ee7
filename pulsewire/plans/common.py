"""Shared pieces of the named jobs: the processing instant and table access."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def instant_micros(now) -> int:
    """Microseconds since the epoch of ``now`` (aware datetime, naive UTC datetime, or epoch seconds)."""
    if isinstance(now, (int, float)):
        return int(now * 1_000_000)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    delta = now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def resolve_now(now, df: DataFrame, column: str) -> int:
    """The processing instant in microseconds.

    A job replaying stored input is 'now' when its input ends: unless ``now`` is given,
    it is the greatest ``column`` of ``df``, which keeps reruns repeatable.
    """
    if now is not None:
        return instant_micros(now)
    value = df.agg(F.max(F.unix_micros(column))).first()[0]
    return int(value) if value is not None else 0
