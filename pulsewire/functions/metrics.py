"""The two engagement metrics derived for every event.

``engagement_seconds`` is the played duration in seconds and ``engagement_pct`` the
fraction of the content consumed (a ratio, not a percentage, and not capped at 1). Both are
rounded half up to two places; the fraction divides the unrounded seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(duration_ms: Column) -> Column:
    return duration_ms.cast("double") / F.lit(1000.0)


def engagement_seconds(duration_ms: Column) -> Column:
    """Milliseconds to seconds, two decimals; null stays null."""
    return F.round(_seconds(duration_ms), 2)


def engagement_pct(duration_ms: Column, length_seconds: Column) -> Column:
    """Fraction of the content consumed; null for a null input or a zero length."""
    return F.when(length_seconds != 0,
                  F.round(_seconds(duration_ms) / length_seconds.cast("double"), 2))


# Output columns of an enriched event, in order.
ENRICHED_COLUMNS = ["id", "content_id", "user_id", "event_type", "event_ts", "device",
                    "engagement_seconds", "engagement_pct", "content_type", "length_seconds"]


def with_metrics(joined: DataFrame, duration: str = "duration_ms", length: str = "length_seconds",
                 keep: tuple = ()) -> DataFrame:
    """Project an event joined to its catalogue row onto the ten enriched columns (plus ``keep``)."""
    return joined.select(*keep,
        F.col("id").cast("bigint").alias("id"), "content_id", "user_id", "event_type", "event_ts", "device",
        engagement_seconds(F.col(duration)).alias("engagement_seconds"),
        engagement_pct(F.col(duration), F.col(length)).alias("engagement_pct"),
        "content_type", F.col(length).cast("int").alias("length_seconds"),
    )
