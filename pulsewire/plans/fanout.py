"""Jobs of the fan-out: the events topic read as the fan-out reads it.

The fan-out normalizes every envelope shape into flat events, keeps an all-time count and
last-seen time per content item, and posts one JSON message per event. These jobs give
the same results in batch over the stored topic; ``pulsewire.streaming`` runs them live.

``now`` (the processing instant, used for events whose time cannot be read) defaults to
the arrival time of the last record, so a replay of a stored topic is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.operators import leaderboard, lateness
from pulsewire.operators.changes import content_snapshot
from pulsewire.operators.envelopes import NORMALIZED_COLUMNS, envelope_shapes, normalize_envelopes, outbound_payload
from pulsewire.plans.common import resolve_now
from pulsewire.session import prepare
from pulsewire.sources.logs import distinct_records, read_log


def normalized_events(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Normalized events with their arrival timestamp and parsed event time kept."""
    prepare(spark)
    log = read_log(spark, folder, "event_log")
    return normalize_envelopes(log, resolve_now(now, log, "timestamp"))


def normalize_event_envelopes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Every usable record of the events topic as one flat event with epoch and engagement seconds."""
    return normalized_events(spark, folder, now).select(*NORMALIZED_COLUMNS)


def outbound_payloads(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The JSON message the fan-out posts for each usable event."""
    ev = normalized_events(spark, folder, now)
    return ev.select("partition", "offset", outbound_payload(ev).alias("payload"))


def fanout_scores(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """All-time event count and last-seen epoch per content item."""
    return leaderboard.content_totals(normalized_events(spark, folder, now))


def top_content(spark: SparkSession, folder: str, now=None, k: int = 10) -> DataFrame:
    """The k content items with the most events."""
    return leaderboard.top_k(fanout_scores(spark, folder, now), k)


def top_content_enriched(spark: SparkSession, folder: str, now=None, k: int = 10) -> DataFrame:
    """Top k items with their current title and type from the catalogue changelog."""
    top = top_content(spark, folder, now, k)
    snap = content_snapshot(read_log(spark, folder, "content_log")).select(
        F.col("id").alias("_id"), "title", "content_type")
    # The top list has k rows: it filters the catalogue through a broadcast semi-join, and
    # the k surviving catalogue rows are joined back.
    ids = top.select(F.col("content_id").alias("_tid"))
    snap = snap.join(F.broadcast(ids), snap["_id"] == ids["_tid"], "left_semi")
    joined = top.join(snap, top["content_id"] == snap["_id"], "left")
    return joined.select("rank", "content_id", "total", "title", "content_type")


def rolling_content_totals(spark: SparkSession, folder: str, now=None, size_seconds: int = 600) -> DataFrame:
    """Events per content item per ten-minute tumbling window of event time."""
    return leaderboard.window_totals(normalized_events(spark, folder, now), size_seconds)


def sliding_content_totals(spark: SparkSession, folder: str, now=None, size_seconds: int = 600,
                           slide_seconds: int = 60) -> DataFrame:
    """Events per content item in ten-minute windows advancing every minute."""
    return leaderboard.window_totals(normalized_events(spark, folder, now), size_seconds, slide_seconds)


def top_content_per_window(spark: SparkSession, folder: str, now=None, k: int = 10) -> DataFrame:
    """Top k items within each ten-minute window."""
    return leaderboard.top_k_per_window(rolling_content_totals(spark, folder, now), k)


def approx_top_content(spark: SparkSession, folder: str, now=None, share: float = 0.01) -> DataFrame:
    """Content items holding at least one percent of all usable events."""
    return leaderboard.heavy_hitters(fanout_scores(spark, folder, now), share)


def envelope_shape_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the events topic per envelope shape."""
    prepare(spark)
    log = read_log(spark, folder, "event_log")
    shapes = distinct_records(envelope_shapes(log))
    return shapes.groupBy("shape").agg(F.count(F.lit(1)).alias("records"))


def duplicate_event_records(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Event ids delivered in two or more records, with how many content ids they name."""
    ev = normalized_events(spark, folder, now).where(F.col("id").isNotNull())
    return (ev.groupBy("id").agg(F.count(F.lit(1)).alias("records"),
                                 F.count_distinct("content_id").alias("contents"))
            .where(F.col("records") >= 2))


def dedup_events(spark: SparkSession, folder: str, now=None, ttl_seconds: int = 1200) -> DataFrame:
    """Normalized events without ids repeated within the time-to-live."""
    ev = normalized_events(spark, folder, now)
    return lateness.dedup_within_ttl(ev, ttl_seconds).select(*NORMALIZED_COLUMNS)


def late_event_report(spark: SparkSession, folder: str, now=None, delay_seconds: int = 5) -> DataFrame:
    """Events that arrive behind a five-second event-time watermark, and by how much."""
    ev = normalized_events(spark, folder, now).select("timestamp", "partition", "offset", "id", "event_time")
    late = lateness.late_rows(ev, "event_time", delay_seconds)
    lateness_s = (F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return late.select("partition", "offset", "id", "event_time", "watermark", lateness_s.alias("lateness_seconds"))


def arrival_lag_quantiles(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Per arrival day, the distribution of arrival minus event time, to size watermarks."""
    return lateness.lag_quantiles(normalized_events(spark, folder, now))
