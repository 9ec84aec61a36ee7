"""Leaderboards over normalized events: all-time totals, windowed totals and top-k.

Counts use partial aggregation, so a hot content item adds one partial row per input
partition to the shuffle. Top-k uses ``orderBy().limit()``, which Spark runs as a per-task
top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsewire.sources.logs import ARRIVAL_ORDER


def content_totals(events: DataFrame) -> DataFrame:
    """Per content id: ``total`` events (every type weighs 1) and ``last_ts``, the epoch
    seconds of the event that arrived last by (timestamp, partition, offset), which need
    not be the newest event."""
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (events.groupBy("content_id")
            .agg(F.count(F.lit(1)).alias("total"), F.max_by("ts_epoch", arrival).alias("last_ts")))


def top_k(totals: DataFrame, k: int = 10, extra: list | None = None) -> DataFrame:
    """The k largest totals, ties by content id in binary order, ranked from 1."""
    order = [F.col("total").desc(), F.col("content_id").asc()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "content_id", "total", *(extra or []))


def window_totals(events: DataFrame, size_seconds: int = 600, slide_seconds: int | None = None,
                  time_col: str = "ts_epoch") -> DataFrame:
    """Events per content id per half-open window aligned to the epoch.

    With ``slide_seconds`` the windows overlap and each event counts in size/slide windows.
    """
    ts = F.timestamp_seconds(F.col(time_col))
    w = (F.window(ts, f"{size_seconds} seconds") if slide_seconds is None
         else F.window(ts, f"{size_seconds} seconds", f"{slide_seconds} seconds"))
    return (events.groupBy(w.alias("w"), "content_id").agg(F.count(F.lit(1)).alias("total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "content_id", "total"))


def top_k_per_window(window_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k content ids within each window; a window's rows are the items active in it."""
    w = Window.partitionBy("window_start").orderBy(F.col("total").desc(), F.col("content_id").asc())
    return (window_counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", "rank", "content_id", "total"))


def heavy_hitters(totals: DataFrame, share: float = 0.01) -> DataFrame:
    """Content ids with at least ``share`` of all events, with their counts.

    Counts come from the exact partial-aggregated totals, which are within any error
    bound; the grand total is one scalar computed from the (catalogue-sized) totals.
    """
    n = totals.agg(F.sum("total")).first()[0] or 0
    return (totals.where(F.col("total") >= F.lit(share * n))
            .select("content_id", F.col("total").alias("est_total")))
