"""Users' histories: sessions, weekly retention and the most users active at once.

One busy user, or one popular item, may hold much of the table, so nobody's events are sorted in one
task. Events are combined within slices of time first. What must be known of earlier slices is one
row for each slice, and the number of slices depends on the time covered, not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.functions.times import utc_date

SECOND = 1_000_000  # microseconds


def _slice(micros: Column, length: int) -> Column:
    """Start of the slice of time that holds an instant."""
    return micros - F.pmod(micros, F.lit(length))


def user_sessions(events: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Split each user's events wherever the next one comes more than ``gap_seconds`` later.

    Events of one slice as long as the gap always belong together, so only slices are put in order.
    Rows without a user or a time are left out."""
    gap = gap_seconds * SECOND
    at = F.unix_micros("event_ts")
    parts = (events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
             .groupBy("user_id", _slice(at, gap).alias("slice"), "content_id")
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events"),
                  F.sum("duration_ms").alias("ms")))
    slices = parts.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slice")
    goes_on = F.coalesce(F.col("first") - F.lag("last").over(in_order) <= gap, F.lit(False))
    starts = (slices.withColumn("start", F.when(~goes_on, F.col("first")))
              .select("user_id", "slice", F.last("start", ignorenulls=True).over(in_order).alias("start")))
    return (parts.join(starts, ["user_id", "slice"]).groupBy("user_id", "start")
            .agg(F.max("last").alias("end"), F.sum("events").alias("events"),
                 F.count_distinct("content_id").alias("contents"), (F.sum("ms") / F.lit(1000.0)).alias("seconds"))
            .select("user_id", F.timestamp_micros("start").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"), "events", "contents", "seconds"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first active in a week (from Monday, UTC), how many are active in each later one."""
    weeks = (events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
             .select("user_id", F.trunc(utc_date(F.col("event_ts")), "week").alias("week")).distinct())
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_users", size)
            .select("cohort_week", "weeks_later", "cohort_users", "users",
                    (F.col("users") / F.col("cohort_users")).alias("retention")))


def with_earlier(rows: DataFrame, keys: list[str], at: str, combine, value: str, name: str, slice_length: int) -> DataFrame:
    """Add ``name``: ``combine`` (a sum or maximum) of ``value`` over the rows of the same ``keys`` before each row.

    ``at`` orders the rows, in microseconds, and must differ within a key. Two columns result: ``name``
    over earlier slices and ``name``_here within the row's own; either is null if there is nothing."""
    sliced = rows.withColumn("_slice", _slice(F.col(at), slice_length))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy(*keys, "_slice").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(*keys, "_slice").agg(combine(value).alias("_own"))
               .select(*keys, "_slice", combine("_own").over(before).alias(name)))
    return (sliced.join(carried, [*keys, "_slice"]).withColumn(f"{name}_here", combine(value).over(here))
            .drop("_slice"))


def peak_concurrent_users(events: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """The most users active at one instant, per item and (null ``content_id``) for the whole service.

    An event with a positive duration says that its user was active for that long up to the event. A
    user's overlapping spans are cut so that none overlaps the ones before it; then each start adds a
    user and each end takes one away. Rows without a user, time or positive duration are left out."""
    end = F.unix_micros("event_ts")
    item, service = (F.struct(F.lit(whole).alias("whole"), key.alias("content_id"))
                     for whole, key in [(False, F.col("content_id")), (True, F.lit(""))])
    spans = (events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & (F.col("duration_ms") > 0))
             .select("user_id", end.alias("end"), (end - F.col("duration_ms").cast("bigint") * 1000).alias("start"),
                     F.explode(F.when(F.col("content_id").isNull(), F.array(service)).otherwise(F.array(item, service))).alias("of"))
             .groupBy("of.whole", "of.content_id", "user_id", "start").agg(F.max("end").alias("end")))
    length = slice_seconds * SECOND
    known = with_earlier(spans, ["whole", "content_id", "user_id"], "start", F.max, "end", "covered", length)
    own = known.withColumn("start", F.greatest("start", "covered", "covered_here")).where("start < end")
    steps = (own.select("whole", "content_id", F.explode(F.array(*[
        F.struct(F.col(edge).alias("at"), F.lit(step).alias("step")) for edge, step in [("start", 1), ("end", -1)]])).alias("s"))
        .groupBy("whole", "content_id", "s.at").agg(F.sum("s.step").alias("step")).where("step <> 0"))
    counted = with_earlier(steps, ["whole", "content_id"], "at", F.sum, "step", "active", length)
    active = F.coalesce("active", F.lit(0)) + F.coalesce("active_here", F.lit(0)) + F.col("step")
    top = counted.groupBy("whole", "content_id").agg(F.max(F.struct(active.alias("users"), (-F.col("at")).alias("since"))).alias("top"))
    return top.select(F.when(~F.col("whole"), F.col("content_id")).alias("content_id"),
                      F.col("top.users").alias("peak_users"), F.timestamp_micros(-F.col("top.since")).alias("peak_start"))
