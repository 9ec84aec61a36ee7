"""Jobs over users' histories in the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewire.operators import activity, payload_fields
from pulsewire.sources.tables import read_table


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of continuous activity: length, events, items and seconds consumed."""
    return activity.user_sessions(read_table(spark, folder, "engagement_events"))


def weekly_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first active in a week, how many come back in each later week."""
    return activity.weekly_retention(read_table(spark, folder, "engagement_events"))


def peak_concurrent_users(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity report: the most users active at once, per item and for the service, and since when."""
    return activity.peak_concurrent_users(read_table(spark, folder, "engagement_events"))


def profile_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The fields inside event payloads, their JSON types and when they were in use."""
    return payload_fields.profile_fields(read_table(spark, folder, "engagement_events"), "raw_payload", "event_ts")
