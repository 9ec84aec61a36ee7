"""Stored tables of the engagement service, read with fixed schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "content": ("id string, slug string, title string, content_type string, "
                "length_seconds int, publish_ts timestamp"),
    "engagement_events": ("id bigint, content_id string, user_id string, event_type string, "
                          "event_ts timestamp, duration_ms int, device string, raw_payload string"),
    "content_log": ("topic string, partition int, offset bigint, timestamp timestamp, "
                    "key binary, value binary"),
    "event_log": ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "key binary, value binary"),
    "content_staging": ("load_id bigint, submitted_at timestamp, id string, slug string, title string, "
                        "content_type string, length_seconds int, publish_ts timestamp"),
    "event_staging": ("load_id bigint, submitted_at timestamp, content_id string, user_id string, "
                      "event_type string, event_ts timestamp, duration_ms int, device string, "
                      "raw_payload string"),
}


def table_path(folder: str, name: str) -> str:
    """Location of a table: ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of a stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
