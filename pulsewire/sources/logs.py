"""Topic logs: raw records of a change-data-capture topic.

A record is ``(topic, partition, offset, timestamp, key, value)`` with key and value as
bytes, the shape a Kafka source gives. Stored logs are read in batch; the same schema feeds
a file stream, and a Kafka stream can be projected onto it with ``kafka_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.sources.tables import TABLE_SCHEMAS, table_path

LOG_SCHEMA = TABLE_SCHEMAS["event_log"]
RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of a stored topic log."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(folder, name))


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True, **options: str) -> DataFrame:
    """A live topic from its earliest record; a stream resumes where its checkpoint ends.

    Needs Spark's Kafka connector. ``options`` are those of the connector, without its prefix ``kafka.``."""
    reader = (spark.readStream if streaming else spark.read).format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
    for name, value in options.items():
        reader = reader.option(f"kafka.{name}", value)
    return kafka_records(reader.load())


def kafka_records(kafka_stream: DataFrame) -> DataFrame:
    """Project a Kafka source onto the log schema."""
    return kafka_stream.select("topic", "partition", "offset", "timestamp", "key", "value")


def distinct_records(df: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once: redelivered copies of a record are identical.

    Call it after projecting the decoded columns, so the shuffle carries only what the job
    needs rather than the raw record bytes. A stream is returned unchanged: streaming
    runners decode whole micro-batches, and drop what earlier ones had.
    """
    if df.isStreaming:
        return df
    return df.dropDuplicates(RECORD_ID)
