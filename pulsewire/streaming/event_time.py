"""The live event-time join: events wait until both topics have moved past their time.

Records arrive in the order of (timestamp, topic, partition, offset). The watermark of a topic is the
greatest event time that has arrived, less a delay. An event is *released* by the first record after
which both watermarks are at or above its time, and takes the catalogue item that is valid at its
time among those that had arrived by then. Hence two axes: what was valid when the event happened,
and what was known when it was released.

Both questions are searches for the last of some sorted rows before a given one, which
``last_before`` answers for whole batches. What has to outlive a micro-batch is stored under its
number: the events that still wait, the catalogue items, and for each partition of a topic how far it
was read. A batch starts from what the one before it stored, so a replayed one gives the same again,
and it does not matter where the input is cut.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions.metrics import ENRICHED_COLUMNS, with_metrics
from pulsewire.functions.times import utc_text
from pulsewire.operators.changes import catalogue_items, latest_by_key
from pulsewire.operators.enrich import DIMENSION_COLUMNS, last_before
from pulsewire.operators.envelopes import normalize_envelopes
from pulsewire.operators.lateness import running_max_before

ARRIVAL = "struct<us: bigint, topic: string, partition: int, offset: bigint>"
WAITING = ("id bigint, content_id string, user_id string, event_type string, device string, duration_ms double, "
           f"event_time timestamp, timestamp timestamp, partition int, offset bigint, arrival {ARRIVAL}")
ITEMS = (f"key_id string, effective timestamp, offset bigint, is_delete boolean, content_type string, length_seconds int, "
         f"arrival {ARRIVAL}")
PROGRESS = "is_event boolean, topic string, partition int, offset bigint, newest bigint"
LAST = (1 << 63) - 1


def _arrival() -> Column:
    return F.struct(F.unix_micros("timestamp").alias("us"), "topic", "partition", "offset")


class EventTimeJoin:
    """State and results of the join, below ``path``; ``write_batch`` is called for each micro-batch."""

    def __init__(self, path: str, delay_seconds: int = 5):
        self.path, self.delay = path, delay_seconds * 1_000_000

    def _keep(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.path}/{name}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _kept(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/{name}/batch_id={batch_id}")

    def _items(self, spark: SparkSession, upto: int) -> DataFrame:
        """All catalogue items that arrived in batches up to ``upto``."""
        if upto < 0:
            return spark.createDataFrame([], ITEMS)
        return spark.read.schema(f"{ITEMS}, batch_id int").parquet(f"{self.path}/items").where(F.col("batch_id") <= upto).drop("batch_id")

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """Take the records of both topics (``is_event`` tells them apart), release events and store them joined."""
        spark = records.sparkSession
        before = self._kept(spark, "progress", PROGRESS, batch_id - 1)
        # Offsets ascend in a partition: what is not above the last one read is a copy.
        read = before.select("is_event", "topic", "partition", F.col("offset").alias("read"))
        records = (records.join(F.broadcast(read), ["is_event", "topic", "partition"], "left")
                   .where(F.col("read").isNull() | (F.col("offset") > F.col("read"))).drop("read"))
        records = self._keep(records, "arrived", batch_id)
        events = (normalize_envelopes(records.where("is_event"), 0, keep_topic=True)
                  .where("id is not null and event_time is not null").withColumn("arrival", _arrival()))
        events = self._keep(events.select(*spark.createDataFrame([], WAITING).columns), "events", batch_id)
        items = catalogue_items(records.where("not is_event")).where("effective is not null").withColumn("arrival", _arrival())
        items = self._keep(items.select(*spark.createDataFrame([], ITEMS).columns), "items", batch_id)

        marks = events.select("arrival.*", F.unix_micros("event_time").alias("event"), F.lit(None).cast("bigint").alias("version"))
        marks = marks.unionByName(items.select("arrival.*", F.lit(None).cast("bigint").alias("event"), F.when(
            ~F.col("is_delete"), F.unix_micros("effective")).alias("version")))
        newest = {r.is_event: r.newest for r in before.groupBy("is_event").agg(F.max("newest").alias("newest")).collect()}
        waiting = self._kept(spark, "waiting", WAITING, batch_id - 1).unionByName(events)
        timed = self._release_times(waiting, marks, newest)
        timed = self._keep(timed, "timed", batch_id)
        self._keep(timed.where("release is null").drop("release"), "waiting", batch_id)
        self._keep(self._joined(timed.where("release is not null"), self._items(spark, batch_id)), "results", batch_id)

        seen = records.select("is_event", "topic", "partition", "offset", F.lit(None).cast("bigint").alias("newest"))
        for is_event, column in [(True, "event"), (False, "version")]:
            seen = seen.unionByName(marks.where(F.col(column).isNotNull()).select(
                F.lit(is_event).alias("is_event"), "topic", "partition", "offset", F.col(column).alias("newest")))
        self._keep(before.unionByName(seen).groupBy("is_event", "topic", "partition")
                   .agg(F.max("offset").alias("offset"), F.max("newest").alias("newest")), "progress", batch_id)

    def _release_times(self, waiting: DataFrame, marks: DataFrame, newest: dict[bool, int | None]) -> DataFrame:
        """Add ``release``, the arrival of the record that releases each event, or null."""
        order = ["us", "topic", "partition", "offset"]
        for column, is_event in [("event", True), ("version", False)]:
            marks = running_max_before(marks, order, column, f"{column}_before")
            marks = marks.withColumn(f"{column}_upto", F.greatest(column, f"{column}_before", F.lit(newest.get(is_event)).cast("bigint")))
        both = F.col("event_upto").isNotNull() & F.col("version_upto").isNotNull()
        steps = (marks.where(both).withColumn("mark", F.least("event_upto", "version_upto") - self.delay)
                 .groupBy("mark").agg(F.min(F.struct(*order)).alias("_item")))
        # The lowest mark at or above a time is the last one before it when both count downwards.
        found = last_before(waiting.select("*", F.lit("").alias("_all"), (-F.unix_micros("event_time")).alias("_t"), F.lit(LAST).alias("_o")),
                            steps.select(F.lit("").alias("_key"), (-F.col("mark")).alias("_t"), F.lit(0).cast("bigint").alias("_o"), "_item"), "_all")
        release = F.when(F.col("_item").isNotNull(), F.greatest("arrival", F.col("_item").cast(ARRIVAL)))
        return found.select(*waiting.columns, release.alias("release"))

    def _joined(self, released: DataFrame, items: DataFrame) -> DataFrame:
        """Released events with the item valid at their time among those that had arrived; all of them without a ``release``.

        Where the item found arrived too late, the search goes on before it. Such items arrived in the batch of
        the release, so there are few rounds."""
        sorted_items = items.select(F.col("key_id").alias("_key"), F.unix_micros("effective").alias("_t"), F.col("offset").alias("_o"),
                                    F.struct("arrival", "is_delete", F.unix_micros("effective").alias("t"), "offset",
                                             *DIMENSION_COLUMNS).alias("_item"))
        open_events = released.withColumn("_t", F.unix_micros("event_time")).withColumn("_o", F.lit(LAST))
        done = None
        for _ in count():
            found = last_before(open_events, sorted_items.where("_key is not null"), "content_id").checkpoint(eager=True)
            late = F.coalesce(F.col("_item.arrival") > F.col("release"), F.lit(False))
            settled = found.where(~late)
            done = settled if done is None else done.unionByName(settled)
            open_events = (found.where(late).withColumn("_t", F.col("_item.t")).withColumn("_o", F.col("_item.offset")).drop("_item"))
            if open_events.isEmpty():
                break
        live = F.when(~F.col("_item.is_delete"), F.col("_item"))
        rows = done.select(*released.columns, *[live[c].alias(c) for c in DIMENSION_COLUMNS]).withColumnRenamed("event_time", "event_ts")
        return (with_metrics(rows, keep=("timestamp", "partition", "offset"))
                .withColumn("event_ts", utc_text(F.col("event_ts"), "yyyy-MM-dd HH:mm:ss.SSS")))

    def read(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """The joined row of each id, from its latest event. ``ended``: no more input comes, so waiting events count too."""
        rows = spark.read.parquet(f"{self.path}/results")
        if ended:
            last = rows.sparkSession.read.parquet(f"{self.path}/progress").agg(F.max("batch_id")).first()[0]
            waiting = self._kept(spark, "waiting", WAITING, last)
            rest = self._joined(waiting.withColumn("release", F.lit(None).cast(ARRIVAL)), self._items(spark, last))
            rows = rows.drop("batch_id").unionByName(rest)
        return latest_by_key(rows.withColumn("is_delete", F.lit(False)), "id", ["timestamp", "partition", "offset"], ENRICHED_COLUMNS)
