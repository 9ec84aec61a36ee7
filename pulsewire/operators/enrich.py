"""Enrichment: join each event to the catalogue and derive the engagement metrics.

Two joins exist. ``join_latest`` joins every event to one catalogue state (the current
catalogue, as a processing-time join sees it). ``join_as_of`` joins each event to the
catalogue version valid at its event time.

Both keep every event. The catalogue side is broadcast when its row count is proven
small, so the event side is never shuffled and a hot content item costs nothing extra.
Beyond that bound the joins shuffle. The as-of join then sorts events and versions together;
a hot item is cut into slices of time, each of which starts with the last version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.functions.metrics import with_metrics
from pulsewire.operators.changes import version_ranges
from pulsewire.operators.sizing import BROADCAST_MAX_ROWS, maybe_broadcast
from pulsewire.session import work_root

DIMENSION_COLUMNS = ["content_type", "length_seconds"]


def join_latest(events: DataFrame, catalogue: DataFrame, columns: list | None = None,
                event_key: str = "content_id", key: str = "id") -> DataFrame:
    """Left equi-join of events to one catalogue state on exact key text."""
    columns = columns or DIMENSION_COLUMNS
    dim = catalogue.select(F.col(key).alias("_dim_key"), *columns)
    dim, small = maybe_broadcast(dim)
    if small:
        return events.join(dim, events[event_key] == dim["_dim_key"], "left").drop("_dim_key")
    # Shuffle join: events without a key cannot match, so keep them out of the shuffle
    # instead of piling them into the one partition that null keys hash to.
    keyed = events.where(F.col(event_key).isNotNull())
    unkeyed = events.where(F.col(event_key).isNull())
    for c in columns:
        unkeyed = unkeyed.withColumn(c, F.lit(None).cast(catalogue.schema[c].dataType))
    joined = keyed.join(dim, keyed[event_key] == dim["_dim_key"], "left").drop("_dim_key")
    return joined.unionByName(unkeyed)


def enrich_latest(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The ten enriched columns from events and one catalogue state."""
    return with_metrics(join_latest(events, catalogue))


# Beyond so many versions of one item, looking at each of them costs more than sorting.
MOST_VERSIONS = 64
# Items with more events than this are cut into slices of time.
SLICE_ROWS = 1_000_000
SLICES = 256


def join_as_of(events: DataFrame, items: DataFrame, columns: list | None = None,
               event_key: str = "content_id", event_time: str = "event_ts", keep_item: bool = False,
               max_rows: int = BROADCAST_MAX_ROWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Left as-of join: each event takes the newest item of its key effective at or before
    its event time (ties by higher offset). An item that is a delete, or no item, gives
    null columns.

    ``items`` has ``key_id``, ``effective``, ``offset``, ``partition``, ``is_delete`` and the
    payload ``columns``; it is read once and checkpointed.
    """
    columns = columns or DIMENSION_COLUMNS
    work_root(events.sparkSession)
    items = (items.where(F.col("effective").isNotNull() & F.col("key_id").isNotNull())
             .select("key_id", "effective", "offset", "partition", "is_delete", *columns).checkpoint(eager=True))
    size = items.groupBy("key_id").count().agg(F.sum("count").alias("rows"), F.max("count").alias("most")).first()
    item = F.struct("is_delete", "offset", *columns)
    if (size["rows"] or 0) <= max_rows and (size["most"] or 0) <= MOST_VERSIONS:
        ranges = version_ranges(items).select(F.col("key_id").alias("_key"), F.col("valid_from").alias("_from"),
                                              F.col("valid_to").alias("_to"), item.alias("_item"))
        at = F.col(event_time)
        joined = events.join(F.broadcast(ranges), (events[event_key] == ranges["_key"]) & (ranges["_from"] <= at)
                             & (ranges["_to"].isNull() | (at < ranges["_to"])), "left")
    else:
        bounded = events.withColumn("_t", F.unix_micros(event_time)).withColumn("_o", F.lit((1 << 63) - 1))
        joined = last_before(bounded, items.select(F.col("key_id").alias("_key"), F.unix_micros("effective").alias("_t"),
                                                   F.col("offset").alias("_o"), item.alias("_item")), event_key, slice_rows)
    live = F.when(~F.col("_item.is_delete"), F.col("_item"))
    return joined.select(*events.columns, *[live[c].alias(c) for c in columns],
                         *([F.col("_item")] if keep_item else []))


def last_before(events: DataFrame, items: DataFrame, event_key: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add to each event ``_item``, that of the last row of ``items`` before it with the same key, or null.

    ``items`` has ``_key``, ``_item`` and the numbers ``_t`` and ``_o``, by which it is ordered; an event with
    the same two numbers comes before it. Events have ``_t`` and ``_o`` too; one without a key or a ``_t`` gets null.

    Events and items are sorted together by key and time. For a key with more than ``slice_rows`` events, quantiles
    of their times cut it into slices, and the last item before a slice is copied to its start."""
    inside = F.col(event_key).isNotNull() & F.col("_t").isNotNull()
    keyed = events.where(inside)
    hot = keyed.groupBy(F.col(event_key).alias("_key")).count().where(F.col("count") > slice_rows).select("_key")
    times = keyed.select(F.col(event_key).alias("_key"), "_t").join(F.broadcast(hot), "_key")  # hot keys are few: events / slice_rows
    edges = (times.groupBy("_key").agg(F.percentile_approx("_t", [k / SLICES for k in range(1, SLICES)], 10 * SLICES).alias("_edges"))
             .select("_key", F.array_distinct("_edges").alias("_edges")).checkpoint(eager=True))

    def sliced(rows, key):
        """Which slice of its key a row is in: the number of edges at or before its time."""
        cut = rows.join(F.broadcast(edges.withColumnRenamed("_key", "_hot")), F.col(key) == F.col("_hot"), "left").drop("_hot")
        passed = F.filter("_edges", lambda edge: edge <= F.col("_t"))
        return cut.withColumn("_slice", F.when(F.col("_edges").isNull(), 0).otherwise(F.size(passed))).drop("_edges")

    starts = edges.select("_key", F.posexplode("_edges").alias("_slice", "_t")).select(
        "_key", "_t", F.lit(-(1 << 63)).alias("_o"), (F.col("_slice") + 1).alias("_slice"), F.lit(None).cast(items.schema["_item"].dataType).alias("_item"))
    hot_items = items.join(F.broadcast(edges.select("_key")), "_key", "left_semi").withColumn("_slice", F.lit(None).cast("int"))
    upto = Window.partitionBy("_key").orderBy("_t", "_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (hot_items.select("_key", "_t", "_o", "_slice", "_item").unionByName(starts)
               .withColumn("_item", F.last("_item", ignorenulls=True).over(upto))
               .where(F.col("_slice").isNotNull() & F.col("_item").isNotNull()).select("_key", "_t", "_o", "_slice", "_item"))
    versions = sliced(items, "_key").select("_key", "_t", "_o", "_slice", "_item").unionByName(carried)

    own = F.struct(*events.columns)
    both = (sliced(keyed, event_key).select(F.col(event_key).alias("_key"), "_slice", "_t", "_o", F.lit(0).alias("_kind"), own.alias("_event"))
            .unionByName(versions.withColumn("_kind", F.lit(1)), allowMissingColumns=True))
    order = Window.partitionBy("_key", "_slice").orderBy("_t", "_o", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_item", F.last("_item", ignorenulls=True).over(order)).where(F.col("_kind") == 0)
    rest = events.where(~inside).withColumn("_item", F.lit(None).cast(items.schema["_item"].dataType))
    return found.select("_event.*", "_item").unionByName(rest)
