"""Arrival-order analysis: event-time watermarks, lateness, lag and deduplication.

A watermark before a record is the greatest event time among all records that arrived
earlier, minus a delay. ``running_max_before`` computes that prefix maximum over the whole
log without sending it through one task: the arrival order is cut into balanced ranges at
sampled quantiles, each range's maximum is computed in parallel, the maxima of earlier
ranges are folded on the driver (one value per range), and a running window inside each
range finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsewire.operators.enrich import SLICE_ROWS, last_before
from pulsewire.session import work_root


def _range_index(t, bounds: list[int]):
    """Index of the range holding ``t`` given sorted inner bounds (0 .. len(bounds))."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= t))


def running_max_before(df: DataFrame, order: list, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` (a long) over all rows strictly before each row
    in ``order``; null for the first row. The first column of ``order`` must be a long.

    The input is checkpointed once (to the shared checkpoint folder) so that the three
    passes read the same rows without recomputing the upstream parse.
    """
    spark = df.sparkSession
    work_root(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    base = df.checkpoint(eager=True)
    lead = order[0]
    probs = [i / ranges for i in range(1, ranges)]
    qs = base.approxQuantile(lead, probs, 0.001) if probs else []
    bounds = sorted({int(q) for q in qs if q is not None})
    ranged = base.withColumn("_range", _range_index(F.col(lead), bounds))
    maxima = {r["_range"]: r["m"] for r in ranged.groupBy("_range").agg(F.max(value).alias("m")).collect()}
    carry, best = [], None
    for i in range(len(bounds) + 1):
        carry.append(best)
        m = maxima.get(i)
        if m is not None and (best is None or m > best):
            best = m
    carry_col = F.element_at(F.array(*[F.lit(c).cast("bigint") for c in carry]), F.col("_range") + 1)
    w = (Window.partitionBy("_range").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.max(value).over(w)
    return ranged.withColumn(out, F.greatest(inside, carry_col)).drop("_range")


def late_rows(rows: DataFrame, time_col: str, delay_seconds: int = 5) -> DataFrame:
    """Rows whose event time is below the watermark in force when they arrived.

    ``rows`` has ``timestamp``, ``partition``, ``offset`` and the instant ``time_col``.
    Adds ``watermark``; keeps only late rows.
    """
    prepared = (rows.where(F.col(time_col).isNotNull())
                .withColumn("_arrival_us", F.unix_micros("timestamp"))
                .withColumn("_t_us", F.unix_micros(time_col)))
    with_max = running_max_before(prepared, ["_arrival_us", "partition", "offset"], "_t_us", "_max_before")
    wm_us = F.col("_max_before") - F.lit(delay_seconds * 1_000_000)
    return (with_max.where(F.col("_max_before").isNotNull() & (F.col("_t_us") < wm_us))
            .withColumn("watermark", F.timestamp_micros(wm_us))
            .drop("_arrival_us", "_t_us", "_max_before"))


def lag_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: exact row count and approximate 50/90/99th lag percentiles,
    lag being arrival minus event time in seconds."""
    from pulsewire.functions.times import utc_date
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (rows.where(F.col("event_time").isNotNull())
            .groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("day", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _chain(arrivals: DataFrame, ttl_us: int, slice_rows: int) -> DataFrame:
    """Of each ``_key``'s instants ``_us``: the first, the next one more than ``ttl_us`` later, the next after that, and so on.

    Every instant points to the one that would follow it in such a chain. The chain is then followed from
    the first by doubling: after k rounds 2**k members are known and pointers lead 2**k members on."""
    # Counting downwards, the next instant after a time is the last one before it.
    after = last_before(arrivals.select("_key", "_us", (-F.col("_us") - ttl_us - 1).alias("_t"), F.lit((1 << 63) - 1).alias("_o")),
                        arrivals.select("_key", (-F.col("_us")).alias("_t"), F.lit(0).cast("bigint").alias("_o"),
                                        F.struct("_us").alias("_item")), "_key", slice_rows)
    jumps = after.select("_key", "_us", F.col("_item._us").alias("_next")).where("_next is not null").checkpoint(eager=True)
    known = arrivals.groupBy("_key").agg(F.min("_us").alias("_us"))
    while not jumps.isEmpty():
        known = known.unionByName(known.join(jumps, ["_key", "_us"]).select("_key", F.col("_next").alias("_us"))).checkpoint(eager=True)
        further = jumps.select("_key", F.col("_us").alias("_next"), F.col("_next").alias("_later"))
        jumps = jumps.join(further, ["_key", "_next"]).select("_key", "_us", F.col("_later").alias("_next")).checkpoint(eager=True)
    return known


def dedup_within_ttl(rows: DataFrame, ttl_seconds: int = 1200, key: str = "id", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Drop a row when a kept row with the same key arrived at most ``ttl_seconds`` earlier.

    Rows with a null key are all kept. Of the rows of a key at one instant only the first by
    (partition, offset) can be kept; which instants are is settled for all keys at once, and a key
    with very many rows is spread over tasks.
    """
    work_root(rows.sparkSession)
    keyed = rows.where(F.col(key).isNotNull())
    firsts = (keyed.groupBy(F.col(key).alias("_key"), F.unix_micros("timestamp").alias("_us"))
              .agg(F.min(F.struct("partition", "offset")).alias("_first")).checkpoint(eager=True))
    repeated = firsts.groupBy("_key").count().where("count > 1").select("_key")
    chosen = _chain(firsts.join(repeated, "_key", "left_semi").select("_key", "_us").checkpoint(eager=True), ttl_seconds * 1_000_000, slice_rows)
    dropped = (firsts.join(repeated, "_key", "left_semi").join(chosen, ["_key", "_us"], "left_anti")
               .select("_key", "_us"))
    kept = firsts.join(dropped, ["_key", "_us"], "left_anti").select("_first.*")
    return keyed.join(kept, ["partition", "offset"], "left_semi").select(*rows.columns).unionByName(rows.where(F.col(key).isNull()))
