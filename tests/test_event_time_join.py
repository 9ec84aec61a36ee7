"""The live event-time join against a record-by-record scan, wherever its input is cut."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsewire.session import prepare
from pulsewire.sources.logs import read_log
from pulsewire.streaming.event_time import EventTimeJoin
from tests import bruteforce as bf

DELAY = dt.timedelta(seconds=5)


def scan(folder):
    """Take one record after another; release what both watermarks have passed."""
    events, topics = bf.normalize(folder, dt.datetime(2026, 4, 5, tzinfo=bf.UTC)), {}
    for name in ("event_log", "content_log"):
        topics[name] = bf.load(folder, name)[0]["topic"]
    records = [((r["timestamp"], topics["event_log"], *at), "event", r) for at, r in events.items()
               if r["id"] is not None and r["event_time"]]
    records += [((r["timestamp"], topics["content_log"], r["partition"], r["offset"]), "item",
                 (key, r["timestamp"] if gone else f["publish_ts"], r["offset"], gone, f))
                for key, r, gone, f in bf.catalogue_records(folder)]
    newest, items, waiting, rows = {}, {}, [], {}

    def release(event, arrival):
        seen = [x for x in items.get(event["content_id"], []) if x[1] <= event["event_time"]]
        last = max(seen, key=lambda x: (x[1], x[2])) if seen else None
        found = last[4] if last and not last[3] else None
        if event["id"] not in rows or arrival > rows[event["id"]][0]:
            length = found and found["length_seconds"]
            rows[event["id"]] = (arrival, (found and found["content_type"], length, *bf.metrics(event["duration_ms"], length)))

    for arrival, kind, r in sorted(records, key=lambda x: x[0]):
        if kind == "event":
            newest["event"] = max(newest.get("event", r["event_time"]), r["event_time"])
            waiting.append((r["event_time"], arrival, r))
        elif r[1] is not None:
            items.setdefault(r[0], []).append(r)
            if not r[3]:
                newest["item"] = max(newest.get("item", r[1]), r[1])
        if len(newest) == 2:
            mark = min(newest.values()) - DELAY
            for _, at, e in [w for w in waiting if w[0] <= mark]:
                release(e, at)
            waiting = [w for w in waiting if w[0] > mark]
    for _, at, e in waiting:
        release(e, at)
    return {i: row for i, (_, row) in rows.items()}


@pytest.mark.parametrize("batches", [1, 4])
def test_equals_a_scan_however_it_is_cut(spark, data_root, tmp_path, batches):
    folder = f"{data_root}/sf0.001"
    prepare(spark)
    both = read_log(spark, folder, "event_log").withColumn("is_event", F.lit(True)).unionByName(
        read_log(spark, folder, "content_log").withColumn("is_event", F.lit(False)))
    arrivals = sorted(tuple(r) for r in both.select("timestamp", "topic", "partition", "offset").collect())
    join = EventTimeJoin(str(tmp_path))
    low = None
    for k in range(batches):
        high = arrivals[(k + 1) * len(arrivals) // batches - 1]
        at = F.struct("timestamp", "topic", "partition", "offset")

        def bound(row):
            return F.struct(F.lit(row[0]).alias("timestamp"), F.lit(row[1]).alias("topic"), F.lit(row[2]).alias("partition"),
                            F.lit(row[3]).cast("bigint").alias("offset"))

        part = both.where(at <= bound(high)) if low is None else both.where((at <= bound(high)) & (at >= bound(low)))
        join.write_batch(part, k)  # the last record of a batch comes again in the next one
        if k == 1:
            join.write_batch(part, k)  # as after a crash
        low = high
    expected = scan(folder)
    got = {r.id: (r.content_type, r.length_seconds, r.engagement_seconds, r.engagement_pct) for r in join.read(spark, ended=True).collect()}
    assert set(got) == set(expected)
    assert {i: (got[i], expected[i]) for i in got if got[i] != expected[i]} == {}
    assert 0 < join.read(spark).count() <= len(got)
