"""The as-of join against a scan, with a hot item, on the broadcast and the sorted way."""

import datetime as dt
import random

import pytest

from pulsewire.operators.enrich import join_as_of, join_latest
from pulsewire.operators.lateness import dedup_within_ttl

DAY = dt.datetime(2026, 3, 1)


def tables(spark):
    r = random.Random(4)

    def at():
        return DAY + dt.timedelta(seconds=r.randint(0, 400))

    items = [(f"c{r.randint(0, 6) % 5}", at(), k, 0, r.random() < 0.2, r.choice(["podcast", None]), k) for k in range(80)]
    items += [("c0", None, 500, 0, False, "video", 1), (None, at(), 501, 0, False, "video", 1)]
    events = [(k, r.choice(["c0"] * 8 + ["c1", "c2", "c3", "new", None]), r.choice([at(), at(), None]), "x") for k in range(900)]
    return (items, events, spark.createDataFrame(items, "key_id string, effective timestamp, offset long, partition int, "
                                                 "is_delete boolean, content_type string, length_seconds int"),
            spark.createDataFrame(events, "id long, content_id string, event_ts timestamp, offset string").repartition(3))


@pytest.mark.parametrize("max_rows, slice_rows", [(1000, 1000), (0, 1000), (0, 20)])
def test_join_as_of_matches_a_scan(spark, max_rows, slice_rows):
    items, events, item_rows, event_rows = tables(spark)
    got = {r.id: (r.content_type, r.length_seconds) for r in
           join_as_of(event_rows, item_rows, max_rows=max_rows, slice_rows=slice_rows).collect()}
    assert len(got) == len(events)
    for i, key, t, _ in events:
        seen = [x for x in items if t and key and x[0] == key and x[1] and x[1] <= t]
        last = max(seen, key=lambda x: (x[1], x[2])) if seen else None
        assert got[i] == ((last[5], last[6]) if last and not last[4] else (None, None)), i


def test_join_latest_is_the_same_without_a_broadcast(spark, monkeypatch):
    _, _, _, events = tables(spark)
    content = spark.createDataFrame([("c0", "video", 5), ("c2", None, 7)], "id string, content_type string, length_seconds int")
    small = sorted(map(str, join_latest(events, content).collect()))
    monkeypatch.setattr("pulsewire.operators.enrich.maybe_broadcast", lambda df: (df, False))
    assert sorted(map(str, join_latest(events, content).collect())) == small


def test_dedup_of_a_hot_id_matches_a_scan(spark):
    r = random.Random(6)
    rows = [(r.choice([1] * 6 + [2, 3, None]), DAY + dt.timedelta(seconds=r.randint(0, 3000)), k % 3, k, "x") for k in range(900)]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp, partition int, offset long, _us string").repartition(3)
    kept, last = set(), {}
    for i, at, partition, offset, _ in sorted(rows, key=lambda x: x[1:4]):
        if i is None or i not in last or (at - last[i]).total_seconds() > 20:
            kept.add(offset)
            last[i] = at
    for slice_rows in (50, 10_000):
        got = dedup_within_ttl(df, 20, slice_rows=slice_rows)
        assert got.columns == df.columns and sorted(x.offset for x in got.collect()) == sorted(kept)
