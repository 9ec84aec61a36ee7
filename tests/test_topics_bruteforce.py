"""Topic jobs against the plain-Python statement of their rules."""

import datetime as dt

from pyspark.sql import functions as F

from pulsewire.plans import fanout
from tests import bruteforce as bf

NOW = dt.datetime(2026, 4, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def _utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def test_normalize_matches_rules(spark, folder):
    expected = bf.normalize(folder, NOW)
    got = {(r.partition, r.offset): r for r in fanout.normalize_event_envelopes(spark, folder, now=NOW).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        for c in ["id", "content_id", "user_id", "event_type", "duration_ms", "device", "event_ts", "ts_epoch",
                  "engagement_seconds"]:
            assert getattr(g, c) == e[c], (k, c, getattr(g, c), e[c])


def test_fanout_scores_match_rules(spark, folder):
    rows = bf.normalize(folder, NOW)
    expected = {}
    for (p, o), r in rows.items():
        tot, last = expected.get(r["content_id"], (0, None))
        arrival = (r["timestamp"], p, o)
        if last is None or arrival > last[0]:
            last = (arrival, r["ts_epoch"])
        expected[r["content_id"]] = (tot + 1, last)
    got = {r.content_id: (r.total, r.last_ts) for r in fanout.fanout_scores(spark, folder, now=NOW).collect()}
    assert got == {k: (t, last[1]) for k, (t, last) in expected.items()}


def test_late_events_match_rules(spark, folder):
    rows = sorted(((r["timestamp"], p, o), r) for (p, o), r in bf.normalize(folder, NOW).items()
                  if r["event_time"] is not None)
    expected, best = {}, None
    for (ts, p, o), r in rows:
        if best is not None and r["event_time"] < best - dt.timedelta(seconds=5):
            expected[(p, o)] = (best - dt.timedelta(seconds=5) - r["event_time"]).total_seconds()
        best = r["event_time"] if best is None else max(best, r["event_time"])
    got = {(r.partition, r.offset): r.lateness_seconds
           for r in fanout.late_event_report(spark, folder, now=NOW).collect()}
    assert set(got) == set(expected)
    for k in expected:
        assert abs(got[k] - expected[k]) < 1e-6


def test_dedup_matches_rules(spark, folder):
    rows = sorted(((r["timestamp"], p, o), r) for (p, o), r in bf.normalize(folder, NOW).items())
    kept, last = set(), {}
    for (ts, p, o), r in rows:
        if r["id"] is None:
            kept.add((p, o))
            continue
        prev = last.get(r["id"])
        if prev is None or (ts - prev).total_seconds() > 1200:
            kept.add((p, o))
            last[r["id"]] = ts
    got = {(r.partition, r.offset) for r in fanout.dedup_events(spark, folder, now=NOW).collect()}
    assert got == kept
