"""Small hand-built inputs with odd rows for the metrics, envelopes and timestamps."""

import datetime as dt

from pyspark.sql import functions as F

from pulsewire.functions.metrics import engagement_pct, engagement_seconds
from pulsewire.functions.times import parse_iso8601
from pulsewire.operators.envelopes import normalize_envelopes
from pulsewire.operators.lateness import running_max_before


def test_metrics_round_half_up_and_do_not_cap(spark):
    rows = [(90000, 600, 90.0, 0.15), (1800000, 1800, 1800.0, 1.0), (900000, 600, 900.0, 1.5),
            (75000, 600, 75.0, 0.13), (1005, 600, 1.01, 0.0), (2996, 600, 3.0, 0.0),
            (5000, 0, 5.0, None), (5000, None, 5.0, None), (None, 600, None, None), (-4000, 600, -4.0, -0.01)]
    df = spark.createDataFrame(rows, "ms int, len int, secs double, pct double")
    got = df.select(engagement_seconds(F.col("ms")).alias("s"), engagement_pct(F.col("ms"), F.col("len")).alias("p"),
                    "secs", "pct").collect()
    for r in got:
        assert (r.s, r.p) == (r.secs, r.pct)


def test_iso8601_forms(spark):
    want = dt.datetime(2024, 1, 1, 0, 0, 7)
    rows = ["2024-01-01T00:00:07.9Z", "2024-01-01T03:00:07+03:00", "2024-01-01T00:00:07", "20240101T000007",
            "", "junk", "1704067207000", "2024", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r.t for r in df.select(F.floor(F.unix_micros(parse_iso8601(F.col("s"))) / 1e6).alias("t")).collect()]
    epoch = int((want - dt.datetime(1970, 1, 1)).total_seconds())
    assert got == [epoch] * 4 + [None] * 5


def test_envelope_precedence(spark):
    # Records made up for the test: every envelope shape the fan-out meets.
    r = '{"id": 1, "content_id": "c1", "event_ts": "2024-01-01T00:00:07Z"}'
    values = [r, '{"after": %s}' % r, '{"payload": %s}' % r, '{"payload": {"after": %s}}' % r,
              '{"op": "u", "before": %s, "after": %s}' % (r, r), r[:-1] + ', "__deleted": "true"}',
              '{"payload": %s}' % (r[:-1] + ', "__deleted": true}'),
              '{"payload": %s}' % (r[:-1] + ', "__deleted": "TRUE"}'),
              '{"op": "d", "before": %s, "after": null}' % r, r[:-1] + ', "payload": null}', '{"payload": "x"}',
              "[%s]" % r, "{bad", None, '{"id": 2, "content_id": ""}', '{"id": 3}']
    raw = [bytes(v, "utf-8") if v is not None else None for v in values] + [b"\xc3\x28"]
    log = spark.createDataFrame([("t", 0, i, dt.datetime(2024, 1, 2), None, v) for i, v in enumerate(raw)],
                                "topic string, partition int, offset bigint, timestamp timestamp, key binary, "
                                "value binary")
    kept = sorted(r.offset for r in normalize_envelopes(log, 0).collect())
    assert kept == [0, 1, 2, 3, 4, 5]


def test_running_max_before_matches_a_scan(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r.o: r.m for r in running_max_before(df, ["o"], "v", "m", ranges=5).collect()}
    best = None
    for o, v in rows:
        assert got[o] == best
        best = v if best is None else max(best, v)
