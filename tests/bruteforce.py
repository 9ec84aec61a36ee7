"""Plain-Python statements of the topic semantics, row by row, for checking the Spark jobs.

Slow and single-threaded on purpose: each function follows the rules literally so that the
distributed jobs can be compared with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct(records):
    seen, out = set(), []
    for r in records:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def parse(raw):
    """(ok, value): ok is False for null, bad UTF-8 or bad JSON."""
    if raw is None:
        return False, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def iso(text):
    if not isinstance(text, str) or len(text) < 15 or text[0] in "+-":
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC)


def half_up(x):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def text(x):
    return x if isinstance(x, str) else None


def is_true_text(x):
    if x is None:
        return False
    s = x if isinstance(x, str) else json.dumps(x)
    return s.lower() == "true"


def normalize(folder, now):
    """Rows of the fan-out normalization, keyed by (partition, offset)."""
    out = {}
    for r in distinct(load(folder, "event_log")):
        ok, v = parse(r["value"])
        if not ok or not isinstance(v, dict):
            continue
        if "payload" in v:
            p = v["payload"]
            if isinstance(p, dict) and is_true_text(p.get("__deleted")):
                continue
            row = p["after"] if isinstance(p, dict) and isinstance(p.get("after"), dict) else p
            if not isinstance(row, dict):
                continue
        elif isinstance(v.get("after"), dict):
            row = v["after"]
        else:
            row = v
        cid = text(row.get("content_id"))
        if not cid:
            continue
        d = row.get("duration_ms")
        if isinstance(d, bool):
            dur = None
        elif isinstance(d, (int, float)):
            dur = float(d)
        elif isinstance(d, str):
            try:
                dur = float(d.strip())
            except ValueError:
                dur = None
        else:
            dur = None
        ts = row.get("event_ts")
        ts_text = ts if isinstance(ts, str) else (None if ts is None else json.dumps(ts))
        parsed = iso(ts)
        epoch = int(parsed.timestamp()) if parsed else int(now.timestamp())
        out[(r["partition"], r["offset"])] = dict(
            id=row.get("id") if is_int(row.get("id")) else None, content_id=cid,
            user_id=text(row.get("user_id")), event_type=text(row.get("event_type")), duration_ms=dur,
            device=text(row.get("device")), event_ts=ts_text, ts_epoch=epoch,
            engagement_seconds=half_up(dur / 1000) if dur is not None else None,
            timestamp=r["timestamp"], event_time=parsed)
    return out


def envelope(v):
    p = v.get("payload")
    return p if isinstance(p, dict) else v


def content_fields(img):
    img = img if isinstance(img, dict) else {}

    def t(k):
        x = img.get(k)
        return None if x is None else (x if isinstance(x, str) else json.dumps(x))

    ln = img.get("length_seconds")
    return dict(id=t("id"), slug=t("slug"), title=t("title"), content_type=t("content_type"),
                length_seconds=ln if is_int(ln) and -2**31 <= ln < 2**31 else None,
                publish_ts=iso(img.get("publish_ts")))


def catalogue_records(folder):
    """[(key_id, record, is_delete, fields)] for tombstones and parseable changes."""
    out = []
    for r in distinct(load(folder, "content_log")):
        _, k = parse(r["key"])
        key_id = k.get("id") if isinstance(k, dict) else None
        if r["value"] is None:
            out.append((key_id, r, True, content_fields(None)))
            continue
        ok, v = parse(r["value"])
        if not ok or not isinstance(v, dict):
            continue
        env = envelope(v)
        op = env.get("op")
        if op not in ("c", "r", "u", "d"):
            continue
        out.append((key_id, r, op == "d", content_fields(None if op == "d" else env.get("after"))))
    return out


def snapshot(folder):
    best = {}
    for key_id, r, is_del, f in catalogue_records(folder):
        k = (r["offset"], r["partition"])
        if key_id not in best or k > best[key_id][0]:
            best[key_id] = (k, is_del, f)
    return {kid: f for kid, (_, d, f) in best.items() if not d}


def items(folder):
    """Per key id, dated items (effective, offset, partition, is_delete, fields)."""
    out = {}
    for key_id, r, is_del, f in catalogue_records(folder):
        eff = r["timestamp"] if is_del else f["publish_ts"]
        if eff is None:
            continue
        out.setdefault(key_id, []).append((eff, r["offset"], r["partition"], is_del, f))
    return out


def as_of(item_map, key, t):
    """The chosen item for key at instant t, or None."""
    if key is None or t is None:
        return None
    cands = [it for it in item_map.get(key, []) if it[0] <= t]
    return max(cands, key=lambda it: (it[0], it[1], it[2])) if cands else None


def metrics(duration_ms, length):
    secs = None if duration_ms is None else duration_ms / 1000
    pct = None if secs is None or length in (None, 0) else half_up(secs / length)
    return half_up(secs), pct
