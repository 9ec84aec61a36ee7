"""Envelope handling for the events topic as the fan-out reads it.

Records come in several shapes; ``normalize_envelopes`` unwraps each into one flat event
(first match wins):

1. The object has a ``payload`` key, even a null one: drop the record when
   ``payload.__deleted`` reads 'true' in any letter case; otherwise the row is
   ``payload.after`` when that is an object, else ``payload``, which must be an object.
2. ``after`` is an object: the row is ``after``.
3. Otherwise the object itself is the row.

Records that are not UTF-8 JSON objects, and rows without a non-empty ``content_id``, are
dropped. ``op`` and a top-level ``__deleted`` are ignored, so updates count as events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.jsonvals import (any_text_of, int_of, lenient_double_of, parse_bytes, text_of,
                                         true_text_of, unpack)
from pulsewire.functions.metrics import engagement_seconds
from pulsewire.functions.times import epoch_seconds, parse_iso8601
from pulsewire.operators.changes import EVENT_FIELDS, field_names, staged
from pulsewire.sources.logs import distinct_records

NORMALIZED_COLUMNS = ["partition", "offset", "id", "content_id", "user_id", "event_type", "duration_ms",
                      "device", "event_ts", "ts_epoch", "engagement_seconds"]
ROW_KEYS = field_names(EVENT_FIELDS) + ["__deleted"]


def unwrap_row() -> tuple[Column, Column]:
    """(row, soft_deleted) over ``staged`` columns, by the precedence above.

    ``row`` is the unpacked row struct, null when the record is unusable. The row's Variant
    is chosen first with one-key probes, then unpacked once, which keeps the generated
    code small.
    """
    def obj(x):
        return unpack(x, ["_"]).isNotNull()

    has_payload = F.col("_top").isNotNull() & F.col("_top.payload").isNotNull()
    soft_deleted = has_payload & true_text_of(F.col("_pl.__deleted"))
    chosen = (F.when(F.col("_top").isNull(), F.lit(None))
              .when(has_payload, F.when(obj(F.col("_pl.after")), F.col("_pl.after"))
                    .when(F.col("_pl").isNotNull(), F.col("_top.payload")))
              .when(obj(F.col("_top.after")), F.col("_top.after"))
              .otherwise(F.col("_v")))
    return unpack(chosen, ROW_KEYS), soft_deleted


def normalize_envelopes(log: DataFrame, now_micros: int, keep_topic: bool = False) -> DataFrame:
    """Flat events from every envelope shape, with epoch seconds and engagement seconds.

    ``ts_epoch`` is the whole seconds of ``event_ts`` read as ISO-8601 (basic or extended),
    or of ``now`` when the text is missing or unreadable; ``event_ts`` keeps the original
    text. Keeps the record's ``timestamp`` for arrival order. Each record counts once.
    """
    row, soft_deleted = unwrap_row()
    rows = (staged(log).select("topic", "partition", "offset", "timestamp", row.alias("_row"),
                               soft_deleted.alias("_del"))
            .where(F.col("_row").isNotNull() & ~F.col("_del")))
    r = F.col("_row")
    rows = rows.select("topic", "partition", "offset", "timestamp",
                       int_of(r["id"], "bigint").alias("id"), text_of(r["content_id"]).alias("content_id"),
                       text_of(r["user_id"]).alias("user_id"), text_of(r["event_type"]).alias("event_type"),
                       lenient_double_of(r["duration_ms"]).alias("duration_ms"), text_of(r["device"]).alias("device"),
                       any_text_of(r["event_ts"]).alias("event_ts"),
                       parse_iso8601(text_of(r["event_ts"])).alias("event_time"))
    out = rows.where(F.col("content_id").isNotNull() & (F.col("content_id") != "")).select(
        "topic", "partition", "offset", "timestamp", "id", "content_id", "user_id", "event_type", "duration_ms",
        "device", "event_ts",
        F.coalesce(epoch_seconds(F.col("event_time")),
                   F.floor(F.lit(now_micros) / F.lit(1_000_000)).cast("bigint")).alias("ts_epoch"),
        "event_time", engagement_seconds(F.col("duration_ms")).alias("engagement_seconds"))
    return distinct_records(out) if keep_topic else distinct_records(out).drop("topic")


def outbound_payload(events: DataFrame) -> Column:
    """The seven-field JSON message the fan-out posts for an event, nulls written out."""
    return F.to_json(F.struct("id", "content_id", "event_type", "event_ts", "engagement_seconds", "device",
                              F.lit("fanout").alias("source")),
                     {"ignoreNullFields": "false"})


def envelope_shapes(log: DataFrame) -> DataFrame:
    """Each record with the name of its envelope shape, first match wins."""
    d = staged(log, ["topic", "partition", "offset", "value"])
    value = F.col("value")
    shape = (F.when(value.isNull(), "null_value")
             .when(~F.is_valid_utf8(value), "bad_utf8")
             .when(F.col("_v").isNull(), "bad_json")
             .when(F.col("_top").isNull(), "not_object")
             .when(F.col("_top.payload").isNotNull(),
                   F.when(F.col("_pl").isNull(), "payload_invalid")
                   .when(true_text_of(F.col("_pl.__deleted")), "payload_deleted")
                   .when(unpack(F.col("_pl.after"), ["_"]).isNotNull(), "payload_after")
                   .otherwise("payload_row"))
             .when(unpack(F.col("_top.after"), ["_"]).isNotNull(), "after")
             .otherwise("flat"))
    return d.select("topic", "partition", "offset", shape.alias("shape"))


def undecodable(log: DataFrame) -> DataFrame:
    """Records with a non-null value that cannot be read as a JSON object, with the reason."""
    d = staged(log, ["topic", "partition", "offset", "value"])
    value = F.col("value")
    reason = (F.when(value.isNull(), F.lit(None))
              .when(~F.is_valid_utf8(value), "bad_utf8")
              .when(F.col("_v").isNull(), "bad_json")
              .when(F.col("_top").isNull(), "not_object"))
    return (d.select("topic", "partition", "offset", reason.alias("reason"),
                     F.octet_length(value).alias("value_bytes"))
            .where(F.col("reason").isNotNull()))


def render_bytes(b: Column) -> tuple[Column, Column]:
    """(kind, text) of key or value bytes: null, bytes (hex), json (re-serialised) or text."""
    v = parse_bytes(b)
    kind = (F.when(b.isNull(), "null").when(~F.is_valid_utf8(b), "bytes")
            .when(v.isNotNull(), "json").otherwise("text"))
    text = (F.when(b.isNull(), F.lit("null")).when(~F.is_valid_utf8(b), F.lower(F.hex(b)))
            .when(v.isNotNull(), F.to_json(v)).otherwise(b.cast("string")))
    return kind, text


def inspect_records(log: DataFrame) -> DataFrame:
    """One readable text row per record (each record once)."""
    key_kind, key_text = render_bytes(F.col("key"))
    value_kind, value_text = render_bytes(F.col("value"))
    out = log.select("topic", "partition", "offset", key_kind.alias("key_kind"), key_text.alias("key_text"),
                     value_kind.alias("value_kind"), value_text.alias("value_text"))
    return distinct_records(out)


