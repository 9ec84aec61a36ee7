"""Change-data-capture decoding for both topics.

A topic record's value is a change envelope (``before``, ``after``, ``op``, ``ts_ms``), the
same envelope wrapped as ``{"schema": ..., "payload": envelope}``, a flat row, or junk.
These operators read them as typed change rows, upserts or flat rows, and rebuild a table
from its changelog (the latest change per key wins, a delete removes the key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsewire.functions.jsonvals import any_text_of, int_of, parse_bytes, text_of, unpack
from pulsewire.functions.times import parse_iso8601
from pulsewire.sources.logs import distinct_records

# Row fields of each topic: (name, reader, Spark type). Readers: "text" copies the value as
# text, "int" keeps JSON integers only, "iso" parses ISO-8601 text into an instant.
CONTENT_FIELDS = [("id", "text", "string"), ("slug", "text", "string"), ("title", "text", "string"),
                  ("content_type", "text", "string"), ("length_seconds", "int", "int"),
                  ("publish_ts", "iso", "timestamp")]
EVENT_FIELDS = [("id", "int", "bigint"), ("content_id", "text", "string"), ("user_id", "text", "string"),
                ("event_type", "text", "string"), ("event_ts", "iso", "timestamp"),
                ("duration_ms", "int", "int"), ("device", "text", "string"),
                ("raw_payload", "text", "string")]
CHANGE_OPS = ["c", "r", "u", "d"]
# Keys read from a record object and from its payload object.
ENVELOPE_KEYS = ["payload", "after", "before", "op", "ts_ms", "__deleted", "id"]
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def field_names(fields: list) -> list:
    return [n for n, _, _ in fields]


def field_value(row: Column, name: str, reader: str, spark_type: str, strict_text: bool = False) -> Column:
    """One typed field of a row unpacked with ``unpack`` (null row gives null)."""
    x = row[name]
    if reader == "int":
        col = int_of(x, spark_type)
    elif reader == "iso":
        col = parse_iso8601(text_of(x))
    elif strict_text:
        col = text_of(x)
    else:
        col = any_text_of(x)
    return col.cast(spark_type).alias(name)


def row_columns(row: Column, fields: list, strict_text: bool = False) -> list:
    return [field_value(row, n, r, t, strict_text) for n, r, t in fields]


def staged(log: DataFrame, keep: list | None = None) -> DataFrame:
    """Parse each record once and unpack its top level and its payload once.

    Adds ``_v`` (the value as a Variant, null when not UTF-8 JSON), ``_top`` (the record's
    envelope keys; null when the value is not an object) and ``_pl`` (the same keys of the
    payload; null when there is no payload object). Each step is its own projection so
    later expressions reuse these columns instead of parsing again.
    """
    keep = keep or RECORD_COLUMNS
    d = log.select(*keep, parse_bytes(F.col("value")).alias("_v"))
    d = d.select(*keep, "_v", unpack(F.col("_v"), ENVELOPE_KEYS).alias("_top"))
    return d.select(*keep, "_v", "_top", unpack(F.col("_top.payload"), ENVELOPE_KEYS).alias("_pl"))


def envelope() -> Column:
    """The change envelope: the payload object when there is one, else the record."""
    return F.coalesce(F.col("_pl"), F.col("_top"))


def envelope_op(env: Column) -> Column:
    """The envelope's op when it is one of c, r, u, d; else null."""
    op = text_of(env["op"])
    return F.when(op.isin(*CHANGE_OPS), op)


def key_field(key: Column, spark_type: str) -> Column:
    """The ``id`` of a record key ``{"id": ...}``."""
    k = unpack(parse_bytes(key), ["id"])
    if spark_type == "bigint":
        return int_of(k["id"], "bigint")
    return any_text_of(k["id"])


def decode_changes(log: DataFrame, fields: list) -> DataFrame:
    """Typed insert, update and delete rows from change envelopes.

    A change is a JSON object whose envelope has op c, r, u or d; anything else is skipped.
    The image is ``before`` for a delete and ``after`` otherwise; ``change_ts`` comes from the
    envelope's ``ts_ms``. Each record counts once.
    """
    names = field_names(fields)
    env = envelope()
    op = envelope_op(env)
    image = F.when(op == "d", env["before"]).otherwise(env["after"])
    d = (staged(log).where(F.col("_top").isNotNull())
         .select("topic", "partition", "offset", op.alias("op"),
                 F.timestamp_millis(int_of(env["ts_ms"], "bigint")).alias("change_ts"),
                 image.alias("_image"))
         .where(F.col("op").isNotNull()))
    d = d.select("topic", "partition", "offset", "op", "change_ts", unpack(F.col("_image"), names).alias("_row"))
    d = d.select("topic", "partition", "offset", "op", "change_ts", *row_columns(F.col("_row"), fields))
    return distinct_records(d).drop("topic")


def decode_upserts(log: DataFrame, fields: list, key_type: str = "string") -> DataFrame:
    """A keyed upsert log: the key names the row, a null value or an op-d envelope deletes it.

    Otherwise the row is the value's ``after`` when that is an object, else the value itself.
    Values that are not JSON objects are skipped. A delete has null fields apart from the key.
    """
    names = field_names(fields)
    is_delete = F.coalesce(F.col("value").isNull() | (envelope_op(envelope()) == "d"), F.lit(False))
    d = (staged(log).where(F.col("value").isNull() | F.col("_top").isNotNull())
         .select("topic", "partition", "offset", is_delete.alias("is_delete"),
                 key_field(F.col("key"), key_type).alias("key_id"),
                 F.when(~is_delete, F.coalesce(unpack(F.col("_top.after"), names), unpack(F.col("_v"), names)))
                 .alias("_row")))
    cols = [F.col("key_id").cast(t).alias("id") if n == "id" else c
            for c, (n, _, t) in zip(row_columns(F.col("_row"), fields), fields)]
    return distinct_records(d.select("topic", "partition", "offset", "is_delete", *cols)).drop("topic")


def decode_flat(log: DataFrame, fields: list) -> DataFrame:
    """Flat JSON rows read from the top level only; a field of the wrong type becomes null.

    Records whose value is not a JSON object are skipped; an envelope gives null fields.
    """
    names = field_names(fields)
    d = (log.select("topic", "partition", "offset", unpack(parse_bytes(F.col("value")), names).alias("_row"))
         .where(F.col("_row").isNotNull()))
    d = d.select("topic", "partition", "offset", *row_columns(F.col("_row"), fields, strict_text=True))
    return distinct_records(d).drop("topic")


def catalogue_records(content_log: DataFrame) -> DataFrame:
    """Catalogue changelog records that take part in rebuilding the catalogue.

    One row per record whose value is null (a tombstone) or a change envelope: ``key_id`` from
    the record key, ``is_delete`` for op d or a tombstone, the ``after`` image's fields for
    other ops, the record's ``offset``, ``partition`` and broker ``timestamp``. Each record once.
    """
    names = field_names(CONTENT_FIELDS)
    env = envelope()
    op = envelope_op(env)
    is_delete = F.col("value").isNull() | (op == "d")
    d = (staged(content_log)
         .where(F.col("value").isNull() | (F.col("_top").isNotNull() & op.isNotNull()))
         .select("topic", "partition", "offset", "timestamp",
                 key_field(F.col("key"), "string").alias("key_id"), op.alias("op"), is_delete.alias("is_delete"),
                 F.when(~is_delete, unpack(env["after"], names)).alias("_row")))
    d = d.select("topic", "partition", "offset", "timestamp", "key_id", "op", "is_delete",
                 *row_columns(F.col("_row"), CONTENT_FIELDS))
    return distinct_records(d)


def latest_by_key(changes: DataFrame, key: str, order: list, fields: list,
                  delete_flag: str = "is_delete") -> DataFrame:
    """The current table from a changelog: per key the last change by ``order`` wins, and a
    winning delete removes the key.

    ``max_by`` over a struct aggregates partially before the shuffle, so a hot key costs one
    small row per input partition.
    """
    payload = F.struct(*[F.col(c) for c in fields + [delete_flag]])
    latest = (changes.groupBy(key)
              .agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("last")))
    return latest.where(~F.col(f"last.{delete_flag}")).select(*[F.col(f"last.{c}").alias(c) for c in fields])


def content_snapshot(content_log: DataFrame) -> DataFrame:
    """Current catalogue: per key the record with the highest offset; a delete removes the id."""
    names = [n for n, _, _ in CONTENT_FIELDS]
    return latest_by_key(catalogue_records(content_log), "key_id", ["offset", "partition"], names)


def catalogue_items(content_log: DataFrame) -> DataFrame:
    """Dated catalogue items for joins as of event time.

    A change with op c, r or u is a version effective at its ``publish_ts``; op d or a
    tombstone is a delete effective at the record's timestamp.
    """
    recs = catalogue_records(content_log)
    eff = F.when(F.col("is_delete"), F.col("timestamp")).otherwise(F.col("publish_ts"))
    return recs.withColumn("effective", eff)


def version_ranges(items: DataFrame) -> DataFrame:
    """Validity ranges: each item is valid from its effective time to the next item's.

    Items of a key are ordered by (effective time, offset); an item followed by one with the
    same time gets an empty range and is never chosen. The window runs over catalogue items,
    one small partition per key.
    """
    w = Window.partitionBy("key_id").orderBy(F.col("effective"), F.col("offset"), F.col("partition"))
    return (items.where(F.col("effective").isNotNull())
            .withColumn("valid_from", F.col("effective"))
            .withColumn("valid_to", F.lead("effective").over(w)))
