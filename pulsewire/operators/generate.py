"""Seeded generation of catalogue rows and engagement events, and seeded sampling.

Generated tables are built with ``spark.range`` and column expressions, so they are
produced in parallel at any size. Picking a random catalogue row numbers the catalogue
in id order and joins each generated row to the drawn number: an equi-join, not a
lateral subquery, and every row draws independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions import draws
from pulsewire.functions.checks import name_uuid
from pulsewire.operators.loads import ordered_index
from pulsewire.operators.sizing import maybe_broadcast

# Pick lists of the seeded generators.
CONTENT_TYPES = ["podcast", "video", "newsletter"]
SLUG_PREFIX = {"podcast": "pod", "video": "vid", "newsletter": "news"}
LENGTHS = {"podcast": [900, 1200, 1800, 2400], "video": [300, 600, 900]}
EVENT_TYPES = ["play", "pause", "finish", "click"]
LIVE_WEIGHTS = [("play", 50), ("pause", 20), ("finish", 10), ("click", 20)]
DEVICES = ["ios", "android", "web-chrome", "web-safari", "tv-os"]
DAY_US = 86_400_000_000
# Slug, title, type and length of the first items of a catalogue; one with fewer than SMALL rows gets more.
STARTERS = [("pod-hello", "Hello Podcast", "podcast", 1800), ("vid-101", "Intro Video", "video", 600),
            ("news-weekly", "Weekly Newsletter", "newsletter", None)]
SMALL = 5


def numbered_catalogue(content: DataFrame) -> tuple[DataFrame, int]:
    """The catalogue numbered 0..m-1 in id order, and m."""
    numbered = ordered_index(content, [F.col("id").asc()])
    m = numbered.agg(F.count(F.lit(1))).first()[0]
    return numbered, m


def assign_random(spark: SparkSession, content: DataFrame, n: int, seed: int) -> DataFrame:
    """Rows 0..n-1, each with one uniformly drawn catalogue item and event type."""
    numbered, m = numbered_catalogue(content)
    rows = spark.range(n).withColumnRenamed("id", "row_no")
    rows = rows.withColumn("_pick", F.floor(draws.uniform(seed, "content", F.col("row_no")) * m).cast("bigint"))
    dim, _ = maybe_broadcast(numbered.select(F.col("_idx"), F.col("id").alias("content_id"), "length_seconds"))
    joined = rows.join(dim, rows["_pick"] == dim["_idx"], "left")
    return joined.select("row_no", "content_id", "length_seconds",
                         draws.choice(seed, "event_type", F.col("row_no"), EVENT_TYPES).alias("event_type"))


def sample_rows(content: DataFrame, k: int, seed: int) -> DataFrame:
    """``min(k, rows)`` distinct rows, each equally likely: the k smallest seeded hashes of the id."""
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("sample"), F.col("id")))
    return content.orderBy(key, F.col("id")).limit(k)


def generate_content(spark: SparkSession, n: int, seed: int, now_micros: int) -> DataFrame:
    """Catalogue rows numbered 1..n with seeded type, slug, title, length and publish time."""
    i = F.col("id")
    rows = spark.range(1, n + 1)
    ctype = draws.choice(seed, "type", i, CONTENT_TYPES)
    rows = rows.withColumn("content_type", ctype)
    prefix = F.element_at(F.create_map(*[x for k, v in SLUG_PREFIX.items() for x in (F.lit(k), F.lit(v))]),
                          F.col("content_type"))
    slug = F.concat(prefix, F.lit("-"), F.format_string("%03d", i), F.lit("-"), draws.hex_digits(seed, "slug", i, 6))
    title = F.concat(F.initcap(F.col("content_type")), F.lit(" #"), i.cast("string"))
    length = (F.when(F.col("content_type") == "podcast", draws.choice(seed, "length", i, LENGTHS["podcast"]))
              .when(F.col("content_type") == "video", draws.choice(seed, "length", i, LENGTHS["video"])))
    age_us = F.floor(draws.uniform(seed, "publish", i) * F.lit(30 * DAY_US + 1))
    publish = F.timestamp_micros(F.lit(now_micros) - age_us.cast("bigint"))
    return rows.select(draws.uuid_text(seed, "content_id", i).alias("id"), slug.alias("slug"), title.alias("title"),
                       "content_type", length.cast("int").alias("length_seconds"), publish.alias("publish_ts"))


def starter_rows(spark: SparkSession, now_micros: int) -> DataFrame:
    """The items that every catalogue begins with."""
    rows = spark.createDataFrame(STARTERS, "slug string, title string, content_type string, length_seconds int")
    return rows.select(name_uuid(F.lit("starter"), F.col("slug")).alias("id"), *rows.columns,
                       F.timestamp_micros(F.lit(now_micros)).alias("publish_ts"))


def top_up_rows(spark: SparkSession, seed: int, now_micros: int, n: int = 20) -> DataFrame:
    """Rows 1..n for a catalogue that is too small to draw from."""
    i = F.col("id")
    rows = spark.range(1, n + 1).withColumn("content_type", draws.choice(seed, "top-up", i, CONTENT_TYPES))
    length = F.when(F.col("content_type") == "podcast", 1800).when(F.col("content_type") == "video", 600)
    return rows.select(draws.uuid_text(seed, "top-up id", i).alias("id"),
                       F.concat_ws("-", "content_type", i.cast("string"), draws.hex_digits(seed, "top-up slug", i, 6)).alias("slug"),
                       F.concat(F.initcap("content_type"), F.lit(" #"), i.cast("string")).alias("title"), "content_type",
                       length.cast("int").alias("length_seconds"), F.timestamp_micros(F.lit(now_micros)).alias("publish_ts"))


def insert_new_slugs(generated: DataFrame, content: DataFrame) -> DataFrame:
    """Generated rows whose slug is new to the catalogue and to the rows before them."""
    known, _ = maybe_broadcast(content.select(F.col("slug").alias("_s")).distinct())
    fresh = generated.join(known, generated["slug"] == known["_s"], "left_anti")
    firsts = fresh.groupBy("slug").agg(F.min("id").alias("id"))
    return fresh.join(firsts, ["slug", "id"], "left_semi").select(*generated.columns)


def generate_events(spark: SparkSession, content: DataFrame, max_id: int, n: int, seed: int,
                    now_micros: int, profile: str = "seed") -> DataFrame:
    """Engagement events over the catalogue with per-type duration rules, ids after ``max_id``."""
    numbered, m = numbered_catalogue(content)
    rows = spark.range(n).withColumnRenamed("id", "row_no")
    r = F.col("row_no")
    rows = rows.withColumn("_pick", F.floor(draws.uniform(seed, "content", r) * m).cast("bigint"))
    dim, _ = maybe_broadcast(numbered.select("_idx", F.col("id").alias("content_id"), "length_seconds"))
    ev = rows.join(dim, rows["_pick"] == dim["_idx"], "left")
    length = F.col("length_seconds")
    if profile == "seed":
        etype = draws.choice(seed, "event_type", r, EVENT_TYPES)
        age = F.floor(draws.uniform(seed, "event_ts", r) * F.lit(10 * DAY_US + 1)).cast("bigint")
        ts = F.timestamp_micros(F.lit(now_micros) - age)
        partial = draws.integer_between(seed, "duration", r, 250, 299_999)
        finish = length.cast("bigint") * 1000
    else:
        etype = draws.weighted_choice(seed, "event_type", r, LIVE_WEIGHTS)
        ts = F.timestamp_micros(F.lit(now_micros))
        eff = F.when(length.isNull() | (length == 0), F.lit(900)).otherwise(length).cast("bigint")
        cap = F.least(F.greatest(F.lit(2000).cast("bigint"), eff * 1000), F.lit(300_000).cast("bigint"))
        partial = draws.integer_between(seed, "duration", r, 250, cap)
        finish = F.when(length.isNull() | (length == 0),
                        draws.integer_between(seed, "finish", r, 300, 1200) * 1000).otherwise(length.cast("bigint") * 1000)
    ev = ev.withColumn("event_type", etype)
    duration = (F.when(F.col("event_type").isin("play", "pause"), partial)
                .when(F.col("event_type") == "finish", finish))
    payload = F.to_json(F.struct(
        F.concat(F.lit("1."), draws.integer_between(seed, "v1", r, 0, 9).cast("string"), F.lit("."),
                 draws.integer_between(seed, "v2", r, 0, 9).cast("string")).alias("app_version"),
        F.concat(F.lit("192.168."), draws.integer_between(seed, "ip3", r, 0, 255).cast("string"), F.lit("."),
                 draws.integer_between(seed, "ip4", r, 1, 254).cast("string")).alias("ip"),
        draws.choice(seed, "ab", r, ["A", "B"]).alias("ab")))
    return ev.select((F.lit(max_id) + r + 1).cast("bigint").alias("id"), "content_id",
                     draws.uuid_text(seed, "user", r).alias("user_id"), "event_type", ts.alias("event_ts"),
                     duration.cast("int").alias("duration_ms"),
                     draws.choice(seed, "device", r, DEVICES).alias("device"), payload.alias("raw_payload"))
