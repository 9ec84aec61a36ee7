"""Seeded table generation and sampling over the stored catalogue.

``now`` defaults to the newest publish time in the catalogue, so the same seed and tables
give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.operators import generate
from pulsewire.plans.common import resolve_now
from pulsewire.plans.loads import open_store
from pulsewire.session import new_work_dir
from pulsewire.sources.tables import read_table


def seed_content(spark: SparkSession, folder: str, n: int = 15, seed: int = 42, now=None,
                 store: str | None = None) -> DataFrame:
    """Generate n catalogue rows, insert those whose slug is new, and return them as stored.

    ``store``: folder of the table that is written to, new unless given."""
    table = open_store(spark, folder, "content", store)
    content = table.read()
    rows = generate.generate_content(spark, n, seed, resolve_now(now, read_table(spark, folder, "content"), "publish_ts"))
    return table.append(generate.insert_new_slugs(rows, content))


def initialise_catalogue(spark: SparkSession, folder: str, seed: int = 42, now=None, store: str | None = None) -> DataFrame:
    """Make a catalogue ready for use: starter rows, and more if it is still smaller than five. Returns what was inserted."""
    table = open_store(spark, folder, "content", store)
    content = table.read()
    now_micros = resolve_now(now, read_table(spark, folder, "content"), "publish_ts")
    new = generate.insert_new_slugs(generate.starter_rows(spark, now_micros), content)
    if content.unionByName(new).limit(generate.SMALL).count() < generate.SMALL:
        extra = generate.insert_new_slugs(generate.top_up_rows(spark, seed, now_micros), content.unionByName(new))
        new = new.unionByName(extra)
    return table.append(new)


def seed_events(spark: SparkSession, folder: str, n: int = 500, seed: int = 42, now=None,
                profile: str = "seed", store: str | None = None) -> DataFrame:
    """Generate n events over the catalogue, append them with new serial ids, and return them as stored.

    The same batch is appended to a store once."""
    store = store or new_work_dir(spark, "store")
    content = open_store(spark, folder, "content", store).read()
    table = open_store(spark, folder, "engagement_events", store)
    max_id = table.read().agg(F.max("id")).first()[0] or 0
    rows = generate.generate_events(spark, content, max_id, n, seed,
                                    resolve_now(now, read_table(spark, folder, "content"), "publish_ts"), profile)
    return table.append(rows, f"seed/{profile}/{seed}/{n}")


def sample_content_rows(spark: SparkSession, folder: str, k: int = 1, seed: int = 42) -> DataFrame:
    """A uniform seeded pick of k catalogue rows."""
    return generate.sample_rows(read_table(spark, folder, "content"), k, seed)


def assign_random_content(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """n rows, each with a random catalogue item and event type; n defaults to the catalogue size."""
    content = read_table(spark, folder, "content")
    if n is None:
        n = content.agg(F.count(F.lit(1))).first()[0]
    return generate.assign_random(spark, content, n, seed)
