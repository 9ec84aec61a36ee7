"""Loads: what goes in, what is stored, and what a repeated or broken load leaves."""

import random

import pytest
from pulsewire.plans import generate
from pulsewire.sources.tables import read_table
from pulsewire.sources.versioned import VersionedTable
from tests.compare import diff


def one_by_one(rows):
    """Try each row in turn."""
    taken, inside = (set(), set()), []
    for turn, a, b in sorted(rows):
        if a not in taken[0] and b not in taken[1]:
            inside.append((turn, a, b))
            taken[0].update({a} - {None})
            taken[1].update({b} - {None})
    return inside


def test_a_killed_load_leaves_nothing(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"), "id long").start()
    table.append(spark.range(3), "one")
    monkeypatch.setattr(table, "publish", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        table.append(spark.range(3, 5), "two")
    monkeypatch.undo()
    assert table.read().count() == 3 and table.applied() == {"one"}
    assert table.append(spark.range(3, 5), "two").count() == 2 and table.append(spark.range(3, 5), "two").count() == 0
    assert sorted(r.id for r in table.read().collect()) == list(range(5))
    assert table.replace(table.read().where("id > 1")).count() == 3 and table.applied() == {"one", "two"}


def test_a_small_catalogue_is_topped_up(spark, sf, tmp_path):
    store = str(tmp_path)
    got = generate.initialise_catalogue(spark, sf, store=store).collect()
    assert {r.slug for r in got} == {"pod-hello", "vid-101", "news-weekly"}
    assert generate.initialise_catalogue(spark, sf, store=store).count() == 0
    empty = str(tmp_path / "small")
    one = read_table(spark, sf, "content").limit(1)
    one.write.parquet(f"{empty}/content.parquet")
    got = generate.initialise_catalogue(spark, empty, store=f"{empty}/store").collect()
    assert len(got) == 23 and len({r.slug for r in got}) == len({r.id for r in got}) == 23
    assert {(r.content_type, r.length_seconds) for r in got} <= {("podcast", 1800), ("video", 600), ("newsletter", None)}
    assert generate.initialise_catalogue(spark, empty, store=f"{empty}/store").count() == 0
