"""Budgets against a recursive statement of the rule, and the prefixes taken from epochs."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from pulsewire.llm.source_mixing import leaf_budgets, mix_sources


def share_out(tree, weights, budget, epochs, path=()):
    """Give each child its share of the budget; hand on what full ones leave, until none is full."""
    depth = len(path)
    if path in tree:
        return {path: budget}
    children = sorted({p[:depth + 1] for p in tree if p[:depth] == path})
    room = {c: epochs * sum(n for p, n in tree.items() if p[:depth + 1] == c) for c in children}
    open_, given, left = set(children), dict.fromkeys(children, 0), budget
    while open_:
        unit = left / sum(weights.get(c, 1) for c in open_)
        full = {c for c in open_ if room[c] <= unit * weights.get(c, 1)}
        for c in full or open_:
            given[c] = room[c] if full else unit * weights.get(c, 1)
        if not full:
            break
        left -= sum(room[c] for c in full)
        open_ -= full
    return {k: v for c in children for k, v in share_out(tree, weights, given[c], epochs, c).items()}


def test_budgets(spark):
    r = random.Random(2)
    for _ in range(4):
        tree = {(str(a), str(b), str(c)): r.choice([1, 5, 40, 300]) for a in range(3) for b in range(r.randint(1, 3))
                for c in range(r.randint(1, 4))}
        weights = {p[:k]: r.choice([0, 0.5, 1, 3]) for p in tree for k in (1, 2, 3) if r.random() < 0.5}
        budget, epochs = r.uniform(0.2, 2) * sum(tree.values()), r.choice([1, 3])
        leaves = spark.createDataFrame([(list(p), n) for p, n in tree.items()], "path array<string>, tokens long")
        got = {tuple(x.path): x.budget for x in leaf_budgets(leaves, 3, weights, budget, epochs).collect()}
        tree = {p: n for p, n in tree.items() if all(weights.get(p[:k], 1) for k in (1, 2, 3))}
        want = share_out(tree, weights, budget, epochs)
        assert got.keys() == want.keys() and all(abs(got[p] - want[p]) < 1e-6 * budget for p in want)


def test_takes_whole_epochs_and_a_prefix(spark):
    rows = [(k, "w " * (k % 7), ["a", "b", None][k % 3], 9) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, tokens long")
    weights = {("a",): 5.0, ("b",): 1.0, ("(none)",): 1.0}
    got = mix_sources(docs, [F.col("site")], weights, epochs=3, seed=1).collect()
    assert all(tuple(r)[:4] == rows[r.doc_id] for r in got)
    tokens, size = defaultdict(int), defaultdict(int)
    for k, text, site, _ in rows:
        size[site] += k % 7
    taken = defaultdict(list)
    for r in got:
        tokens[r.site] += r.doc_id % 7
        taken[r.doc_id].append(r.epoch)
    total = sum(size.values())
    for site, want in {"a": 5 / 7 * total, "b": total / 7, None: total / 7}.items():
        assert want - 7 < tokens[site] <= want
    assert all(sorted(e) == list(range(len(e))) for e in taken.values())
    again = mix_sources(docs, [F.col("site")], weights, epochs=3, seed=1)
    assert {(r.doc_id, r.epoch) for r in again.collect()} == {(r.doc_id, r.epoch) for r in got}


def test_odd_tables(spark):
    schema = "doc_id long, text string, site string"
    assert mix_sources(spark.createDataFrame([], schema), [F.col("site")], {}).collect() == []
    rows = [(1, None, "a"), (1, None, "a"), (None, "x y", "a"), (2, "", None)]
    got = mix_sources(spark.createDataFrame(rows, schema), [F.col("site")], {}, epochs=1).collect()
    assert (None, "x y", "a", 0) in [tuple(r) for r in got]
