"""The shingle join against comparing every pair of documents."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewire.llm.shingle_join import SKETCH, index_entries, may_link, similar_documents, sketch


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {(i, len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize("frequent_from", [3, 128])
def test_matches_all_pairs(spark, corpus, frequent_from):
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in corpus], "doc_id long, text string, id string, size int")
    got = {tuple(r) for r in similar_documents(df, frequent_from=frequent_from).collect()}
    assert got == brute_force(corpus)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(df).collect() == []


@pytest.mark.parametrize("text", ["hello", "hello world", "hello wide world", "a b c d"])
def test_single_short_text(spark, text):
    assert similar_documents(spark.createDataFrame([(7, text)], "doc_id long, text string")).collect() == [(7, 1, 7)]


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "x"), (3, "y"), (4, "Y"), (2, "z")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1), (2, 2, 1), (3, 1, 3), (4, 1, 4)]


def test_sets_of_frequent_shingles_share_an_entry():
    rng = np.random.default_rng(1)
    for size in [1, 2, 3, 4, 5, 8, 17, 18, 23, 24, 25, 31, 33, 60, 200]:
        for _ in range(20):
            union = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            lose = size // 4
            k = int(rng.integers(0, lose + 1))
            order = rng.permutation(union)
            a, b = np.sort(order[k:]), np.sort(order[:size - (lose - k)])
            entries = [index_entries(x, np.full(len(x), 200), 75, 128) for x in (a, b)]
            assert len(np.intersect1d(*entries))


def test_sketches_rule_out_no_link_and_most_others(spark):
    rng, rows = np.random.default_rng(2), []
    for size in [1, 4, 9, 40, 150, 3000]:
        for apart in [0.0, 0.1, 0.25, 0.4]:
            union = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            lose = int(len(union) * apart)
            a, b = union[lose // 2:], union[:len(union) - (lose - lose // 2)]
            rows.append([apart, size] + [x for s in (a, b) for x in [len(s), len(s), *sketch(s).tolist()]])
    fields = ["size", "shared", *SKETCH]
    df = spark.createDataFrame(rows, ["apart", "n", *[f"{side}_{f}" for side in "lr" for f in fields]])
    sides = [F.struct(*[F.col(f"{side}_{f}").alias(f) for f in fields]).alias(side) for side in "lr"]
    found = {(r.apart, r.n): r.ok for r in df.select("apart", "n", *sides).select("apart", "n", may_link(75).alias("ok")).collect()}
    assert all(ok for (apart, _), ok in found.items() if apart <= 0.25)
    assert not found[0.4, 150]
