"""Removal of repeated passages against looking up every 100-byte string."""

import numpy as np

from pulsewire.llm.repeated_spans import COVER, PERIOD, remove_repeats
from tests.llm.conftest import prose


def brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        runs = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        out[i] = (len(data), bytes(b for b, g in zip(data, gone) if not g), runs)
    return out


def test_matches_every_string(spark, corpus):
    long = prose("span", 60)
    odd = [long[:99], long[:100], long[1:101], long + long, "x" * 350, "x" * 120, "é" * 90, "zé" * 90,
           "ab" * 49 + "a", "ab" * 80, long[7:180] + "!" + long[100:300]]
    rows = corpus + [(1000 + 5 * k, t) for k, t in enumerate(odd)] + [(-4, long[20:160])]
    df = spark.createDataFrame([(t, "x", i) for i, t in rows], "text string, id string, doc_id long")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in remove_repeats(df).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_missing_and_repeated_ids(spark):
    text = prose("ids", 40)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (3, text + "!"), (3, "~")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == [(1, text), (2, ""), (3, "!")]


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
