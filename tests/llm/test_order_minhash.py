"""Order min-hash: its selection against plain Python, the spliced texts, and what it reacts to."""

import hashlib

from pyspark.sql import functions as F

from pulsewire.llm.order_minhash import KEPT, SLOTS, fingerprints, likeness, next_ids, with_spliced_text
from tests.llm.conftest import prose


def alike(spark, a, b):
    rows = spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string")
    x, y = (r.fingerprint for r in fingerprints(rows).orderBy("doc_id").collect())
    return spark.range(1).select(likeness(F.lit(x), F.lit(y))).first()[0]


def test_reacts_to_order_and_repeats(spark):
    a, b, c = (prose(k, 150) for k in "abc")
    assert alike(spark, f"{a} {b}", f"{a}  {b}\n") == 1
    assert alike(spark, f"{a} {b}", f"{a} {c}") > 0.1 > alike(spark, a, c)
    assert alike(spark, f"{a} {b}", f"{b} {a}") < 0.9
    assert alike(spark, a, f"{a} {a}") < 0.9
    assert alike(spark, "", None) == 1 and alike(spark, "", "x") == 0 and alike(spark, "x y", "X y") == 1


def test_occurrences_are_numbered(spark):
    """A text of one repeated word has as many numbered k-mers as places."""
    one, many = (r.fingerprint for r in fingerprints(spark.createDataFrame(
        [(1, "so so so"), (2, "so " * 40000)], "doc_id long, text string")).orderBy("doc_id").collect())
    used = [sum(f[k:k + 8] != "-" * 8 for k in range(0, len(f), 8)) for f in (one, many)]
    assert used == [1, SLOTS] and KEPT == 2 and len(set(many[k:k + 8] for k in range(0, len(many), 8))) == SLOTS


def test_next_ids(spark, monkeypatch):
    monkeypatch.setattr("pulsewire.llm.order_minhash.NEIGHBOUR_ROWS", 3)
    ids = [-5, 0, 1, 2, 3, 50, 51, 900, 901, 902, 903, 10 ** 12]
    got = dict(next_ids(spark.createDataFrame([(i,) for i in ids] + [(None,), (3,)], "id long")).collect())
    assert got == {i: ids[k - 1] for k, i in enumerate(ids)}


def test_spliced_texts(spark, corpus):
    df = spark.createDataFrame([(i, t, 1) for i, t in corpus], "doc_id long, text string, next int")
    got = {r.id: hashlib.sha256(r.edited.encode()).hexdigest() for r in with_spliced_text(df, "doc_id", "text").collect()}
    rows = [(i, t or "") for i, t in sorted(corpus, reverse=True)]
    for k, (i, text) in enumerate(rows):
        n = len(text) // 3
        want = text[:len(text) - n] + rows[(k + 1) % len(rows)][1][:n]
        assert got[i] == hashlib.sha256(want.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(None, "abc def"), (1, "x"), (1, "y"), (2, "abcdef")]
    got = with_spliced_text(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r.id or 0, r.edited) for r in got) == [(0, "abc d"), (1, "x"), (1, "y"), (2, "abcdx")]
    assert with_spliced_text(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").collect() == []
