"""Language prediction: code lengths against a byte-by-byte coder, and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulsewire.llm.language_id import ORDER, UNIT, fit_languages, language_sample, predict_languages

STEMS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "ka"], "cc": ["ção", "é", "lo", "que"]}


def text(lang, k, n=12):
    r = random.Random(f"{lang}{k}")
    return " ".join("".join(r.choices(STEMS[lang], k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def learned():
    return [(text(lang, k), lang) for lang in STEMS for k in range(60)]


@pytest.fixture(scope="module")
def trees(spark, learned):
    return fit_languages(spark.createDataFrame(learned + [(None, "aa"), ("x", None)], "text string, lang string"))


def bits_one_by_one(texts, wanted):
    """Prediction by partial matching with plain dictionaries."""
    after = Counter()
    for t in texts:
        data = bytes(ORDER) + t.encode()
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                after[data[i - k:i], data[i]] += 1
    total, kinds = Counter(), Counter()
    for (context, _), n in after.items():
        total[context] += n
        kinds[context] += 1
    data, bits = bytes(ORDER) + wanted.encode(), 0.0
    for i in range(ORDER, len(data)):
        for k in range(ORDER, -1, -1):
            context = data[i - k:i]
            if n := after[context, data[i]]:
                bits -= math.log2(n / (total[context] + kinds[context]))
                break
            if total[context]:
                bits -= math.log2(kinds[context] / (total[context] + kinds[context]))
        else:
            bits += 8
    return bits


def test_code_lengths(learned, trees):
    wanted = [text("bb", 999), "kalomi zzz", "ção", "q", ""]
    got = trees.measure(pa.array(wanted)) / UNIT
    want = [[bits_one_by_one([t for t, x in learned if x == lang], w) for lang in trees.languages] for w in wanted]
    assert np.allclose(got, want, atol=0.01)


def test_held_out_accuracy(spark, trees):
    rows = [(lang + str(k), text(lang, 1000 + k), "x", "y") for lang in STEMS for k in range(100)]
    got = predict_languages(spark.createDataFrame(rows, "doc_id string, text string, lang_pred string, score string"), trees)
    assert sum(r.lang_pred == r.doc_id[:2] for r in got.collect()) >= 0.97 * len(rows)


def test_sample_holds_rare_languages(spark):
    rows = [(k, "common") for k in range(500)] + [(1000 + k, "rare") for k in range(3)] + [(None, "rare"), (2000, None)]
    chosen = language_sample(spark.createDataFrame(rows, "doc_id long, lang string"), rows=40).collect()
    assert sum(r.lang == "rare" for r in chosen) == 3 and len(chosen) == 23


def test_odd_rows(spark, trees):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !!"), (4, "ka lo " * 20000), (None, "ka")],
                               "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(df, trees).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "aa" and len(got) == 5
    none = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in predict_languages(df, none).collect()} == {"und"}
