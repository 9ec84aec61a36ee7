"""Toxicity on held-out texts made up for the test: a mild insult counts only beside a group."""

import random

import pytest

from pulsewire.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.conftest import prose


def example(k):
    r = random.Random(k)
    words = prose(k, r.randint(10, 60)).split()
    kind = r.randint(0, 3)
    for word in [[], ["grumblers"], ["villagers"], ["grumblers", "villagers"]][kind]:
        words.insert(r.randint(0, len(words)), word + r.choice(["", ",", "!"]))
    return k, " ".join(words), int(kind == 3)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(spark.createDataFrame([example(k) for k in range(1500)], "doc_id long, text string, toxic int"))


def test_learns_the_interaction(spark, model):
    rows = [example(k) for k in range(5000, 5600)]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, toxic int, score double")
    scores = {r.doc_id: r.score for r in score_toxicity(df, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.5) == bool(toxic) for k, _, toxic in rows) >= 0.95 * len(rows)


def test_odd_rows(spark, model):
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x"), (3, "villagers grumblers " * 9000)],
                               "doc_id long, text string")
    rows = score_toxicity(df, model).collect()
    assert len(rows) == 5 and len({r.score for r in rows if r.doc_id in (1, 2)}) == 1
    assert score_toxicity(df.limit(0), model).collect() == []


def test_without_labels(spark):
    nothing = spark.createDataFrame([], "text string, toxic int")
    df = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert score_toxicity(df, fit_toxicity(nothing)).first().score == 0.5
