"""The rollup against counting the documents that are left after a history of changes."""

import random
from collections import Counter

from tokenizers import Tokenizer

from pulsewire.llm.token_rollup import TokenRollup
from pulsewire.llm.tokens import vocabulary
from tests.llm.conftest import prose

SCHEMA = "source string, lang string, text string, sign int, tokens string"


def test_history_of_changes(spark, tmp_path):
    names = ["byte_bpe_50k.json"]
    rollup = TokenRollup(spark, str(tmp_path / "rollup"), {n: vocabulary(n) for n in names})
    assert rollup.totals().collect() == []
    r, held = random.Random(8), {}
    for batch in range(4):
        changes = []
        for k in range(60):
            i = r.randint(0, 80)
            if i in held:
                changes.append((*held.pop(i), -1, "x"))
            if r.random() < 0.7:
                held[i] = (r.choice(["s", "t", None]), r.choice(["en", "de"]), r.choice([None, "", prose((batch, k), 9)]))
                changes.append((*held[i], 1, "x"))
        df = spark.createDataFrame(changes, SCHEMA)
        assert rollup.apply(f"b{batch}", df) and not rollup.apply(f"b{batch}", df)
    assert rollup.apply("none", spark.createDataFrame([], SCHEMA))
    documents, tokens = Counter(), Counter()
    for n in names:
        tokenizer = Tokenizer.from_file(vocabulary(n))
        for source, lang, text in held.values():
            documents[source, lang, n] += 1
            tokens[source, lang, n] += len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    assert {tuple(x)[:3]: (x.documents, x.tokens) for x in rollup.totals().collect()} == {
        k: (n, tokens[k]) for k, n in documents.items()}


def test_a_batch_committed_twice_counts_once(spark, tmp_path):
    path, tokenizers = str(tmp_path / "rollup"), {"v": vocabulary("byte_bpe_50k.json")}
    df = spark.createDataFrame([("s", "en", "some words", 1, "x")], SCHEMA)
    one, two = TokenRollup(spark, path, tokenizers), TokenRollup(spark, path, tokenizers)
    two._deltas = lambda: spark.createDataFrame([], one._deltas().schema)  # it started before the other's commit
    assert one.apply("b", df) and two.apply("b", df)
    assert [(r.documents, r.tokens) for r in one.totals().collect()] == [(1, 2)]
