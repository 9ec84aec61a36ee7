"""The pipeline from documents to sequences."""

import corpus_pipeline
from pulsewire.llm.secret_scan import MASK
from tests.llm.conftest import edited, prose


def test_each_stage_takes_effect(spark, corpus, tmp_path):
    secret = "0123456789abcdef" * 2 + "01234567"  # made up for the test
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in corpus]
    rows += [(9000, f'{prose("s", 20)} token = "{secret}" end', None, None, 0), (None, "text of no document", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left, counts = docs, []
    for name, stage in corpus_pipeline.STAGES:
        before, left = left, stage(spark, left, str(tmp_path)).cache()
        counts.append(left.count())
        if name != "pack":
            assert left.columns == docs.columns
        if name == "secrets":
            text = {r.doc_id: r.text for r in left.collect()}[9000]
            assert secret not in text and MASK in text
    assert len(rows) > counts[0] > counts[1] == counts[2] >= counts[3] > 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == counts[-1]


def test_near_copies_are_told_by_row(spark):
    one, two, three = (prose(k, 60) for k in ("one", "two", "three"))
    rows = [(None, one), (None, two), (5, one), (5, three), (5, three), (3, edited(three, "e", 1)), (None, two), (9, None)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[k] for k in (1, 2, 5, 7)], key=str)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
