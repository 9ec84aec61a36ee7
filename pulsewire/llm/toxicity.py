"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms, hashed into a fixed table: its words and, as many languages
build insults from stems, the beginnings of longer words. Terms that are about as frequent in
toxic as in other texts are left out. Besides a weight for each term
the model learns a short vector for each, and the product of two vectors is the weight of their
occurring together: an insult beside the mention of a group can count for more than both alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.hashing import LOWER, PUNCTUATION, prefix_sums, slices, span, utf8, word_bounds

TABLE = 1 << 20
SAMPLE_ROWS = 20_000
STEMS = (4, 7)  # bytes


def _terms(column, keep: np.ndarray | None = None):
    """Distinct (document, term) pairs of a text column, as two arrays ordered by document."""
    data, offsets = utf8(column)
    found = []
    for a, b in slices(offsets):
        part, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        begins, ends = word_bounds(part, cuts, PUNCTUATION)
        sums, doc = prefix_sums(LOWER[part]), np.searchsorted(cuts, begins, "right") - 1 + a
        long = [ends - begins > n for n in STEMS]
        hashes = [span(sums, begins, ends), *(span(sums, begins[x], begins[x] + n) for n, x in zip(STEMS, long))]
        term = (np.concatenate(hashes) % np.uint64(TABLE)).astype(np.int64)
        doc = np.concatenate([doc, *(doc[x] for x in long)])
        if keep is not None:
            doc, term = doc[keep[term]], term[keep[term]]
        found.append(np.unique(doc * TABLE + term))
    pairs = np.concatenate(found) if found else np.zeros(0, np.int64)
    return pairs // TABLE, pairs % TABLE


class FactorizationMachine:
    """``bias``, a weight and a vector of ``factors`` numbers for each slot of the term table."""

    def __init__(self, factors: int = 4, seed: int = 7):
        self.bias = 0.0
        self.weight = np.zeros(TABLE, np.float32)
        self.vector = np.random.default_rng(seed).normal(0, 0.01, (TABLE, factors)).astype(np.float32)
        self.used = np.zeros(TABLE, bool)

    def _margins(self, doc, term, n):
        v = self.vector[term]
        total = np.stack([np.bincount(doc, v[:, f], n) for f in range(v.shape[1])], 1)
        own = np.bincount(doc, (v * v).sum(1), n)
        return self.bias + np.bincount(doc, self.weight[term], n) + ((total ** 2).sum(1) - own) / 2, total

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 12, rate: float = 0.1,
            decay: float = 1e-3, least_chi_squared: float = 12.0) -> None:
        """Learn by adaptive gradient steps from the terms whose frequency depends on the label."""
        if not len(texts):
            return
        every, sizes = np.concatenate(texts), [len(t) for t in texts]
        seen = np.bincount(every, minlength=TABLE)
        both = np.bincount(every, np.repeat(toxic, sizes), TABLE)
        share = toxic.mean()
        spread = seen * share * (1 - share) * (1 - seen / len(texts))
        self.used = (seen > 2) & ((both - seen * share) ** 2 > least_chi_squared * spread)
        texts = [t[self.used[t]] for t in texts]
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        self.bias = float(np.log(share / (1 - share)))
        sums = [np.full(self.weight.shape, 1e-6, np.float32), np.full(self.vector.shape, 1e-6, np.float32)]
        order = np.random.default_rng(1)
        for _ in range(epochs):
            for batch in np.array_split(order.permutation(len(texts)), max(1, len(texts) // 64)):
                doc = np.repeat(np.arange(len(batch)), [len(texts[k]) for k in batch])
                term = np.concatenate([texts[k] for k in batch])
                margin, total = self._margins(doc, term, len(batch))
                error = (1 / (1 + np.exp(-margin.clip(-30, 30))) - toxic[batch]).astype(np.float32)
                self.bias -= 0.01 * float(error.mean())
                slots, back = np.unique(term, return_inverse=True)
                for table, squares, part in (
                        (self.weight, sums[0], error[doc]),
                        (self.vector, sums[1], error[doc, None] * (total[doc] - self.vector[term]))):
                    step = decay * table[slots]
                    np.add.at(step, back, part.astype(np.float32))
                    squares[slots] += step ** 2
                    table[slots] -= rate * step / np.sqrt(squares[slots])

    def scores(self, column) -> np.ndarray:
        margin, _ = self._margins(*_terms(column, self.used), len(column))
        return 1 / (1 + np.exp(-margin.clip(-30, 30)))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Fit on labelled texts, which the caller bounds: their terms are gathered on the driver."""
    def terms(batches):
        for batch in batches:
            doc, term = _terms(batch["text"])
            cuts = np.searchsorted(doc, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(term, pa.int32())), batch["label"]],
                ["terms", "label"])

    table = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
             .where("label is not null").mapInArrow(terms, "terms array<int>, label int").toArrow())
    model = FactorizationMachine()
    lists = table["terms"].combine_chunks() if len(table) else []
    model.fit([np.asarray(x.values) for x in lists], table["label"].to_numpy())
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(rows))
    return docs.join(F.broadcast(chosen), id_col)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` from 0 to 1 for every row. Null and empty texts get the score of
    a text without known terms."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 24 MB, whatever the size of the corpus

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sent.value.scores(batch["text"]), pa.float64())],
                                             ["id", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "id bigint, score double").withColumnRenamed("id", id_col))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from four fifths of the ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(labelled_sample(docs.select("doc_id", "text"), labels.where(~held_out)))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
