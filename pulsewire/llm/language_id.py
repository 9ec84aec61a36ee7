"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts of what
followed them. A text is coded byte by byte: in the longest known context, else by an escape to
the next shorter one. The language that needs the fewest bits is predicted. The counts are
frozen once learned, so the bits of a byte depend only on the ``ORDER`` bytes before it, and a
batch looks each distinct string of ``ORDER + 1`` bytes up once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.hashing import slices, utf8

ORDER = 4
SAMPLE_ROWS = 6_000
UNIT = 1 << 16  # code lengths are kept in these fractions of a bit
UNDETERMINED = "und"
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, it and the ``ORDER`` bytes before it as one number; zeros before a text."""
    low = _LOWER[data]
    out = low.copy()
    since = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for k in range(1, ORDER + 1):
        out[k:] |= np.where(since[k:] >= k, low[:-k] << np.uint64(8 * k), np.uint64(0))
    return out


class ContextTrees:
    """The context trees of all languages, from (language, string, count) learned elsewhere."""

    def __init__(self, languages: list[str], language: np.ndarray, string: np.ndarray, count: np.ndarray):
        self.languages = languages
        self.followed, self.contexts = [], []
        for k in range(ORDER + 1):
            short = string & np.uint64((1 << 8 * (k + 1)) - 1)
            keys, back = np.unique(short, return_inverse=True)
            counts = np.zeros((len(keys), len(languages)), np.uint32)
            np.add.at(counts, (back, language), count.astype(np.uint32))
            self.followed.append((keys, counts))
            keys, back = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = (np.zeros((len(keys), len(languages)), np.uint32) for _ in range(2))
            np.add.at(total, back, counts)
            np.add.at(kinds, back, counts > 0)
            self.contexts.append((keys, total, kinds))
        self.known = self.followed[ORDER][0]
        self.bits = self.code_lengths(self.known).astype(np.int32)

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Row of each wanted key, or -1."""
        if not len(keys):
            return np.full(len(wanted), -1)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, at, -1)

    def code_lengths(self, strings: np.ndarray) -> np.ndarray:
        """Bits, in ``UNIT``, to code the last byte of each string in each language."""
        bits = np.zeros((len(strings), len(self.languages)))
        coding = np.ones(bits.shape, bool)
        for k in range(ORDER, -1, -1):
            short = strings & np.uint64((1 << 8 * (k + 1)) - 1)
            row = self._find(self.followed[k][0], short)
            count = self.followed[k][1][row] * (row >= 0)[:, None] if len(self.followed[k][0]) else bits * 0
            row = self._find(self.contexts[k][0], short >> np.uint64(8))
            if not len(self.contexts[k][0]):
                continue
            total, kinds = (x[row] * (row >= 0)[:, None] for x in self.contexts[k][1:])
            here = coding & (total > 0)
            part = np.where(count > 0, count, kinds)[here] / (total + kinds)[here]
            bits[here] -= np.log2(part)
            coding &= ~(here & (count > 0))
        return np.rint((bits + 8 * coding) * UNIT).astype(np.int64)

    def measure(self, column) -> np.ndarray:
        """Bits, in ``UNIT``, of each text in each language."""
        data, offsets = utf8(column)
        out = np.zeros((len(offsets) - 1, len(self.languages)), np.int64)
        for a, b in slices(offsets):
            cuts = offsets[a:b + 1] - offsets[a]
            coded = pa.array(_strings(data[offsets[a]:offsets[b]], cuts)).dictionary_encode()
            strings, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            row = self._find(self.known, strings)
            bits = self.bits[row] if len(self.known) else np.zeros((len(strings), len(self.languages)), np.int64)
            bits[row < 0] = self.code_lengths(strings[row < 0])
            for k in range(len(self.languages)):
                out[a:b, k] = np.diff(np.append(0, np.cumsum(bits[:, k][which]))[cuts])
        return out


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Learn from labelled texts, which the caller bounds: their counts are gathered on the driver."""
    def count(batches):
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in np.unique(langs.astype(str)):
                data, offsets = utf8(batch["text"].filter(pa.array(langs == lang)))
                strings, n = np.unique(_strings(data, offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(strings), pa.string()),
                                                  pa.array(strings.view(np.int64)), pa.array(n, pa.int64())],
                                                 ["lang", "string", "n"])

    table = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where("lang is not null and text is not null").mapInArrow(count, "lang string, string bigint, n bigint")
             .groupBy("lang", "string").agg(F.sum("n").alias("n")).toArrow())
    coded = table["lang"].combine_chunks().dictionary_encode() if len(table) else pa.array([], pa.string()).dictionary_encode()
    languages = coded.dictionary.to_pylist()
    rank = {x: k for k, x in enumerate(sorted(languages))}
    own = np.array([rank[x] for x in languages], np.int64)[coded.indices.to_numpy()] if languages else np.zeros(0, np.int64)
    return ContextTrees(sorted(languages), own, table["string"].to_numpy().view(np.uint64), table["n"].to_numpy())


def language_of(text: Column, trees: ContextTrees) -> Column:
    """The language of a text as a struct of ``lang`` and ``score``, its share of the likelihood.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no
    language was learned. Ties go to the first language by name. Spark keeps the other columns of
    a row to itself; only the text goes to Python."""
    sent = SparkSession.active().sparkContext.broadcast(trees)  # bounded by the sample it was learned from

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        trees, letters = sent.value, np.asarray(letters)
        best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        if trees.languages:
            bits = trees.measure(texts) / UNIT
            best = bits.argmin(1)
            score = 1 / np.exp2((bits.min(1)[:, None] - bits).clip(-1000, 0)).sum(1)
        langs = np.array([*trees.languages, UNDETERMINED], object)
        best = np.where(letters & bool(trees.languages), best, len(trees.languages))
        return pa.StructArray.from_arrays([pa.array(langs[best], pa.string()), pa.array(np.where(letters, score, 0.0))],
                                          ["lang", "score"])

    # Marked so that a filter on the result does not make Spark predict twice.
    return predict.asNondeterministic()(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def predict_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every row, as ``language_of`` states them."""
    found = docs.select(F.col(id_col), language_of(F.col(text_col), trees).alias("_language"))
    return found.select(id_col, F.col("_language.lang").alias("lang_pred"), "_language.score")


def language_sample(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents, an equal share for each language, chosen by a hash of their id."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.xxhash64(id_col).alias("_draw"))
    counts = labelled.groupBy("_lang").count()
    share = max(rows // max(counts.count(), 1), 1)
    # Of a frequent language only the least hashes, about twice as many as are needed, are ranked.
    least = F.pmod("_draw", F.lit(1 << 30)) / (1 << 30) <= F.lit(2.0 * share + 20) / F.col("count")
    labelled = labelled.join(counts, "_lang").where(least).withColumn("_draw", F.pmod("_draw", F.lit(1 << 30)))
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy("_draw", "_id"))
    chosen = labelled.withColumn("_rank", rank).where(F.col("_rank") <= share).orderBy("_rank", "_draw").limit(rows)
    return docs.join(F.broadcast(chosen.select(F.col("_id").alias(id_col))), id_col, "left_semi")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = fit_languages(language_sample(docs.select("doc_id", "lang", "text").where(~held_out)))
    return predict_languages(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
