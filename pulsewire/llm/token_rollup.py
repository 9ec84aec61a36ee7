"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are sums, so a change needs no look at the corpus: an insert adds the tokens of a text, a
delete takes them away, and a revision does both. Changes arrive in named batches. A batch is
reduced to a few sums and appended to the rollup in one write; applying it again, after a failure
or by mistake, changes nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.tokens import batch_tokenizer, vocabulary
from pulsewire.session import new_work_dir

DELTA = "batch string, attempt string, source string, lang string, tokenizer string, documents bigint, tokens bigint"
KEYS = ["source", "lang", "tokenizer"]


def signed_tokens(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Changes in documents and tokens by source, language and tokenizer version.

    ``changes``: source, lang, text and sign, which is 1 for a text that comes and -1 for one that
    goes; a revised document has a row of each. A null text has no tokens but is a document; a
    row without a sign is ignored."""
    def count(batches):
        for batch in batches:
            for version, path in tokenizers.items():
                n = np.array([len(x) for x in batch_tokenizer(path).encode(batch["text"])], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["source"], batch["lang"], pa.array([version] * len(batch), pa.string()), batch["sign"],
                     pa.array(n * batch["sign"].to_numpy())], ["source", "lang", "tokenizer", "documents", "tokens"])

    return (changes.select(F.col("source").cast("string"), F.col("lang").cast("string"), "text", F.col("sign").cast("bigint"))
            .where("sign is not null")
            .mapInArrow(count, "source string, lang string, tokenizer string, documents bigint, tokens bigint")
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))


class TokenRollup:
    """A rollup stored under ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str, tokenizers: dict[str, str]):
        self.spark, self.path, self.tokenizers = spark, path, tokenizers

    def _deltas(self) -> DataFrame:
        try:
            return self.spark.read.schema(DELTA).parquet(self.path)
        except AnalysisException:  # no batch yet
            return self.spark.createDataFrame([], DELTA)

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes; False if it was committed before. Every batch leaves a row,
        even an empty one. If two runs commit the same batch at once, only one of them counts."""
        if self._deltas().where(F.col("batch") == batch).head():
            return False
        mark = self.spark.createDataFrame([(0, 0)], "documents bigint, tokens bigint")
        (signed_tokens(changes, self.tokenizers).unionByName(mark, allowMissingColumns=True)
         .select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "documents", "tokens")
         .coalesce(1).write.mode("append").parquet(self.path))
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all batches."""
        deltas = self._deltas()
        counted = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (deltas.join(counted, ["batch", "attempt"]).where("tokenizer is not null").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))


def token_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all ``documents``, less those of texts that occur in an earlier document.

    One batch inserts every document; a second deletes the later copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "text")
    names = docs.select("doc_id", F.md5("text").alias("name")).where("name is not null")
    first = names.groupBy("name").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = names.join(first, "name").where("doc_id <> first").select("doc_id")
    rollup = TokenRollup(spark, f"{new_work_dir(spark, 'rollup')}/deltas", {"byte_bpe_50k": vocabulary("byte_bpe_50k.json")})
    rollup.apply("insert", docs.withColumn("sign", F.lit(1)))
    rollup.apply("copies", docs.join(later, "doc_id", "left_semi").withColumn("sign", F.lit(-1)))
    return rollup.totals()
