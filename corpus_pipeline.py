"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns what goes on; ``run``
writes every stage to the shared work folder, so a failed stage starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.components import stored
from pulsewire.llm.language_id import UNDETERMINED, fit_languages, language_of, language_sample
from pulsewire.llm.packing import pack_documents
from pulsewire.llm.secret_scan import SecretForest, example_findings, mask_secrets
from pulsewire.llm.shingle_join import similar_documents
from pulsewire.llm.source_mixing import WEIGHTS, form, mix_sources

MIXED_SHARE = 0.9  # of the tokens, so that the weights can leave something out


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts without one (no letters) go."""
    trees = fit_languages(language_sample(docs))
    found = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), trees).alias("found"))
    return found.where(F.col("found.lang") != UNDETERMINED).select(
        *(F.col("found.lang" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Every row is a document of its own, also one whose id is repeated, or missing (which comes last)."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    first = (rows.select("_row", order.alias("order")).join(similar_documents(rows, id_col="_row"), "_row")
             .groupBy("component_id").agg(F.min("order").alias("order")).select("order._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in texts; every document stays."""
    masked = mask_secrets(docs, SecretForest(example_findings(spark)))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring forms, languages and sources closer to their target weights; nothing is repeated."""
    levels = [form(F.col("text")), F.col("lang"), F.col("source")]
    return mix_sources(docs, levels, WEIGHTS, share=MIXED_SHARE, epochs=1, epoch_col="_epoch").drop("_epoch")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the pieces of all documents in sequences of equal length."""
    return pack_documents(docs)


STAGES = [("language", identify_languages), ("near copies", drop_near_copies), ("secrets", hide_secrets), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
