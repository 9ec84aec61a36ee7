"""Mixing sources to target weights over a tree such as domain, language, source.

Weights are relative among siblings and spread a token budget from the root to the leaves. A node
that holds less than its share leaves the rest to its siblings; only what they cannot take either
goes to the siblings of their parent. A leaf then takes its share from seeded *epochs*: whole
passes over its documents, and of the last one a prefix in a shuffled order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import stored

CELLS = 4096  # a leaf's order is cut into so many parts; only one of them is sorted
MISSING = "(none)"


def token_count(text: Column) -> Column:
    """Words of a text, the measure of budgets when no token column is given."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _share_out(nodes: DataFrame, parent: Column) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, none getting more than its ``capacity``.

    With siblings in the order in which they fill up, the share of a unit of weight is largest
    just where the remaining ones have room for all that is left."""
    siblings = Window.partitionBy(parent)
    filling = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), "path")
    before = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("unit", F.try_divide(F.col("budget") - before, onward))
            .withColumn("unit", F.greatest(F.max("unit").over(siblings), F.lit(0.0)))
            .withColumn("budget", F.least("capacity", F.coalesce(F.col("weight") * F.col("unit"), F.lit(0.0)))))


def leaf_budgets(leaves: DataFrame, depth: int, weights: dict[tuple, float], budget: float, epochs: int) -> DataFrame:
    """``path``, ``tokens`` and ``budget`` of each leaf. ``leaves``: path (array) and tokens.

    What lies below a node of weight 0 is left out, and counts for no capacity."""
    for path in (k for k, w in weights.items() if not w):
        leaves = leaves.where(F.slice("path", 1, len(path)) != F.array(*[F.lit(str(x)) for x in path]))
    given = leaves.sparkSession.createDataFrame([([str(x) for x in k], float(w)) for k, w in weights.items()],
                                                "path array<string>, weight double")
    above = leaves.select(F.array().cast("array<string>").alias("parent"), F.lit(float(budget)).alias("budget")).distinct()
    for level in range(1, depth + 1):
        nodes = (leaves.groupBy(F.slice("path", 1, level).alias("path"))
                 .agg((F.sum("tokens") * F.lit(float(epochs))).alias("capacity"))
                 .join(given, "path", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
                 .withColumn("parent", F.slice("path", 1, level - 1)).join(above, "parent"))
        above = _share_out(nodes, F.col("parent")).select(F.col("path").alias("parent"), "budget")
    return leaves.join(above.withColumnRenamed("parent", "path"), "path")


def mix_sources(docs: DataFrame, levels: list[Column], weights: dict[tuple, float], share: float = 1.0,
                epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                tokens: Column | None = None, epoch_col: str = "epoch") -> DataFrame:
    """Select documents so that tokens follow the weights of the tree that ``levels`` span.

    ``weights`` maps a path (values from the first level on) to its weight among siblings; others
    weigh 1, and 0 leaves a node out. The budget is ``share`` times the tokens of ``docs``; no
    document is taken more than ``epochs`` times. Returns the columns of ``docs`` and ``epoch_col``
    (from 0), a row for each time a document is taken. A null in a level is a value of its own.
    Documents without tokens come with each whole epoch. Repeated rows are taken or left together."""
    path = F.array(*[F.coalesce(x.cast("string"), F.lit(MISSING)) for x in levels])
    slim = stored(docs.select(path.alias("path"), F.col(id_col).alias("id"),
                              (token_count(F.col(text_col)) if tokens is None else tokens).alias("tokens")), "tokens")
    leaves = stored(slim.groupBy("path").agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    planned = leaf_budgets(leaves, len(levels), weights, share * total, epochs).where("budget > 0")
    planned = stored(planned.withColumn("whole", F.floor(F.try_divide("budget", "tokens") + 1e-9).cast("int"))
                     .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")).drop("tokens"), "budgets")

    def draw(whole, identity):
        return F.xxhash64(F.lit(seed), whole, identity)

    cell = F.shiftright("draw", 64 - CELLS.bit_length() + 1)
    drawn = slim.join(planned, "path").withColumn("draw", draw(F.col("whole"), F.col("id"))).withColumn("cell", cell)
    cells = drawn.groupBy("path", "cell").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy("path").orderBy("cell"))
    split = (cells.withColumn("upto", upto).where("upto > rest").groupBy("path")
             .agg(F.min(F.struct("cell", (F.col("upto") - F.col("n")).alias("before"))).alias("at"))
             .select("path", "at.cell", "at.before"))
    inside = drawn.join(split, ["path", "cell"])
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy("path").orderBy("draw"))
    # The first document that no longer fits ends the prefix.
    cuts = inside.withColumn("upto", upto).where("upto > rest").groupBy("path").agg(F.min("draw").alias("cut"))
    plan = stored(planned.join(cuts, "path", "left").select(F.col("path").alias("_path"), F.col("whole").alias("_whole"),
                                                            F.coalesce("cut", F.lit(-(1 << 63))).alias("_cut")), "cuts")
    taken = F.col("_whole") + (draw(F.col("_whole"), F.col(id_col)) < F.col("_cut")).cast("int")
    return (docs.withColumn("_path", path).join(plan, "_path").withColumn("_taken", taken).where("_taken > 0")
            .select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_taken") - 1)).alias(epoch_col)))


def form(text: Column) -> Column:
    """The domain of a text by its form: ``long`` from 4,000 characters on, else ``short``."""
    return F.when(F.char_length(text) >= 4000, "long").otherwise("short")


#: Long texts and the smaller languages count for more than their share of the corpus.
WEIGHTS = {("long",): 2.0, ("short",): 1.0} | {
    (form, lang): weight for form in ("long", "short")
    for lang, weight in {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}.items()}


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` mixed over form, language and source, up to four epochs each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(docs, [form(F.col("text")), F.col("lang"), F.col("source")], WEIGHTS)
    return mixed.select("doc_id", form(F.col("text")).alias("form"), "lang", "source", "epoch", token_count(F.col("text")).alias("tokens"))
