"""Document fingerprints by order min-hash: alike when texts share passages in the same order.

A text's *k-mers* are its runs of ``KMER`` words, each numbered by its occurrence so that repeats
count. The first bits of a hash deal them into ``SLOTS`` slots; each slot keeps its ``KEPT``
smallest, puts them back into text order and hashes them together. Moving passages around changes the slots, as it
changes the edit distance, while a plain min-hash would not notice.

Everything here is a column expression. Each step is a column of its own, because an expression
used inside a lambda would be evaluated again for each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import stored

KMER, SLOTS, KEPT = 3, 32, 2
REST = 64 - (SLOTS - 1).bit_length()  # bits of a hash after the slot's
SORTED = 16 * SLOTS  # of a long text, about so many k-mers with small hashes are sorted at first
WIDTH = 8  # hex digits of a slot
EMPTY = "-" * WIDTH
NEIGHBOUR_ROWS = 10_000

# How often the k-mer at place i of the sorted ones occurs before it: the farthest equal one,
# found by trying steps from large to small.
_OCCURRENCE = """if(i = 0 or _sorted[i - 1].name <> x.name, 0L, aggregate(sequence(0, 30), 0L, (n, b) ->
  if(i - n - shiftleft(1, 30 - b) >= 0 and get(_sorted, cast(i - n - shiftleft(1, 30 - b) as int)).name = x.name,
    n + shiftleft(1, 30 - b), n)))"""


def _least(dealt: str) -> Column:
    """The ``KEPT`` smallest of each slot, from an array sorted by hash."""
    return F.expr(f"filter({dealt}, (x, i) -> i < {KEPT} or shiftright({dealt}[i - {KEPT}].h, {REST}) <> shiftright(x.h, {REST}))")


def with_fingerprint(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add the fingerprint of ``text_col``: ``SLOTS`` groups of hex digits, dashes for unused slots.

    Null and empty texts have only dashes. Texts shorter than a k-mer count as one k-mer."""
    names = list(df.columns)
    steps = {
        "_words": F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"), ""),
        "_names": F.expr(f"if(size(_words) = 0, array(), transform(sequence(0, greatest(size(_words) - {KMER}, 0)), "
                         f"i -> xxhash64({', '.join(f'get(_words, i + {k})' for k in range(KMER))})))"),
        "_sorted": F.expr("if(size(array_distinct(_names)) = size(_names), null, "
                          "sort_array(transform(_names, (x, i) -> struct(x as name, i as at))))"),
        "_all": F.expr("if(_sorted is null, transform(_names, (x, i) -> struct(xxhash64(x, 0L) as h, i as at)), "
                       f"transform(_sorted, (x, i) -> struct(xxhash64(x.name, {_OCCURRENCE}) as h, x.at as at)))"),
        "_few": F.expr(f"if(size(_all) <= {2 * SORTED}, sort_array(_all), sort_array(filter(_all, x -> "
                       f"(x.h & {(1 << REST) - 1}L) < {float(SORTED << REST)}D / size(_all))))"),
        "_some": _least("_few"),
        # Should a slot of a long text have too few small hashes, all are sorted after all.
        "_dealt": F.expr(f"if(size(_all) <= {2 * SORTED} or size(_some) = {SLOTS * KEPT}, _some, sort_array(_all))"),
        "_least": _least("_dealt"),
        "_slots": F.expr(f"transform(_least, x -> cast(shiftright(x.h, {REST}) as int))"),
        # The last k-mer of a slot writes its digits; the first one, dashes for unused slots before it.
        out: F.rpad(F.expr(f"""array_join(transform(_least, (x, i) -> concat(
            repeat('{EMPTY}', _slots[i] - coalesce(get(_slots, i - 1), {-SLOTS // 2 - 1}) - 1),
            if(get(_slots, i + 1) = _slots[i], '', right(hex(xxhash64(transform(sort_array(transform(
              filter(slice(_least, greatest(i + 2 - {KEPT}, 1), least({KEPT}, i + 1)), y -> shiftright(y.h, {REST}) = _slots[i]),
              y -> struct(y.at as at, y.h as h))), y -> y.h))), {WIDTH})))), '')"""), SLOTS * WIDTH, "-"),
    }
    carried = list(names)
    for name, step in steps.items():
        # A step needs the last few before it at most.
        df = df.select(*carried, *[c for c in df.columns if c.startswith("_") and c not in names][-3:], step.alias(name))
    return df.select(*names, out)


def likeness(a: Column, b: Column) -> Column:
    """Share of slots, of those used by either fingerprint, that agree; 1 for two empty texts."""
    def slot(x, k):
        return F.substring(x, k * WIDTH + 1, WIDTH)

    same = sum((slot(a, k) == slot(b, k)).cast("int") for k in range(SLOTS))
    unused = sum(((slot(a, k) == EMPTY) & (slot(b, k) == EMPTY)).cast("int") for k in range(SLOTS))
    return F.when(unused == SLOTS, 1.0).otherwise((same - unused) / (SLOTS - unused))


def next_ids(ids: DataFrame) -> DataFrame:
    """``id`` and ``next``: the next smaller id; after the least comes the greatest.

    Ids are ordered within blocks of about ``NEIGHBOUR_ROWS``; only one row a block is ordered
    over all of them."""
    ids = ids.where("id is not null").distinct()
    low, high, n = ids.agg(F.min("id"), F.max("id"), F.count("*")).first()
    if not n:
        return ids.select("id", F.col("id").alias("next"))
    width = max(1, -(-(high - low + 1) // -(-n // NEIGHBOUR_ROWS)))
    blocked = ids.withColumn("block", F.floor((F.col("id") - F.lit(low)) / F.lit(width)))
    below = (blocked.groupBy("block").agg(F.max("id").alias("top"))
             .select("block", F.lag("top", 1, high).over(Window.orderBy("block")).alias("below")))
    own = F.lag("id").over(Window.partitionBy("block").orderBy("id"))
    return blocked.withColumn("own", own).join(below, "block").select("id", F.coalesce("own", "below").alias("next"))


def with_spliced_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text``, ``next`` and ``edited``: the text with its last third (rounded down, in code
    points) replaced by as many, or all, of the first code points of the next document.

    A row without id has no next document and just loses its last third. If an id occurs more than
    once, the least beginning counts for its neighbour."""
    every = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = every.where("id is not null")  # the same rows in both joins, so that they cross the network once
    order = next_ids(rows.select("id"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    asked = (rows.groupBy("id").agg(F.max(third).alias("need")).join(order, "id")
             .select(F.col("id").alias("for"), "next", "need"))
    heads = (rows.join(asked, rows.id == asked.next).select("for", F.expr("left(text, need)").alias("head"))
             .groupBy("for").agg(F.min("head").alias("head")))
    order = order.select(F.col("id").alias("for"), "next")
    spliced = rows.join(heads.join(order, "for"), F.col("id") == F.col("for")).select(
        "id", "text", "next", F.concat(F.left("text", F.char_length("text") - third), F.left("head", third)).alias("edited"))
    return spliced.unionByName(every.where("id is null").select(
        "id", "text", F.lit(None).cast("bigint").alias("next"),
        F.left("text", F.char_length("text") - third).alias("edited")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as ``id_col`` and ``fingerprint``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_fingerprint(rows, "text", "fingerprint").select(F.col("id").alias(id_col), "fingerprint")


def fingerprint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts, and how alike they are."""
    docs = with_spliced_text(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    both = with_fingerprint(with_fingerprint(docs, "text", "fingerprint").select(
        "id", "next", F.char_length("text").cast("bigint").alias("n_chars"), "edited", "fingerprint"),
        "edited", "edited_fingerprint").withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
    both = stored(both, "fingerprints")
    following = both.groupBy(F.col("id").alias("next")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return both.join(following, "next", "left").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next_fingerprint", "fingerprint")).alias("near_next"))
