"""Near-duplicate embeddings, found exactly by a dual traversal of cover trees.

Vectors are compared on the unit sphere, where a cosine of ``least`` is a distance. Each large
label gets a cover tree: nested sets of centres, chosen from a bounded sample, whose radii halve
from level to level. Every vector then goes to its nearest leaf, and the true covering radius of
each leaf is measured over all its vectors. Walking the tree against itself drops every pair of
nodes whose balls lie too far apart; only vectors of the remaining pairs of leaves are compared.
The sample shapes the tree, never the result. A small label, and each block of a large leaf, is
compared with itself by the same walk over a tree of all its vectors.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.components import components, stored

LEAST_COSINE = 0.98
BLOCK = 2_000  # vectors compared at once with as many others
LEAF = 64  # vectors in a leaf of a block's own tree, on average
SAMPLE_ROWS, MAX_LEAVES = 16_384, 512


def chord(cosine: float) -> float:
    """Distance of two unit vectors with this cosine."""
    return float(np.sqrt(max(0.0, 2 - 2 * cosine)))


def _unit(column) -> np.ndarray:
    """A column of equally long vectors as unit rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


class CoverTree:
    """Centres in the order of farthest-first choice: those before any level's end form its net."""

    def __init__(self, sample: np.ndarray, leaves: int):
        chosen, gap, radii = [0], np.linalg.norm(sample - sample[0], axis=1), [2.0]
        while len(chosen) < min(leaves, len(sample)) and gap.max() > 0:
            radii.append(float(gap.max()))
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        self.centres = sample[chosen]
        self.ends = [1]  # of the levels; the radius halves from one to the next
        radius = 1.0
        while self.ends[-1] < len(chosen):
            self.ends.append(max(self.ends[-1], int((np.array(radii) > radius).sum())))
            radius /= 2

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leaf = (vectors @ self.centres.T).argmax(1)
        return leaf, np.linalg.norm(vectors - self.centres[leaf], axis=1)

    def close_leaves(self, reach: np.ndarray, distance: float) -> np.ndarray:
        """Pairs of leaves that may hold vectors within ``distance``. ``reach``: covering radii."""
        gaps = np.sqrt(np.maximum(0, 2 - 2 * self.centres @ self.centres.T))
        covers, children = [reach], []
        for upper, lower in zip(self.ends[-2::-1], self.ends[:0:-1]):  # from the leaves up
            parent = gaps[:lower, :upper].argmin(1)
            parent[:upper] = np.arange(upper)
            cover = np.zeros(upper)
            np.maximum.at(cover, parent, gaps[np.arange(lower), parent] + covers[0])
            covers.insert(0, cover)
            children.insert(0, [np.flatnonzero(parent == k) for k in range(upper)])
        pairs = np.array([[0, 0]])
        for below, cover in zip(children, covers[1:]):
            pairs = np.concatenate([np.stack(np.meshgrid(below[a], below[b], indexing="ij"), -1).reshape(-1, 2)
                                    for a, b in pairs])
            pairs = np.unique(np.sort(pairs, axis=1), axis=0)
            a, b = pairs.T
            pairs = pairs[(a == b) | (gaps[a, b] <= cover[a] + cover[b] + distance + 1e-9)]
        return pairs


def _pairs_within(vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of each link within a block, found by walking a cover tree of the block's own vectors."""
    tree = CoverTree(vectors, -(-len(vectors) // LEAF))
    leaf, gap = tree.nearest(vectors)
    reach, sizes = np.zeros(len(tree.centres)), np.bincount(leaf, minlength=len(tree.centres))
    np.maximum.at(reach, leaf, gap)
    members = np.split(np.argsort(leaf, kind="stable"), np.cumsum(sizes)[:-1])
    ends = []
    for a, b in tree.close_leaves(reach, chord(least)):
        near = vectors[members[a]] @ vectors[members[b]].T >= least
        i, j = np.nonzero(np.triu(near, 1) if a == b else near)
        ends.append((members[a][i], members[b][j]))
    return tuple(np.concatenate(side) for side in zip(*ends))


def _links(table: pa.Table, least: float) -> pa.Table:
    """Links within a unit of work: each vector's number of links and the least id it hangs on."""
    side = table["side"].to_numpy()
    vectors, ids, copies = _unit(table["vector"]), table["id"].to_numpy(), table["copies"].to_numpy()
    if side[0] == 0:  # a block against itself
        a, b = _pairs_within(vectors, least)
    else:
        left, right = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= least)
        a, b = left[a], right[b]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
    has = links > 0
    return pa.table({"id": pa.array(ids[has]), "links": pa.array(links[has].astype(np.int64)), "low": pa.array(low[has])})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns for every row ``id_col``, ``n_links`` (other rows linked directly), ``component_id``
    (least id reachable) and ``kept`` (true for that least one). Rows with a null label, or a
    vector that is null, empty, zero or holds nulls or non-finite numbers, link with nothing, nor
    do vectors of different lengths. Equal vectors are compared once."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    named = rows.where(usable).withColumn("label", F.concat_ws(" ", F.size("vector"), "label"))
    distinct = stored(named.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    large = {r.label: r["count"] for r in distinct.groupBy("label").count().where(f"count > {2 * BLOCK}").collect()}
    share = min(1.0, SAMPLE_ROWS / max(1, sum(large.values())))
    sample = defaultdict(list)
    if large:
        tops = spark.createDataFrame([(k,) for k in large], "label string")
        picked = (distinct.join(tops, "label", "left_semi").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
                  .select("label", "vector").limit(2 * SAMPLE_ROWS))
        for r in picked.toLocalIterator():
            sample[r.label].append(r.vector)
    trees = {k: CoverTree(_unit(pa.array(v)), min(MAX_LEAVES, -(-large[k] // BLOCK))) for k, v in sample.items()}

    def descend(batches):
        for batch in batches:
            labels = np.array(batch["label"].to_pylist(), object)
            leaf, gap = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for label in set(labels) & trees.keys():
                own = np.flatnonzero(labels == label)
                leaf[own], gap[own] = trees[label].nearest(_unit(batch["vector"].take(pa.array(own))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(gap)], [*batch.schema.names, "leaf", "gap"])

    placed = stored(distinct.mapInArrow(descend, "label string, vector array<double>, id bigint, copies bigint, leaf int, "
                                                 "gap double"), "leaves")
    leaves = placed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                                 F.max("gap").alias("reach"))
    reach = {k: np.zeros(len(t.centres)) for k, t in trees.items()}
    for r in leaves.join(spark.createDataFrame([(k,) for k in trees], "label string"), "label", "left_semi").collect():
        reach[r.label][r.leaf] = r.reach
    close = [(k, int(a), int(b)) for k, t in trees.items() for a, b in t.close_leaves(reach[k], chord(least)) if a != b]

    # Units of work: pairs of blocks, from one leaf or from two close ones.
    own = leaves.select("label", F.col("leaf").alias("a"), F.col("leaf").alias("b"), F.col("blocks").alias("m"),
                        F.col("blocks").alias("n"))
    cross = (spark.createDataFrame(close, "label string, a int, b int")
             .join(leaves.select("label", F.col("leaf").alias("a"), F.col("blocks").alias("m")), ["label", "a"])
             .join(leaves.select("label", F.col("leaf").alias("b"), F.col("blocks").alias("n")), ["label", "b"]))
    units = (own.unionByName(cross).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("m") - 1)))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).where("a < b or i <= j"))
    itself = (F.col("a") == F.col("b")) & (F.col("i") == F.col("j"))
    parts = units.withColumn("unit", F.struct("label", "a", "b", "i", "j")).withColumn("part", F.explode(F.when(
        itself, F.array(F.struct(F.col("a").alias("leaf"), F.col("i").alias("block"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("a").alias("leaf"), F.col("i").alias("block"), F.lit(1).alias("side")),
                F.struct(F.col("b").alias("leaf"), F.col("j").alias("block"), F.lit(2).alias("side"))))))
    blocked = placed.join(leaves.select("label", "leaf", "blocks"), ["label", "leaf"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    work = blocked.join(parts.select("label", "part.*", F.xxhash64("unit").alias("unit")), ["label", "leaf", "block"])
    found = stored(work.select("unit", "side", "id", "copies", "vector").groupBy("unit")
                   .applyInArrow(lambda t: _links(t, least), "id bigint, links bigint, low bigint"), "links")

    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    firsts = (distinct.join(totals, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = named.join(firsts, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all ``embeddings``, within each label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
