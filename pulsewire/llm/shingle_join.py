"""Similarity join of documents on word shingles, with token-combination prefixes.

Shingles are ordered from rare to frequent. Two sets that are alike enough share a shingle
within a short prefix of that order, so

* a *rare* shingle of a document's prefix is indexed alone;
* where the prefix reaches into *frequent* shingles (in ``frequent_from`` documents or more),
  it is extended over all of them and *combinations* of them are indexed instead: a single
  frequent shingle would bring together documents that merely quote the same passage.

A shingle found in one document only has no partner and is not indexed. Documents that share
an index entry are compared exactly. Within an entry, everyone is compared with one member
first; after that, only members that are not yet in the same component are compared, and of
these only pairs whose *sketches* leave room for a link. A sketch holds, for each of
``SKETCH_BITS`` classes of shingles, whether the set has an odd number of them: two sets differ
in at least as many shingles as their sketches differ in bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.components import components, stored
from pulsewire.llm.hashing import mix, shingle_sets
from pulsewire.llm.shards import QUESTION, answer, ask, count_all, text_shards

WIDTH, PERCENT, FREQUENT_FROM = 5, 75, 128
PAIRS_UP_TO = 24  # so many frequent shingles are indexed in all pairs, more of them in groups
GROUPS = 40
SKETCH_BITS = 512
SKETCH = [f"bits{k}" for k in range(SKETCH_BITS // 64)]


def least_overlap(size, percent: int):
    """The shingles that a set of ``size`` must share with any partner."""
    return (size * percent + 99) // 100


def _groups(frequent: np.ndarray, parts: int) -> np.ndarray:
    """Entries for the groups into which a hash deals ``frequent``: one to two in a group.

    ``parts``: the number of groups, a power of two. A shingle in
    one set only spoils one group, so two sets that differ in a quarter of their union agree on
    nearly half of the groups; the first ``GROUPS`` all differ with a chance below 1e-10."""
    part = mix(frequent + np.uint64(1)) % np.uint64(parts)
    frequent, part = frequent[part < GROUPS], part[part < GROUPS]
    if not len(part):
        return frequent
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
    return mix(np.add.reduceat(mix(frequent[order]), cuts) + part[order][cuts] * np.uint64(parts))


def sketch(names: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of shingles of each class, packed into signed 64-bit words."""
    odd = np.bincount((mix(names) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(percent: int):
    """A condition on two rows ``l`` and ``r``: nothing in sizes and sketches rules a link out.

    Linked sets differ in at most (100 - percent) / (100 + percent) of the sum of their sizes, and share
    only shingles that more than one document has (``shared``)."""
    total = F.col("l.size") + F.col("r.size")
    differ = sum((F.bit_count(F.col(f"l.{b}").bitwiseXOR(F.col(f"r.{b}"))) for b in SKETCH), F.lit(0))
    return ((F.least("l.shared", "r.shared") * (100 + percent) >= total * percent)
            & (differ * (100 + percent) <= total * (100 - percent)))


def index_entries(names: np.ndarray, counts: np.ndarray, percent: int, frequent_from: int) -> np.ndarray:
    """The entries under which a set is indexed. ``counts``: in how many documents each is."""
    order = np.lexsort((names, counts))
    names, counts = names[order], counts[order]
    need = least_overlap(len(names), percent)
    if (counts > 1).sum() < need:  # no partner can share enough
        return names[:0]
    head = slice(0, len(names) - need + 1)
    rare = names[head][(counts[head] > 1) & (counts[head] < frequent_from)]
    frequent = names[counts >= frequent_from]
    f = len(frequent)
    if f < need:  # a partner must share a rare shingle
        return rare
    entries = [rare]
    if f == 1:
        entries.append(mix(frequent))
    elif f <= PAIRS_UP_TO:
        a, b = np.triu_indices(f, 1)
        low, high = np.minimum(frequent[a], frequent[b]), np.maximum(frequent[a], frequent[b])
        entries.append(mix(low * np.uint64(3) + mix(high)))
    most = f * 100 // percent  # a partner may have so many
    if most > PAIRS_UP_TO:
        # For partners of either size, as the number of groups follows from it.
        entries += [_groups(frequent, n) for n in {1 << (k - 1).bit_length() - 1 for k in (f, most)}]
    return np.concatenate(entries)


def _indexed(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int, frequent_from: int):
    """Distinct texts with set size and, for those that have any, entries and shingles; and copies."""
    shards = text_shards(docs, id_col, text_col)
    bits = shards.bits

    def count(shard, ids, texts, _):
        sets = shingle_sets(texts, width)
        names, n = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
        return ask(shard, names, bits, np.uint32, lambda a, b: n[a:b].astype(np.uint32).tobytes())

    def index(shard, ids, texts, answers):
        sets = shingle_sets(texts, width)
        names = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64))
        counts = [answers[0][np.searchsorted(names, s)] for s in sets]
        entries = [index_entries(s, c, percent, frequent_from) if len(s) else s for s, c in zip(sets, counts)]
        sketches = np.array([sketch(s) for s in sets], np.int64).reshape(len(sets), len(SKETCH))
        return pa.table({"id": pa.array(ids, pa.int64()), "size": pa.array([len(s) for s in sets], pa.int64()),
                         "shared": pa.array([int((c > 1).sum()) for c in counts], pa.int64()),
                         "common": pa.array([c.mean() if len(c) else 0.0 for c in counts], pa.float64()),
                         "entries": pa.array([e.view(np.int64) for e in entries], pa.list_(pa.int64())),
                         "names": pa.array([s.tobytes() if len(e) else None for s, e in zip(sets, entries)], pa.binary()),
                         **{b: pa.array(sketches[:, k]) for k, b in enumerate(SKETCH)}})

    counted = answer(shards.visit(shards.notes(), count, QUESTION), count_all, np.uint32)
    return (stored(shards.visit(shards.notes(counted), index,
                                "id bigint, size bigint, shared bigint, common double, entries array<bigint>, names binary, "
                                + ", ".join(f"{b} bigint" for b in SKETCH)), "shingles"),
            shards.copies)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are alike enough, compared in full."""
    def compare(batches):
        for t in batches:
            keep = []
            for x, y in zip(t["x"], t["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield t.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("names").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("names").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                      percent: int = PERCENT, frequent_from: int = FREQUENT_FROM) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col``, ``n_shingles`` (size of the set) and ``component_id``: the least id
    reachable over links, the document's own included. Texts without words (null, empty, only
    spaces) have no shingles and stay alone. Rows without an id are left out; an id that occurs
    more than once gets one row, for the least of its texts."""
    indexed, copies = _indexed(docs, id_col, text_col, width, percent, frequent_from)
    sets = indexed.where("names is not null").select("id", "size", "names")
    entries = indexed.select("id", "size", "common", F.explode("entries").alias("entry"))
    # The member with the most common shingles is the one most likely to be like all others.
    hubs = (entries.groupBy("entry").agg(F.max(F.struct("common", -F.col("id"))).alias("top"), F.count("*").alias("n"))
            .where("n > 1").select("entry", (-F.col("top.col2")).alias("hub")))
    members = stored(entries.drop("common").join(hubs, "entry"), "entries")
    alike = f"least(size, other) * 100 >= {percent} * greatest(size, other)"
    stars = (members.where("id <> hub").select("id", "size", "hub").distinct()
             .join(sets.select(F.col("id").alias("hub"), F.col("size").alias("other")), "hub").where(alike)
             .select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct())
    links = stored(_links(stars, sets, percent), "links")
    groups = components(links)

    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "entry", "id", F.coalesce("component", "id").alias("component"))
    open_entries = (grouped.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("entry"))
    unsettled = stored(grouped.join(open_entries, "entry")
                       .join(indexed.where("names is not null").select("id", "size", "shared", *SKETCH), "id"), "unsettled")
    pairs = (unsettled.alias("l").join(unsettled.alias("r"), "entry")
             .where("l.id < r.id and l.component <> r.component").where(may_link(percent))
             .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct())
    more = stored(_links(pairs.join(stars, ["a", "b"], "left_anti"), sets, percent), "links")
    groups = components(groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
                        .unionByName(more))

    firsts = indexed.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "size", F.coalesce("component", "id").alias("component"))
    later = (copies.withColumnRenamed("id", "copy").join(firsts.withColumnRenamed("id", "first"), "first")
             .select(F.col("copy").alias("id"), "size", F.when(F.col("size") == 0, F.col("copy"))
                     .otherwise(F.col("component")).alias("component")))
    return firsts.unionByName(later).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                                            F.col("component").alias("component_id"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
