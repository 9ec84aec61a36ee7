"""A hash tree over a dataset, by which single rows can be proved and changed rows told.

Rows are leaves, in order within their group (a language, say); every two neighbours are hashed
into a node above them, up to the root of the group, and the groups' roots likewise up to one root.

The tree is *persistent*: a changed leaf makes a new version that copies only the leaf's ancestors
and shares all other nodes. It is built in aligned blocks of ``BLOCK`` neighbours. One task builds
a block's nodes and copies the ancestors of its changed leaves within the block; the tops of the
blocks are the leaves of the same work one storey up. There are ``BLOCK`` times fewer of them on each
storey, and no task ever sees more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import stored

LEVELS = 10
BLOCK = 1 << LEVELS
STEP = "struct<before: string, after: string>"  # a node's sibling to the left or right, else empty


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row, lowercase hex: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Tree:
    """The nodes over neighbouring leaves, ``levels`` high; a last node without a partner rises alone."""

    def __init__(self, leaves: list[str], levels: int):
        self.nodes = [leaves]
        for _ in range(levels):
            below = self.nodes[-1]
            self.nodes.append([digest("".join(below[k:k + 2])) for k in range(0, len(below), 2)])

    def path(self, leaf: int) -> list[tuple[str, str]]:
        """For each level what stands before and after the leaf's ancestor under their common parent."""
        steps = []
        for level in self.nodes[:-1]:
            steps.append((level[leaf - 1], "") if leaf % 2 else ("", "".join(level[leaf + 1:leaf + 2])))
            leaf //= 2
        return steps

    def version(self, leaf: int, changed: str) -> list[str]:
        """The copied ancestors, upwards, of the version in which ``leaf`` is ``changed``."""
        copies = [changed]
        for before, after in self.path(leaf):
            copies.append(digest(before + copies[-1] + after))
        return copies[1:]


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_at``, each row's position within its ``_group``, and ``_size``, how many rows the group has.

    Rows are dealt in ranges of (group, order), so a group may spread over any number of tasks; only the
    number of rows of each group in each range is summed up over ranges."""
    keys = ["_group", *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    rows = stored(ranges, "ranked").withColumn("_range", F.shiftright("_id", 33))
    counts = rows.groupBy("_group", "_range").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    group = Window.partitionBy("_group")
    starts = counts.select("_group", "_range", F.sum("_n").over(group).alias("_size"), (
        F.sum("_n").over(group.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (rows.join(starts, ["_group", "_range"]).withColumn("_at", F.col("_id") + F.col("_shift"))
            .drop("_id", "_range", "_shift"))


def _storey(nodes: DataFrame, keep: list[str], changes: bool) -> DataFrame:
    """Build the blocks over ``nodes`` (``_group``, ``_at``, ``_size``, ``_node`` and perhaps ``_found``).

    Adds ``_top``, the block's top node, and ``_path`` up to it or, with ``changes``, only the siblings'
    digests in a row as ``_siblings`` and the ``_copies`` of ancestors if ``_found`` differs from ``_node``."""
    types = dict(nodes.dtypes)
    columns = ["_group", "_at", "_size", "_node", *keep]
    out = {c: types[c] for c in columns} | {"_top": "string"} | (
        {"_siblings": "string", "_copies": "array<string>"} if changes else {"_path": f"array<{STEP}>"})

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("_at")
        leaves = table["_node"].to_pylist()
        tree = Tree(leaves, min(LEVELS, (table["_size"][0].as_py() - 1).bit_length()))
        made = table.select(columns).append_column("_top", pa.array([tree.nodes[-1][0]] * len(leaves)))
        paths = [tree.path(k) for k in range(len(leaves))]
        if not changes:
            steps = [[{"before": b, "after": a} for b, a in path] for path in paths]
            return made.append_column("_path", pa.array(steps, pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))))
        copies = [None if found == leaf else tree.version(k, found)
                  for k, (leaf, found) in enumerate(zip(leaves, table["_found"].to_pylist()))]
        return (made.append_column("_siblings", pa.array(["".join(b + a for b, a in path) for path in paths], pa.string()))
                .append_column("_copies", pa.array(copies, pa.list_(pa.string()))))

    nodes = nodes.withColumn("_block", F.expr(f"_at div {BLOCK}"))
    return (nodes.groupBy("_group", "_block").applyInArrow(build, ", ".join(f"`{n}` {t}" for n, t in out.items()))
            .withColumn("_block", F.expr(f"_at div {BLOCK}")))


def _tops(storey: DataFrame) -> DataFrame:
    """The tops of blocks as the nodes of the next storey."""
    return storey.where(F.col("_at") % BLOCK == 0).select(
        "_group", F.col("_block").alias("_at"), F.expr(f"(_size + {BLOCK - 1}) div {BLOCK}").alias("_size"),
        F.col("_top").alias("_node"))


def _paths(nodes: DataFrame) -> DataFrame:
    """``_group``, ``_at``, ``_path`` and ``_root``: how each node leads up to the root of its group."""
    here = stored(_storey(nodes, [], changes=False), "storey")
    if (here.agg(F.max("_size")).first()[0] or 0) <= BLOCK:
        return here.select("_group", "_at", "_path", F.col("_top").alias("_root"))
    above = _paths(_tops(here)).select("_group", F.col("_at").alias("_block"), F.col("_path").alias("_on"), "_root")
    return here.join(above, ["_group", "_block"]).select("_group", "_at", F.concat("_path", "_on").alias("_path"), "_root")


def merkle_proofs(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
                  found_col: str = "found") -> DataFrame:
    """Build the tree over the digests ``leaf_col`` and a version for each row whose ``found_col`` differs.

    Leaves stand in ascending order of ``id_col`` (null first; equal ids by digest) within ``group_col``,
    groups in bytewise order of their text (null first). A null digest counts as an empty text.

    Returns for each row ``id_col``, ``leaf``, ``subroot`` (its group's), ``root``, ``siblings`` (digests
    along the path from the leaf to the root, in a row), ``copies`` (the new ancestors of the row's
    version, upwards; null if nothing changed) and ``version_root``. An empty table has no rows."""
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(rows.select(group.alias("_group"), F.col(id_col).alias("_key"), *(
        F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in [(leaf_col, "_node"), (found_col, "_found")])), "leaves")
    bottom = stored(_storey(numbered(leaves, ["_key", "_node"]), ["_key", "_found"], changes=True), "storey")
    inner = stored(_paths(_tops(bottom)), "paths")

    roots = inner.where("_at = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("_root").alias("_node"))
    roots = stored(numbered(roots, ["_name"]), "roots")
    outer = (_paths(roots.drop("_name")).join(roots.select("_at", "_name"), "_at")
             .select(F.col("_name").alias("_group"), F.col("_path").alias("_out"), F.col("_root").alias("root")))
    upper = inner.join(outer, "_group").select("_group", F.col("_at").alias("_block"), F.col("_root").alias("subroot"), "root",
                                               F.concat("_path", "_out").alias("_path"))

    # A changed row's version goes on above its block: one copy for each step of the shared path.
    version = F.aggregate("_path", F.concat(F.array("_found"), F.col("_copies")), lambda made, step: F.concat(
        made, F.array(F.sha2(F.concat(step.before, F.element_at(made, -1), step.after), 256))))
    joined = bottom.join(upper, ["_group", "_block"]).withColumn("_version", version)  # null for a row without copies
    return joined.select(
        F.col("_key").alias(id_col), F.col("_node").alias("leaf"), "subroot", "root",
        F.concat("_siblings", F.array_join(F.transform("_path", lambda s: F.concat(s.before, s.after)), "")).alias("siblings"),
        F.expr("slice(_version, 2, size(_version) - 1)").alias("copies"),
        F.coalesce(F.expr("element_at(_version, -1)"), "root").alias("version_root"))


def audit_rows(rows: DataFrame, columns: list[str], found: dict[str, str], id_col: str = "doc_id",
               group_col: str = "lang") -> DataFrame:
    """Check rows, as found, against the tree over what was recorded of them.

    ``columns``: the recorded values, in the order in which they are hashed. ``found`` names, for a
    column, the one that holds its value as found; columns not named there are taken as unchanged.

    Returns ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the siblings on the
    path), ``folded_root`` (the root that the row as found leads to) and ``verified``."""
    leaf = row_digest([F.col(c) for c in columns])
    same = F.lit(True)
    for recorded, now in found.items():
        same &= F.col(recorded).eqNullSafe(F.col(now))
    changed = F.when(same, leaf).otherwise(row_digest([F.col(found.get(c, c)) for c in columns]))
    proofs = merkle_proofs(rows.select(id_col, group_col, leaf.alias("_leaf"), changed.alias("_as_found")), id_col, group_col,
                           "_leaf", "_as_found")
    return proofs.select(id_col, "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
                         F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"))
