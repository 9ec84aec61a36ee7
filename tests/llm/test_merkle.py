"""The hash tree against one built row by row."""

from hashlib import sha256

import pytest

from pulsewire.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at):
    """The root over ``nodes`` and, for each level, what stands before and after the node above ``at``."""
    steps = []
    while len(nodes) > 1:
        pair = nodes[at // 2 * 2:at // 2 * 2 + 2]
        steps.append(("".join(pair[:at % 2]), "".join(pair[at % 2 + 1:])))
        nodes = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        at //= 2
    return nodes[0], steps


def expected(rows):
    """(id, leaf, subroot, root, siblings, version root) of (id, group, size, text, size as found) rows."""
    groups = {}
    for i, group, size, text, now in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf([i, group, size, text]), leaf([i, group, now, text]), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in groups.values():
        g.sort()
    subroots = [climb([x[2] for x in groups[g]], 0)[0] for g in names]
    for k, g in enumerate(names):
        root, above = climb(subroots, k)
        for at, (_, _, own, now, i) in enumerate(groups[g]):
            steps = climb([x[2] for x in groups[g]], at)[1] + above
            folded = now
            for before, after in steps:
                folded = h(before, folded, after)
            yield i, own, subroots[k], root, h(*(b + a for b, a in steps)), folded, folded == root


@pytest.mark.parametrize("levels, sizes", [(10, {"en": 37, "de": 1, None: 2}), (2, {"en": 133, "de": 5, None: 64, "ü": 1, "": 3}),
                                           (1, {str(k): k for k in range(1, 14)}), (2, {"en": 17}), (2, {"en": 1})])
def test_matches_a_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    rows, i = [], 0
    for group, n in sizes.items():
        for _ in range(n):
            i += 1
            text = [None, "", "é" * (i % 5), f"text {i}"][i % 4]
            rows.append((i * 37 % 1009, group, i % 9, text, i % 9 + (i % 3 == 0)))
    rows += rows[:1] + [(None, rows[0][1], None, "no id", 1)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, size int, root string, now int").repartition(3)
    got = merkle.audit_rows(df, ["doc_id", "lang", "size", "root"], {"size": "now"})
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(rows)))


def test_a_version_copies_ancestors_only(spark):
    leaves = [h(str(k)) for k in range(11)]
    tree = merkle.Tree(leaves, 4)
    changed = merkle.Tree([*leaves[:6], h("new"), *leaves[7:]], 4)
    assert tree.version(6, h("new")) == [changed.nodes[k][6 >> k] for k in range(1, 5)]
    rows = [(k, "en", x, h("new") if k == 6 else x) for k, x in enumerate(leaves)]
    got = merkle.merkle_proofs(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, found string")).collect()
    assert {r.doc_id: r.copies for r in got} == {k: tree.version(6, h("new")) if k == 6 else None for k in range(11)}
    assert {r.doc_id for r in got if r.version_root != r.root} == {6}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle.audit_rows(df, ["doc_id", "lang", "text"], {}).collect() == []
