"""Manifests against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm import merkle as mk

FIELDS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(digests):
    """The root, and for each leaf the digests beside its path, level by level."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 3
            paths[i] += [n for j, n in enumerate(nodes[start : start + 3], start) if j != place]
            at[i] = place // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf_of(*r)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, tops = grow([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for (known, key, leaf), path in zip(sorted(groups[s]), trees[s][1]):
            out.append((key if known else None, leaf, trees[s][0], root, sha(*path, *top)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [2, 6])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(mk, "LEVELS", levels)
    rng = random.Random(levels)
    rows = [(i, rng.choice(["web", "web", "é", "", None, f"s{i % 20}"]), f"text {i}\n") for i in range(200)]
    rows += [(300, "lone", None), (None, "web", ""), (7, "web", "again"), (300, "lone", None), (301, "single", "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string").withColumn("digest", mk.F.lit("clash"))
    found = mk.prove(docs.repartition(3), "doc_id", "source", FIELDS).collect()
    assert sorted([(r.id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found], key=repr) == plain(rows)
    assert all(r.folded_root == r.root == mk.fold(r.leaf, r.proof) for r in found)


def test_changed_copies_lead_elsewhere(spark):
    docs = spark.createDataFrame([(i, "s", "a\nb" if i % 2 else "ab") for i in range(10)], "doc_id int, source string, text string")
    copies = docs.withColumn("copied", mk.F.translate("text", "\n", ""))
    found = mk.prove(copies, "doc_id", "source", FIELDS, ["doc_id", "source", "copied"], with_proofs=False).collect()
    assert {r.id for r in found if r.folded_root != r.root} == {1, 3, 5, 7, 9}


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id int, source string, text string")
    (r,) = mk.prove(one, "doc_id", "source", FIELDS).collect()
    assert (r.leaf, r.proof, r.proof_sha256) == (r.root, "", sha()) and r.folded_root == r.root
    assert mk.prove(one.limit(0), "doc_id", "source", FIELDS).count() == 0
