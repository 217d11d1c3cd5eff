"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from marquee.llm import near_duplicates as nd
from marquee.llm.sketches import sketch
from marquee.llm.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size):
    """Component of every row, found by comparing all rows that have a shingle in common."""
    sets, parent, having = [shingles(t, size) for _, t in docs], list(range(len(docs))), {}
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i, own in enumerate(sets):
        for s in own:
            having.setdefault(s, []).append(i)
    for i, own in enumerate(sets):
        for j in {j for s in own for j in having[s] if j < i}:
            common = len(own & sets[j])
            if 100 * common >= 80 * (len(own) + len(sets[j]) - common):
                parent[find(i)] = find(j)
    smallest = {}
    for i, (key, _) in enumerate(docs):
        root = find(i)
        smallest[root] = min((k for k in (smallest.get(root), key) if k is not None), default=None)
    return sorted(((k, len(sets[i]), smallest[find(i)]) for i, (k, _) in enumerate(docs)), key=repr)


def grouped(found):
    rows = found.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=repr)


def made_up_documents():
    """Texts invented for this test: copies of a few originals with more and more words changed, in chains too."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcde") for _ in range(4))
    docs = []
    for n in (3, 4, 5, 30, 120, 120):
        text = [word() for _ in range(n)]
        for _ in range(60):
            docs.append(" ".join(rng.choice([w, w.upper()]) for w in text))
            changed = list(text)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(n)] = word()
            docs.append("\t".join(changed))
            if rng.random() < 0.1:
                text = changed
    rng.shuffle(docs)
    return [*enumerate(docs, 10), (1, None), (2, ""), (3, " \n"), (10, docs[0]), (None, docs[1]), (None, "alone here"), (4, "w " * 90_000)]


@pytest.mark.parametrize("crowded", [nd.CROWDED, 3])
def test_equals_brute_force_on_made_up_documents(spark, monkeypatch, crowded):
    monkeypatch.setattr(nd, "CROWDED", crowded)
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 as node", "2 as kept").repartition(3)
    assert grouped(nd.near_duplicates(df, 4)) == brute_force(docs, 4)


def test_finds_pairs_among_many_texts_on_one_template(spark):
    """Texts invented for this test: all share most words, and two of three have a near-duplicate."""
    rng = random.Random(4)
    say = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, docs = say(200), []
    for _ in range(300):
        own = say(12)
        docs += [" ".join(template + part) for part in (own + say(24), own + say(24), say(36))]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string").repartition(3)
    found = grouped(nd.near_duplicates(df, 4))
    assert {i: component for i, _, component in found} == {i: i - (i % 3 == 1) for i in range(len(docs))}


def test_equals_brute_force_on_landed_documents(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = [(r.doc_id, r.text) for r in read_table(spark, base, "documents").collect()]
    assert grouped(nd.near_duplicates_job(spark, base)) == brute_force(docs, 4)


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_sketches_estimate_similarity_and_fill_every_coordinate():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 3000, np.uint64)
    rows = sketch([pool[:1000], pool[250:1250], pool[:1], pool[:3]], 512)
    assert (rows != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.08


def test_texts_stay_in_place_when_pairs_meet_them(spark):
    docs = spark.createDataFrame([(i, f"made up text number {i}") for i in range(50)], "doc_id int, text string")
    sketches = nd.sketched(docs, 4).select("row_id", "text")
    joined = sketches.hint("merge").join(spark.range(50).withColumnRenamed("id", "row_id"), "row_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the ids alone
