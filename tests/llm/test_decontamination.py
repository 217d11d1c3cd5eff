"""Benchmark overlaps against a brute-force scan over every window."""

from __future__ import annotations

import random
import re

import pytest

from marquee.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = {}
    for key, text in items:
        w = words_of(text)
        if not w:
            continue
        for i in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[i : i + 10]), set()).update([] if key is None else [str(key)])
    out = []
    for key, text in docs:
        w, hit, found = words_of(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (ids := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= ids
        out.append((key, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def rows(found):
    return sorted(
        ((r.row.doc_id, r.n_words, sum(h.end_word - h.first_word for h in r.hits), r["items"]) for r in found.collect()),
        key=repr,
    )


def made_up_texts():
    """Texts invented for this test: few distinct words, so that windows recur by chance and by copying."""
    rng = random.Random(5)
    say = lambda n, k: " ".join(rng.choice(["Ab", "c1", "é", "日本", "d"][:k]) + rng.choice(["", ",", " -"]) for _ in range(n))
    items = [(i, say(rng.randint(0, 30), 5)) for i in range(30)]
    items += [(30, "c1 ab"), (31, None), (32, "..."), (None, say(12, 5)), (5, items[7][1]), (33, "zz yy")]
    docs = [(i, say(rng.randint(0, 60), 5) + " " + (rng.choice(items)[1] or "").upper() + say(8, 2)) for i in range(120)]
    return docs + [(200, None), (201, ""), (202, "?!"), (7, docs[7][1]), (None, "zz, YY"), (203, "c1 ab " * 30_000)], items


@pytest.mark.parametrize("block", [dc.BLOCK_CHARS, 300])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_CHARS", block)
    docs, items = made_up_texts()
    found = dc.find_test_items(
        spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as n_words", "2 as hits"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )
    assert rows(found) == brute_force(docs, items)


def test_hits_name_the_original_characters(spark):
    text = "Älter: (what IS) the—name... of the 3rd moon of Mars, if any exists? No."
    item = "what is THE—name of the 3rd moon of mars if any exists"
    found = dc.find_test_items(
        spark.createDataFrame([(1, text)], "doc_id int, text string"),
        spark.createDataFrame([("q", item)], "item_id string, text string"),
    ).first()
    assert [text[h.start : h.end] for h in found.hits] == ["what IS) the—name... of the 3rd moon of Mars, if any exists"]
    assert found["items"] == ["q"]


def test_items_without_an_id_are_hit(spark):
    docs = spark.createDataFrame([(1, "so: which moon is it, then")], "doc_id int, text string")
    items = spark.createDataFrame([(None, "Which moon is it")], "item_id int, text string")
    assert rows(dc.find_test_items(docs, items)) == [(1, 6, 4, [])]


def test_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [(r.n_words, r.hits, r["items"]) for r in dc.find_test_items(docs, none).collect()] == [(2, [], [])]
    assert dc.find_test_items(docs.limit(0), none).count() == 0
