"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marquee.llm import spelling as sp


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts, ratio):
    out, forms = [], {}
    for w, n in counts.items():
        close = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        forms[w] = close[0] if close and counts[close[0]] >= ratio * n else None
        out.append([w, forms[w], w, n, len(close), counts.get(forms[w])])
    for row in out:
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted(map(tuple, out))


@pytest.mark.parametrize("blocks", [1 << 22, 2000])
def test_equals_all_comparisons(spark, monkeypatch, blocks):
    monkeypatch.setattr(sp, "SLICE", blocks)
    rng = random.Random(blocks)
    counts = {}
    for _ in range(700):  # invented words of few letters, so that many are near each other
        counts["".join(rng.choice("abé×ÿ") for _ in range(rng.randint(1, 7)))] = int(3 ** rng.uniform(0, 12))
    counts |= {"a" * 70_000: 5, "a" * 69_999 + "b": 80, "a" * 69_999: 2}
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n bigint").repartition(3)
    found = sp.spelling_variants(table, ratio=3).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, found)) == plain(counts, 3)


def test_words_of_odd_texts(spark):
    texts = ["Straße, STRASSEN strassen", None, "", "ÉCOLEÉ's écoleé 7 abcdefg", "ÉCOLEÉ" + "x" * 200_000, "ÉCOLEÉ " * 3, "日本語abcdefgh"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    rows = sp.word_rows(docs, min_length=6)
    assert Counter(r.word for r in rows.collect()) == words
    kept = sp.count_words(rows, min_length=6, min_count=2)
    assert dict(map(tuple, kept.collect())) == {w: n for w, n in words.items() if n >= 2}


def test_empty_vocabulary(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert sp.spelling_variants(empty).count() == 0
    (row,) = sp.spelling_variants(spark.createDataFrame([("lonely", 3)], "word string, n bigint")).collect()
    assert tuple(row) == ("lonely", None, "lonely", 3, 0, None)
