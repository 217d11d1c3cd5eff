"""Toxicity grammar: contexts of matches, learned stems, and accuracy on held-out documents."""

from __future__ import annotations

import os

import pytest

from marquee.llm import toxicity as tx
from marquee.llm.tables import read_table


@pytest.mark.parametrize(
    "text, context",  # invented sentences
    [
        ("What an IDIOT.", "plain"),
        ("You are an idiot!", "aimed"),
        ("You are not an idiot", "negated"),
        ("He said the man is an idiot", "reported"),
        ("You, an idiot", "plain"),
        ("I will kill you", "threat"),
        ("Du Dummkopf", "aimed"),
    ],
)
def test_matches_are_told_apart_by_context(text, context):
    features = dict(zip(tx.CONTEXTS, tx.Grammar({}).features(text)))
    assert features.pop(context) > 0 and not any(features.values())


def test_texts_without_matches():
    for text in (None, "", "a kind word " * 50_000, "kill time", "scumble"):
        assert not any(tx.Grammar({}).features(text))


def test_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in read_table(spark, base, "labels").collect()}
    rows = [r for r in tx.scored_documents_job(spark, base).collect() if r.held_out and r.doc_id in labels]
    caught = [r.predicted for r in rows if labels[r.doc_id]]
    false = [r.predicted for r in rows if not labels[r.doc_id]]
    assert sum(caught) / len(caught) > 0.85
    assert sum(false) / len(false) < 0.02


def test_odd_rows_and_missing_labels(spark, data_root):
    docs = spark.createDataFrame([(1, "you idiot", 1), (1, "you idiot", 1), (None, None, 2), (3, "", 3)], "doc_id int, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id int, toxic int")
    rows = tx.score_documents(docs, tx.fit(docs, labels)).collect()
    assert sorted(r.row.score for r in rows if r.score >= tx.THRESHOLD) == [1, 1]
    assert tx.scored_documents_job(spark, os.path.join(data_root, "odd")).count() == 1000
