"""Ids by joining halves against one pass of the library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from marquee.llm import byte_pairs as bp

# Pieces invented for this test: words, signs, white space and long unbroken runs.
PIECES = ["hello", " the", "'s", "'", "''", " ", "   ", "\n", "\r\n", "\t", "\x1c", "12", "3.14", "é", "é", "日本語", "中", "。", "😀", "!", "--", "ll", "ré", "ß", " ", "²", "_"]
RUNS = ["a", "ab", "the", "中文", "日", "0", "19", " ", "\n", "-", "=", "'", "é", "xqz"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("leaf", [1, 7, 64])
def test_any_tree_gives_the_ids_of_one_pass(ranks, monkeypatch, leaf):
    monkeypatch.setattr(bp, "LEAF", leaf)
    encoder, rng = bp.byte_pairs(ranks), random.Random(leaf)
    for _ in range(1500):
        text = "".join(rng.choice(PIECES) if rng.random() < 0.9 else rng.choice(RUNS) * rng.randint(1, 120) for _ in range(rng.randint(0, 30)))
        ids = encoder.encode(text)
        assert ids == encoder.library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_joins_inside_one_match_need_no_border(ranks, monkeypatch):
    monkeypatch.setattr(bp, "LEAF", 100)
    encoder, rng = bp.byte_pairs(ranks), random.Random(3)
    for alphabet in ("ab", "etaoinshr", "中文日本語", "0123456789", " ", "-="):
        text = "".join(rng.choice(alphabet) for _ in range(20_000))
        assert encoder.encode(text) == encoder.library.encode_ordinary(text)


def test_tables_with_odd_rows(spark, ranks):
    texts = ["it's 3 o'clock", None, "", "it's 3 o'clock", "x" * 300_000, "a b\n" * 100_000]
    docs = spark.createDataFrame([(i % 4, t, b"x") for i, t in enumerate(texts)], "doc_id int, text string, ids binary")
    found = bp.decode_ids(bp.encode_texts(docs, ranks), ranks).collect()
    assert sorted(r.decoded for r in found) == sorted((t or "").encode() for t in texts)
    assert all(r.row.row.ids == b"x" for r in found)
    assert bp.encode_texts(docs.limit(0), ranks).count() == 0


def test_landed_documents(spark, data_root, ranks):
    base = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    library = bp.byte_pairs(ranks).library
    rows = bp.byte_pairs_job(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
