"""Token files: exact round trip of the tokenizer's ids, in order, and access to single documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import token_files as tf
from marquee.llm.files import open_file

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_documents(n):
    """Texts invented for this test, with odd white space, special-token look-alikes and combining marks."""
    rng = random.Random(4)
    bits = ["The", "don't", "I'll", "é", "ΑΣ", "日本語", "x<|endoftext|>y", "12,5", " ", " ", "\t", "\n", "\r\n", "!!", "İ"]
    texts = [rng.choice(["", " "]).join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(n)]
    docs = [(i, t) for i, t in enumerate(texts)]
    return docs + [(n, None), (n + 1, ""), (n + 2, "long word " * 40_000), (3, docs[3][1]), (None, "no id")] if n else []


@pytest.mark.parametrize("n", [300, 2, 0])
def test_round_trip(spark, scratch_dir, n):
    docs = made_up_documents(max(n, 4)) if n else []
    df = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 as start").repartition(3)
    manifest = tf.write_token_files(df, scratch_dir, WORDS)
    rows = sorted(tf.read_token_files(manifest).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    assert len(rows) == len(docs)
    assert [r.doc_id for r in rows] == sorted((d[0] for d in docs), key=lambda i: -1 if i is None else i)
    for r, (_, text) in zip(rows, sorted(docs, key=lambda d: -1 if d[0] is None else d[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_one_document_by_itself(spark, scratch_dir):
    df = spark.createDataFrame(made_up_documents(50), "doc_id int, text string").coalesce(1)
    file = tf.write_token_files(df, scratch_dir, WORDS).first()
    with open_file(file.dictionary) as f:
        dictionary = f.read()
    source = tf.TokenFile(file.path, dictionary)
    at = source.index.column("doc_id").to_pylist().index(51)
    assert source.ids(at).tolist() == [1]
    with pytest.raises(ValueError):
        tf.TokenFile(file.path, dictionary + b"x")


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        tf.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
