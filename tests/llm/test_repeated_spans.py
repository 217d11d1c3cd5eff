"""Repeated passages against a brute-force search over every string of fifty bytes."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import repeated_spans as rs
from marquee.llm.tables import read_table


def brute_force(docs):
    order = lambda key: (key is None, key or 0)
    first = {}
    for key, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i : i + 50]
            first[s] = min(first.get(s, order(key)), order(key))
    out = []
    for key, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order(key):
                gone[i : i + 50] = b"\1" * 50
        spans = [s for s in bytes(gone).split(b"\0") if s]
        out.append((key, len(data), sum(map(len, spans)), len(spans), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def rows(found):
    return sorted(
        ((r.row.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in found.collect()),
        key=repr,
    )


def made_up_documents():
    """Texts invented for this test: passages shared with small changes, at the start, the middle and the end."""
    rng = random.Random(6)
    say = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [say(rng.randint(45, 160)) for _ in range(12)] + ["x" * 120, "ab" * 60]
    docs = []
    for i in range(250):
        text = ""
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 30)
            text += say(rng.choice([0, 0, 3, 40])) + passage[cut : len(passage) - rng.choice([0, 0, cut])]
        docs.append((i, text))
    rng.shuffle(docs)
    return docs + [(300, None), (301, ""), (4, docs[0][1]), (None, docs[1][1]), (None, docs[1][1] + "z"), (302, "long " * 30_000)]


@pytest.mark.parametrize("block, shard", [(rs.BLOCK_BYTES, rs.SHARD_BYTES), (4000, 9000)])
def test_equals_brute_force_on_made_up_documents(spark, monkeypatch, block, shard):
    monkeypatch.setattr(rs, "BLOCK_BYTES", block)
    monkeypatch.setattr(rs, "SHARD_BYTES", shard)
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 as id", "'k' as kept").repartition(3)
    assert rows(rs.cut_repeats(df)) == brute_force(docs)


def test_equals_brute_force_on_landed_documents(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "odd"), "documents").where("length(text) < 3000 or text is null")
    assert rows(rs.cut_repeats(docs)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_a_line_of_many_documents_counts_once_per_block():
    """Texts invented for this test: one line, followed by other text in each document."""
    rng = random.Random(2)
    line = "".join(rng.choice("abcdefgh ") for _ in range(120))
    texts = [line + "".join(rng.choice("abcdefgh ") for _ in range(80)) for _ in range(500)]
    own = rs.Findings(pa.table({"text": texts, "id": range(500)}))
    own.learn(1, {0: bytes([6]) * len(own.around)})
    strings, ids = own.smallest_at_edges()
    assert len(set(strings.tolist())) == len(strings)
    assert (ids == 0).sum() >= len(line) - rs.LENGTH - rs.REACH


def test_no_documents(spark):
    assert rs.cut_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_packed_ids_take_few_bytes():
    for ids, size in (([5, 3, 260], 14), ([-(1 << 63), 7, (1 << 63) - 1], 32), ([9], 9)):
        data = rs.packed(np.array(ids, np.int64))
        assert rs.unpacked(data, len(ids)).tolist() == ids and len(data) == size


def test_anchors_do_not_depend_on_pieces(monkeypatch):
    rng = np.random.default_rng(3)
    block = rs.Block(["".join(map(chr, rng.integers(97, 101, n))) for n in (0, 49, 50, 700, 3000)])
    whole = block.anchors()
    monkeypatch.setattr(rs, "PIECE", 61)
    assert len(whole[0]) and all((a == b).all() for a, b in zip(whole, block.anchors(), strict=True))
