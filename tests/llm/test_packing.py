"""Packing: every token has exactly one place, and little room is left over."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import packing


def test_best_fit_keeps_bins_disjoint_and_tight():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(6, 1.2, 20_000).astype(np.int64), 8192)
    chosen, offset, capacity = packing.best_fit(lengths, (1024, 2048, 4096, 8192))
    used = np.zeros(len(capacity), np.int64)
    for i in np.lexsort((offset, chosen)):
        assert offset[i] == used[chosen[i]]
        used[chosen[i]] += lengths[i]
    assert (used <= capacity).all()
    assert lengths.sum() / capacity.sum() > 0.98
    single = packing.best_fit(lengths, (8192,))[2]
    assert sum(map(packing.sequence_cost, capacity)) < sum(map(packing.sequence_cost, single))


def test_bins_shrink_to_their_contents():
    assert packing.best_fit(np.array([10, 3, 900]), (16, 1024))[2].tolist() == [1024]
    assert packing.best_fit(np.array([10, 3]), (16, 1024))[2].tolist() == [16]


@pytest.mark.parametrize("group", [packing.GROUP, 40])
def test_every_token_of_every_row_is_placed_once(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    rows = [(i, n, "x") for i, n in enumerate([0, 1, 16, 17, 64, 65, 1000, None, 5, 5] * 30)] + [(3, 17, "x"), (None, 9, None)]
    docs = spark.createDataFrame(rows, "doc_id int, n int, bin_id string").repartition(3)
    out = packing.pack(docs, F.col("n"), capacities=(16, 64)).collect()
    bins, parts = defaultdict(list), defaultdict(int)
    for r in out:
        bins[r.bin_id, r.capacity].append((r.offset, r.length))
        parts[r.row.doc_id] += r.length
        assert r.row.bin_id in ("x", None) and r.start == r.piece * 64
    for (_, capacity), places in bins.items():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity and (capacity == 16 or end > 16)
    assert len({b for b, _ in bins}) == len(bins)
    assert parts[3] == 34 and parts[None] == 9 and sum(parts.values()) == sum(n or 0 for _, n, _ in rows)


def test_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "é"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted((r.doc_id, r.length) for r in packing.pack_documents(docs).collect()) == [(1, 3), (2, 1), (3, 1)]
    assert packing.pack_documents(docs.limit(0)).count() == 0
