"""The pipeline's stages on planted cases: what they remove, what they leave alone, and odd rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline as cp
from marquee.lineage import land
from marquee.llm.tables import read_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def made_up_corpus():
    """Documents invented for this test."""
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    clean = {i: say(80) for i in range(40)}
    passage, item, own = say(60), say(25), say(50)
    docs = dict(clean)
    docs |= {100: clean[0], 101: clean[1] + " more", 102: "né " + passage + say(50), 103: own + " " + passage}
    docs |= {104: say(20) + " " + item.upper() + " " + say(20), 105: "You are an idiot, you worthless moron", 106: None, 107: ""}
    rows = [(k, t, "en", None, len(t or ""), "x") for k, t in docs.items()]
    return [*rows, rows[5], (None, None, None, None, None, None), (None, say(30), "de", "s", 1, "y")], item, docs, own, clean


def test_each_stage_removes_what_is_planted_and_nothing_else(spark, scratch_dir):
    rows, item, made, own, clean = made_up_corpus()
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, after = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in cp.STAGES[:-1]:
        docs = land(stage(spark, docs, scratch_dir), f"test-{name}")
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        after[name] = docs.collect()
    ids = lambda name: sorted((r.doc_id for r in after[name]), key=lambda i: -1 if i is None else i)
    everything = [None, None, *range(6), *range(5, 40), *range(100, 108)]
    assert ids("toxicity") == [i for i in everything if i != 105]
    assert ids("near_duplicates") == [None, None, *range(40), 102, 103, 104, 106, 107]
    texts = {r.doc_id: r.text for r in after["repeated_passages"]}
    assert texts[102] == made[102] and texts[103] == own
    assert all(texts[i] == t for i, t in clean.items()) and texts[106] is None and texts[107] == ""
    assert ids("decontamination") == [None, None, *range(40), 102, 103, 106, 107]
    assert cp.pack_sequences(spark, docs, scratch_dir).count() == len(after["decontamination"])


def test_one_near_duplicate_stays_without_or_with_equal_ids(spark, scratch_dir):
    """Texts invented for this test."""
    bare, named = (" ".join(f"{letter}{i}" for i in range(80)) for letter in "ab")
    rows = [(None, bare), (None, bare), (None, bare + " more"), (7, named), (7, named + " more"), (None, None), (None, ""), (None, " ")]
    kept = cp.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), scratch_dir).collect()
    assert sorted((r.text or "").strip()[:1] for r in kept) == ["", "", "", "a", "b"]


def test_landed_documents(spark, data_root):
    packed = cp.run(spark, os.path.join(data_root, "odd"))
    n = read_table(spark, os.path.join(data_root, "odd"), "documents").count()
    assert n * 0.5 < packed.select("doc_id").distinct().count() < n
