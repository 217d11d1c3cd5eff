"""Merkle manifests: one digest that vouches for a whole dataset, and a proof for every record.

Each group of records (say, a source) is a tree of its records' digests in
the order of their keys; the groups' roots, ordered by group, form the top
tree. A node is the hash of up to ``FANOUT`` consecutive nodes below it.

The trees are computed by time-forward processing. Nodes are labelled in the
order in which they can be computed, and a digest is sent to its parent's
label. The queue that hands out messages by label is a sorted shuffle: it
lives on disk, spills, and deals out the nodes of a large group in blocks,
so no task holds more than a block. A forward sweep brings digests
up to the root; the reversed sweep brings to each node the proof of its
parent, down to the records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.lineage import land

FANOUT = 3
LEVELS = 6  # that one sweep over a block computes


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """The digest of a record: each field as ``-`` if null, else its length in UTF-8 bytes, ``:`` and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a record's digest and its proof.

    A proof lists the levels from the leaf on, separated by commas; each has
    the digests before the node's own place, a dot, and those after it.
    """
    for level in proof.split(",") if proof else []:
        before, after = level.split(".")
        leaf = digest(before, leaf, after)
    return leaf


def prove(
    docs: DataFrame, key: str, group: str, fields: Sequence[str], copy: Sequence[str] | None = None, with_proofs: bool = True
) -> DataFrame:
    """The manifest of ``docs``, and whether a copy of each record still belongs to it.

    Returns per row ``id`` (the key), ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof_sha256`` (hash of the proof's digests), ``folded_root``
    (what the copy's digest and the original's proof lead to) and ``proof``
    (null without ``with_proofs``). ``copy`` names the columns that hold the
    copy's fields, by default the fields themselves.

    Null groups form the first group and null keys come first in theirs; rows
    of equal key are ordered by digest, so repeated rows are leaves of their
    own. An empty table gives an empty manifest. Other columns are ignored.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit("")).alias("tree"),
        docs[key].alias("id"),
        record_digest(*[docs[c] for c in fields]).alias("digest"),
        record_digest(*[docs[c] for c in copy or fields]).alias("copy"),
    )
    rounds = _forward(_placed(land(leaves, "record-digests")))
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.lit(None).cast("string").alias("copy"))
    upper = _forward(_placed(groups))
    root = upper[-1].select("tree", "block", F.lit("").alias("suffix"), "digest", F.col("digest").alias("root"))
    proofs = _backward(upper, root.withColumnRenamed("digest", "subroot"))
    subroots = proofs.select(F.col("id").alias("tree"), F.lit(0).cast("bigint").alias("block"), F.col("proof").alias("suffix"), F.col("leaf").alias("subroot"), "root")
    return _backward(rounds, land(subroots, "group-proofs"), with_proofs).drop("tree", "place")


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree by id; adds ``place``, its ``block`` and the tree's ``total``."""
    order = ["tree", "id", "digest"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = land(ordered, "ordered-digests").withColumn("part", F.shiftright("at", 33))
    stretches = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    stretches = stretches.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    placed = ordered.join(stretches, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.select("tree", "place", _block("place"), "total", "id", "digest", "copy")


def _block(place: str) -> Column:
    return F.floor(F.col(place) / FANOUT**LEVELS).alias("block")


def _levels(digests: list[str], total: int, height: int) -> list[list[str]]:
    """A block's digests, and above them those of its parents, up to the tree's root or by ``height`` levels."""
    levels = [digests]
    while len(levels[-1]) > 1 if total <= FANOUT**height else len(levels) <= height:
        below = levels[-1]
        levels.append([digest(*below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block, from batches sorted by tree and block."""
    held, last = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if (at := (row["tree"], row["block"])) != last and held:
                yield held
                held = []
            last = at
            held.append(row)
    if held:
        yield held


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _forward(leaves: DataFrame) -> list[DataFrame]:
    """The nodes that blocks are made of, from the leaves up; last, one node for each tree."""
    schema = T.StructType.fromDDL("tree string, place bigint, block bigint, total bigint, digest string")
    arrow, height, size = to_arrow_schema(schema), LEVELS, FANOUT**LEVELS

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in _by_block(batches):
            place, total = rows[0]["block"], rows[0]["total"]
            top = _levels([r["digest"] for r in rows], total, height)[-1][0]
            yield {"tree": rows[0]["tree"], "place": place, "block": place // size, "total": -(-total // size), "digest": top}

    rounds = [leaves]
    while len(rounds) == 1 or rounds[-1].where("total > 1").limit(1).count():
        queue = rounds[-1].select("tree", "block", "place", "total", "digest").repartition("tree", "block")
        queue = queue.sortWithinPartitions("tree", "place")
        rounds.append(land(queue.mapInArrow(lambda batches: _in_batches(sweep(batches), arrow), schema), "tree-nodes"))
    return rounds


def _backward(rounds: list[DataFrame], suffixes: DataFrame, with_proofs: bool = True) -> DataFrame:
    """Bring to each leaf its proof, given ``suffixes``: what follows the proof of each tree's root."""
    for nodes in rounds[-2:0:-1]:
        empty = nodes.withColumn("id", F.lit(None).cast("string")).withColumn("copy", F.lit(None).cast("string"))
        proofs = _proofs(empty, suffixes, True)
        suffixes = proofs.select("tree", F.col("place").alias("block"), F.col("proof").alias("suffix"), "subroot", "root")
    return _proofs(rounds[0], suffixes, with_proofs)


def _proofs(nodes: DataFrame, suffixes: DataFrame, with_proofs: bool) -> DataFrame:
    """The proof of each node; ``suffixes`` has the proof of each block's own node, which the queue hands out first."""
    names = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, proof string"
    schema = T.StructType([*nodes.select("tree", "place", "id").schema, *T.StructType.fromDDL(names)])
    arrow, height = to_arrow_schema(schema), LEVELS

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for parent, *rows in _by_block(batches):
            levels = _levels([r["digest"] for r in rows], rows[0]["total"], height)
            proofs = [parent["suffix"]]
            for below in reversed(levels[:-1]):
                proofs = [
                    "".join(below[i - i % FANOUT : i]) + "." + "".join(below[i + 1 : i - i % FANOUT + FANOUT]) + ("," + above if (above := proofs[i // FANOUT]) else "")
                    for i in range(len(below))
                ]
            for r, proof in zip(rows, proofs, strict=True):
                yield {
                    "tree": r["tree"],
                    "place": r["place"],
                    "id": r["id"],
                    "leaf": r["digest"],
                    "subroot": parent["subroot"],
                    "root": parent["root"],
                    "proof_sha256": digest(proof.replace(",", "").replace(".", "")),
                    "folded_root": r["copy"] and fold(r["copy"], proof),
                    "proof": proof if with_proofs else None,
                }

    queue = nodes.unionByName(suffixes, allowMissingColumns=True).repartition("tree", "block")
    queue = queue.sortWithinPartitions("tree", "block", F.col("place").asc_nulls_first())
    return queue.mapInArrow(lambda batches: _in_batches(sweep(batches), arrow), schema)
