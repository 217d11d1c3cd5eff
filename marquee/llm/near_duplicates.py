"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

Texts are compared as sets of word shingles. Each set gets a sketch whose
coordinates agree between two sets with the probability of their Jaccard
similarity. Sketches are cut into bands; sets that share a band are
candidates, and a link needs the full sets to be similar enough. Groups are
the connected components of the links.

Work stays proportional to the number of documents however large a group of
copies is:

* equal sets collapse to one node before anything is compared;
* each set first meets only the first set of every band it lies in, which
  joins nearly all copies;
* then, where a band still holds several components, sets of different ones
  meet: all of them in a band of few sets, in a crowded one each set and about
  ``LEADERS`` randomly elected ones, other ones in every band;
* what is still apart in crowded bands, such as many texts on one template, is
  searched exactly: two similar sets share one of their rarest shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.lineage import land, land_by
from marquee.llm.shingles import shingle_sets
from marquee.llm.sketches import band_keys, sketch
from marquee.llm.tables import read_table, return_memory, returning_memory
from marquee.operators.graph import connected_components, undirected

BANDS, WIDTH = 38, 5  # sets of similarity 0.8 share no band once in 3 million pairs
CROWDED = 24  # sets in a band beyond which leaders are elected
LEADERS = 3
MARGIN = 0.12  # four standard deviations of a similarity estimated from the sketches
SIZE_STEP = 1.02  # ratio between classes of set sizes
TALLIES = 1 << 20  # counters that tell rare shingles from frequent ones


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """``row_id, doc_id, text, n_shingles, set_hash, traits, bands`` of ``doc_id, text``, landed by ``row_id``.

    ``row_id`` is unique; ``traits`` has one byte per sketch coordinate. An
    empty set has neither hash nor bands.
    """
    schema = T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            docs.schema["doc_id"],
            *T.StructType.fromDDL(
                "text string, n_shingles bigint, set_hash binary, traits binary, bands array<bigint>"
            ).fields,
        ]
    )
    arrow = to_arrow_schema(schema)

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1).to_pylist(), size):
                full = np.flatnonzero([len(s) for s in sets])
                rows = sketch([sets[i] for i in full], BANDS * WIDTH)
                hashes, traits, bands = ([None] * len(sets) for _ in range(3))
                for i, row, keys in zip(full.tolist(), rows, band_keys(rows, WIDTH)):
                    hashes[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                    traits[i], bands[i] = row.astype(np.uint8).tobytes(), keys
                part = batch.slice(first, len(sets))
                own = [range(row_id, row_id + len(sets)), [len(s) for s in sets], hashes, traits, bands]
                ids, counts, *rest = (pa.array(v, f.type) for v, f in zip(own, (arrow[i] for i in (0, 3, 4, 5, 6))))
                yield pa.RecordBatch.from_arrays([ids, part.column(0), part.column(1), counts, *rest], schema=arrow)
                row_id += len(sets)

    return land_by(docs.select("doc_id", "text").mapInArrow(run, schema), "row_id", "sketches")


def _similar_size(n: str, m: str) -> Column:
    """Sets whose sizes differ by more cannot reach a similarity of 0.8."""
    return 100 * F.least(n, m) >= 80 * F.greatest(n, m)


def _stars(places: DataFrame) -> DataFrame:
    """Pairs ``a < b``: each set with the first set of every band it lies in."""
    return places.where((F.col("first") < F.col("node")) & _similar_size("first_n", "n")).select(
        F.col("first").alias("a"), F.col("node").alias("b")
    ).distinct()


def _apart(places: DataFrame, components: DataFrame) -> DataFrame:
    """The places of bands that hold sets of several components, with each set's ``component``."""
    joined = places.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spans = joined.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return joined.join(spans.where("low < high").select("band"), "band", "left_semi")


def _elected(places: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of sets that share a band but no component: all of them, or in crowded bands those with leaders."""
    draw = F.pmod(F.xxhash64("node", "band"), F.lit(1 << 30)) / float(1 << 30)
    leads = (F.col("crowd") <= CROWDED) | (draw < F.lit(float(LEADERS)) / F.col("crowd"))
    leaders = places.where(leads).select("band", *[F.col(c).alias(f"lead_{c}") for c in ("node", "n", "component")])
    # Two leaders meet twice; this keeps one of the two pairs.
    once = (F.col("lead_node") < F.col("node")) | (~leads & (F.col("lead_node") > F.col("node")))
    apart = F.col("component") != F.col("lead_component")
    return (
        places.join(leaders, "band")
        .where(once & apart & _similar_size("n", "lead_n"))
        .select(F.least("node", "lead_node").alias("a"), F.greatest("node", "lead_node").alias("b"))
        .distinct()
    )


def _sharing_rare_shingles(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different components, among them all whose sets are similar enough.

    ``sets`` has ``node, component, text``. With the shingles of all sets in one
    order, the first that two similar sets have in common stands near the start
    of both: so many must follow it. Rare shingles come first in that order, so
    few sets meet. The order needs no exact counts, only the same ones for all.

    What two sets have in common stands at or after that shingle in both. So its
    place in a set limits how large the other set may be (``most``), and sets meet
    only by classes of size that both allow.
    """

    @returning_memory
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TALLIES, np.int64)
        for batch in batches:
            for _, part in shingle_sets(batch.column(0).to_pylist(), size):
                counts += np.bincount((np.concatenate(part) % np.uint64(TALLIES)).astype(np.int64), minlength=TALLIES)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"at": at, "n": counts[at]})

    tallied = sets.select("text").mapInArrow(tally, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(TALLIES, np.int64)
    counts[tallied["at"].to_numpy(np.int64)] = tallied["n"].to_numpy(np.int64)
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    @returning_memory
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, components = (batch.column(i).to_numpy() for i in (0, 1))
            for first, part in shingle_sets(batch.column(2).to_pylist(), size):
                own, sizes = slice(first, first + len(part)), np.array([len(s) for s in part], np.int64)
                lengths = sizes - -(-percent * sizes // 100) + 1
                left = np.concatenate([n - np.arange(k) for n, k in zip(sizes, lengths)])
                starts = []
                for s, length in zip(part, lengths):
                    order = np.lexsort((s, shared.value[(s % np.uint64(TALLIES)).astype(np.int64)]))
                    starts.append(s[order[:length]])
                yield pa.RecordBatch.from_pydict(
                    {
                        "shingle": np.concatenate(starts).view(np.int64),
                        "node": np.repeat(nodes[own], lengths),
                        "component": np.repeat(components[own], lengths),
                        "n": np.repeat(sizes, lengths),
                        "most": (100 + percent) * left // percent - np.repeat(sizes, lengths),
                    }
                )

    schema = "shingle bigint, node bigint, component bigint, n bigint, most bigint"
    starts = land(sets.select("node", "component", "text").mapInArrow(rarest, schema), "rare-shingles")
    # ``usual`` is mostly the component of most sets that have the shingle; these need not meet each other.
    lists = starts.groupBy("shingle").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.max(F.col("most") >= F.col("n")).alias("met"),
        F.max_by("component", F.xxhash64("node")).alias("usual"),
    )
    places = starts.join(lists.where("low < high and met").select("shingle", "usual"), "shingle")
    other = F.col("component") != F.col("usual")
    size_class = lambda n: F.floor(F.log(n.cast("double")) / math.log(SIZE_STEP))
    n, most = F.col("n"), F.col("most")
    smaller = (
        places.where(most >= n)
        .withColumn("other", F.explode(F.when(other, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
        .select(
            "shingle",
            "other",
            size_class(n).alias("small_class"),
            F.explode(F.sequence(size_class(n), size_class(most))).alias("class"),
            *[F.col(c).alias(f"small_{c}") for c in ("node", "n", "most", "component")],
        )
    )
    larger = places.select(
        "shingle",
        other.alias("other"),
        F.explode(F.sequence(size_class(F.ceil(percent * n / 100)), size_class(F.least(n, most)))).alias("small_class"),
        size_class(n).alias("class"),
        "node",
        "n",
        "most",
        "component",
    )
    fits = F.col("small_n").between(F.ceil(percent * n / 100), F.least(n, most)) & (n <= F.col("small_most"))
    return (
        smaller.join(larger, ["shingle", "other", "small_class", "class"])
        .where((F.col("small_component") != F.col("component")) & fits)
        .select(F.least("node", "small_node").alias("a"), F.greatest("node", "small_node").alias("b"))
        .distinct()
    )


@F.pandas_udf(T.DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated similarity of two sets: the share of equal traits."""
    return pd.Series([float((np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)).mean()) for x, y in zip(a, b)], dtype=float)


def _links(pairs: DataFrame, sketches: DataFrame, size: int, percent: int, margin: float = MARGIN) -> DataFrame:
    """The pairs whose full shingle sets have at least ``percent`` of their union in common, landed.

    Pairs whose estimated similarity is lower by more than ``margin`` are not compared in full.
    """

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = [s for _, part in shingle_sets([*a, *b], size) for s in part]
        out = []
        for x, y in zip(sets[: len(a)], sets[len(a) :]):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return_memory()
        return pd.Series(out, dtype=bool)

    def with_column(pairs: DataFrame, name: str) -> DataFrame:
        for side in ("a", "b"):
            of = sketches.select(F.col("row_id").alias(side), F.col(name).alias(f"{name}_{side}"))
            pairs = pairs.join(of, side)
        return pairs

    likely = with_column(pairs, "traits").where(_estimate("traits_a", "traits_b") >= percent / 100 - margin)
    texts = with_column(land(likely.select("a", "b"), "likely-pairs"), "text")
    return land(texts.where(similar("text_a", "text_b")).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Sets of ``size``-word shingles are linked where their intersection is at
    least ``percent`` (80 or more) of their union. ``component_id`` is the smallest
    ``doc_id`` of the rows linked directly or through others; the row that
    bears it is kept. Texts without words have an empty set, stand alone and
    are kept. Rows that repeat an id and text are alike, so both are kept; a
    null id is never the smallest and is not kept unless no id is known.
    """
    sketches = sketched(docs, size)
    sets = (
        sketches.where("set_hash is not null")
        .groupBy("set_hash")
        .agg(F.min("row_id").alias("node"), F.min("doc_id").alias("smallest"))
    )
    sets = land(sets, "distinct-sets")
    bands = (
        sketches.join(sets.select(F.col("node").alias("row_id")), "row_id", "left_semi")
        .select(F.explode("bands").alias("band"), F.col("row_id").alias("node"), F.col("n_shingles").alias("n"))
    )
    crowds = bands.groupBy("band").agg(
        F.count("*").alias("crowd"), F.min("node").alias("first"), F.min_by("n", "node").alias("first_n")
    )
    places = land(bands.join(crowds.where("crowd > 1"), "band"), "shared-bands")

    def joined_by(links: DataFrame) -> DataFrame:
        edges = undirected(links, "a", "b")
        return connected_components(edges.select(F.col("src").alias("node")), edges)

    links = _links(_stars(places), sketches, size, percent)
    found = _links(_elected(_apart(places, joined_by(links))), sketches, size, percent)
    links = links.unionByName(found)
    components = joined_by(links)

    rest = _apart(places.where(F.col("crowd") > CROWDED), components).select("node", "component").distinct()
    rest = land(rest.join(sketches.select(F.col("row_id").alias("node"), "text"), "node"), "sets-apart")
    if not rest.isEmpty():
        found = _links(_sharing_rare_shingles(rest, size, percent), sketches, size, percent, 2 * MARGIN)
        if not found.isEmpty():
            components = joined_by(links.unionByName(found))

    member = sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = member.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = member.join(smallest, "component").select("set_hash", "component_id")
    labelled = sketches.select("doc_id", F.xxhash64("text").alias("text_hash"), "n_shingles", "set_hash").join(groups, "set_hash", "left")
    component = F.coalesce("component_id", "doc_id")
    kept = F.col("doc_id").eqNullSafe(component)
    return labelled.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate landed documents, by four-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), size=4).drop("text_hash")
