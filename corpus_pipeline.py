"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents
with the same columns; the last returns their places in training sequences.
Between stages the documents are written as Parquet in the folder that all
executors share, so a lost executor costs at most one stage's tasks.

Nulls in any column are allowed. A document whose text is null or empty passes
every filter; rows that repeat an id and text count as copies of one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.lineage import land
from marquee.llm import decontamination, near_duplicates, packing, repeated_spans, toxicity
from marquee.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the scores are learned from the landed labels."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.score_documents(docs, toxicity.fit(docs, labels))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, of equal ids the smallest text hash.

    Documents without an id come last. Those that have no words either are all kept.
    """
    place = F.struct(
        F.when(F.col("doc_id").isNull(), 1).alias("unnamed"),
        "doc_id",
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )
    groups = near_duplicates.near_duplicates(docs.select(place.alias("doc_id"), "text"))
    key = lambda doc_id: F.coalesce(F.concat(F.lit("="), F.col(doc_id).cast("string")), F.lit("")).alias("key")
    gone = groups.where(~F.col("kept")).select(key("doc_id.doc_id"), "text_hash").distinct()
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    kept = docs.select(key("doc_id"), F.xxhash64("text").alias("text_hash"), row).join(gone, ["key", "text_hash"], "left_anti")
    single = F.col("row.doc_id").isNotNull() | F.coalesce(F.col("row.text").rlike(r"[^ \t-\r]"), F.lit(False))
    return kept.where(single).dropDuplicates(["key", "text_hash"]).unionByName(kept.where(~single)).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that a document with a smaller id also has."""
    cut = repeated_spans.cut_repeats(docs, whole_characters=True)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.size("removed") > 0, F.char_length(text)).otherwise(F.col("row.n_chars")))
    return cut.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark question or answer occurs."""
    found = decontamination.find_test_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of permitted lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the landed documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
