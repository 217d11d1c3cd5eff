"""Posts per language per minute of creation time, as two chained streams.

A post is late when its creation time is more than ten minutes before the
greatest creation time of the posts delivered before it. The first query
applies that rule per micro-batch: within the batch the running maximum over
seq comes from the bucketed scan of ``marquee.operators.buckets``, and the
maximum of all earlier batches (the high-water mark) is carried from batch to
batch in a one-row table per batch id. Late posts go to a side table, written
per batch id with overwrite, so a replayed batch replaces its own output.
On-time posts are appended to a staging table with their batch id and a number
that tells copies of a record apart; the second query drops what a replayed
batch repeats.

The second query counts the staged posts per minute of creation time with a
watermark ``delay`` behind the newest creation time. An on-time post is at
most ``delay`` older than everything delivered before it, so it is never
older than that watermark: no staged post is dropped, and each window is
emitted once after it closes.

Copies of a record redelivered in a later micro-batch are judged against all
posts delivered before them, which may include posts with a larger seq.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.posts import posts
from marquee.operators.buckets import running_max_before
from marquee.operators.windows import windowed_counts, with_window_end

DEFAULT_LATE_SECONDS = 600
DEFAULT_SEQ_BUCKET = 100_000

STAGED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("copy", T.IntegerType()),
    ]
)


def _high_water(spark: SparkSession, state_path: str, batch_id: int):
    """Greatest creation time (ms) of all batches before ``batch_id``; None before the first."""
    return spark.read.parquet(f"{state_path}/batch={batch_id - 1}").first()["high"] if batch_id else None


def split_late_posts(
    feed_stream: DataFrame,
    staging_path: str,
    late_path: str,
    checkpoint: str,
    late_seconds: int = DEFAULT_LATE_SECONDS,
    seq_bucket: int = DEFAULT_SEQ_BUCKET,
    available_now: bool = False,
) -> StreamingQuery:
    """First stage: route each post to the staging table or the late side table."""
    state_path = os.path.join(checkpoint, "high_water")
    p = posts(feed_stream, fields=("lang", "created_ms", "is_delete")).where(
        F.col("created_ms").isNotNull() & ~F.col("is_delete")
    )
    p = p.select("seq", "arrived_at", "lang", "created_ms")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            route_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _high_water(spark, state_path, batch_id)
        per_seq = batch.groupBy("seq").agg(F.max("created_ms").alias("_created"))
        scanned = running_max_before(per_seq, "seq", "_created", "_before", seq_bucket)
        flagged = batch.join(scanned.select("seq", "_before"), "seq")
        before = F.greatest(F.col("_before"), F.lit(prev).cast("bigint"))
        flagged = flagged.withColumn(
            "is_late", F.coalesce(F.col("created_ms") < before - F.lit(late_seconds * 1000), F.lit(False))
        ).withColumn("created_at", F.timestamp_millis("created_ms"))
        rows = flagged.select("seq", "arrived_at", "lang", "created_at", "is_late")
        copies = Window.partitionBy("seq", "created_at").orderBy("arrived_at", "lang")
        staged = rows.where(~F.col("is_late")).drop("is_late").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        staged.withColumn("copy", F.row_number().over(copies)).write.mode("append").parquet(
            os.path.join(staging_path, f"batch={batch_id}")
        )
        rows.where("is_late").drop("is_late").write.mode("overwrite").parquet(
            os.path.join(late_path, f"batch={batch_id}")
        )
        high = batch.select(F.max("created_ms")).first()[0]
        if prev is not None:
            high = prev if high is None else max(high, prev)
        spark.createDataFrame([(high,)], "high bigint").write.mode("overwrite").parquet(
            os.path.join(state_path, f"batch={batch_id}")
        )

    writer = p.writeStream.foreachBatch(route).option("checkpointLocation", os.path.join(checkpoint, "route"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def staged_counts_stream(spark: SparkSession, staging_path: str, delay: str = "10 minutes") -> DataFrame:
    """Second stage: on-time posts per language per minute of creation time."""
    staged = (
        spark.readStream.schema(STAGED).option("recursiveFileLookup", "true").parquet(staging_path)
    ).withWatermark("created_at", delay)
    once = staged.dropDuplicates(["batch_id", "seq", "copy", "created_at"])
    counts = windowed_counts(once, "created_at", "1 minute", ["lang"])
    return with_window_end(counts).select("window_end", "lang", "n")
