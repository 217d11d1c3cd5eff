"""Streaming forms of the feed jobs.

The windowed jobs of ``marquee.plans.feed`` are written against DataFrames
that may be streams; here the feed stream gets its watermark and the result
is written in append mode, so every window is emitted exactly once, after the
watermark passes its end. The watermark trails the greatest arrival stamp by
``delay``: rows may arrive stamped up to ten minutes before rows delivered
earlier, so the default delay is ten minutes and such rows still count in
their own window. A window is emitted only when later rows move the
watermark past its end; a quiet feed needs heartbeat rows to flush its last
windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans import feed as feed_jobs

DEFAULT_DELAY = "10 minutes"


def with_arrival_watermark(feed_stream: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Set the event-time watermark on ``arrived_at`` before anything else.

    Set on the raw feed, so every row, including ones later dropped as
    invalid, advances event time.
    """
    return feed_stream.withWatermark("arrived_at", delay)


def windowed_job(
    feed_stream: DataFrame, job: Callable[[DataFrame], DataFrame], delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Apply a windowed feed job (e.g. ``plans.feed.top_hashtag``) to a feed stream."""
    return job(with_arrival_watermark(feed_stream, delay))


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start an append-mode query into a file sink with a checkpoint.

    The file sink commits each micro-batch once, so a restart from the same
    checkpoint neither loses nor repeats rows.
    """
    writer = df.writeStream.outputMode("append").format(fmt).option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def posts_in_language_stream(feed_stream: DataFrame, lang: str = feed_jobs.DEFAULT_LANG, strict: bool = False) -> DataFrame:
    """Stateless language filter on a stream: each match is emitted once, on arrival."""
    return feed_jobs.posts_in_language(feed_stream, lang, strict)


def dedup_feed_stream(feed_stream: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each seq once, at its first arrival.

    Copies of a record repeat its seq and stamp, so keying on both lets the
    watermark expire remembered offsets; the state lives in the checkpoint
    and survives a restart.
    """
    w = with_arrival_watermark(feed_stream, delay)
    return w.dropDuplicates(["seq", "arrived_at"]).select("seq", "arrived_at", "payload")


def top_k_hashtags_stream(
    feed_stream: DataFrame,
    path: str,
    checkpoint: str,
    k: int = feed_jobs.DEFAULT_TOP_K,
    delay: str = DEFAULT_DELAY,
    available_now: bool = False,
) -> StreamingQuery:
    """The ranked top ``k`` hashtags per minute, as a stream.

    The counting aggregate runs in append mode, so each micro-batch delivers
    complete counts of the windows that just closed; ranking them is then a
    batch top-k per micro-batch. Each batch's rows go to a folder named by
    the batch id with overwrite, so a batch replayed after a failure
    replaces its own output instead of adding to it.
    """
    counts = feed_jobs.hashtag_window_counts(with_arrival_watermark(feed_stream, delay))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = feed_jobs.rank_window_counts(batch, k)
        ranked.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = counts.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hashtag_bursts_stream(feed_stream: DataFrame, gap: str = "10 minutes", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Hashtag bursts as a stream: session windows per tag, each emitted once it ends.

    A session window also joins stamps exactly its gap apart, which are two
    bursts; its gap is therefore a microsecond shorter, and the end gets it back.
    """
    from marquee.functions.posts import posts, tag_occurrences

    occ = tag_occurrences(posts(with_arrival_watermark(feed_stream, delay), fields=("tags",)), "arrived_at")
    sessions = occ.groupBy("tag", F.session_window("arrived_at", f"{gap} -1 microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("n")
    )
    end = F.col("s.end") + F.expr("INTERVAL '0.000001' SECOND")
    return sessions.select("tag", F.col("s.start").alias("burst_start"), end.alias("burst_end"), "n")
