"""Event-time window aggregates that run unchanged on batch and streaming input.

Windows are epoch-aligned ``[start, end)`` intervals of the timestamp column
and are labelled by their exclusive end. On a stream the caller sets the
watermark on the source; each window is then emitted once, in append mode,
after the watermark passes its end. The aggregates here keep the ``window``
struct until the final projection, so a second aggregate can regroup on it:
Spark carries the event-time marker through the first aggregate, which is
what lets two windowed aggregates be chained on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.relational import argmax_by


def windowed_counts(
    df: DataFrame,
    ts: str,
    duration: str,
    keys: Sequence[str] = (),
    slide: str | None = None,
    out: str = "n",
) -> DataFrame:
    """Rows per key per window: ``window, *keys, n``. Empty windows give no row."""
    win = F.window(ts, duration, slide) if slide else F.window(ts, duration)
    return df.groupBy(win.alias("window"), *keys).agg(F.count(F.lit(1)).alias(out))


def windowed_sums(df: DataFrame, ts: str, duration: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sums of the ``values`` columns per key per window: ``window, *keys, *values`` (weighted counts)."""
    return df.groupBy(F.window(ts, duration).alias("window"), *keys).agg(*[F.sum(v).alias(v) for v in values])


def with_arrival_time(df: DataFrame, out: str = "arrived_at") -> DataFrame:
    """Stamp rows of a source without a timestamp with their time of arrival.

    It is fixed per micro-batch, so only as fine as the trigger.
    """
    return df.withColumn(out, F.current_timestamp())


def windowed_argmax(counts: DataFrame, keys: Sequence[str], item: str, score: str = "n") -> DataFrame:
    """Per window (and ``keys``) the ``item`` with the highest ``score``.

    Ties go to the smallest item in code-point order. Regroups the output of
    :func:`windowed_counts` on its ``window`` struct, so on a stream both
    aggregates see the same window and each fires once.
    """
    return argmax_by(counts, ["window", *keys], score, item)


def windowed_top_k(counts: DataFrame, item: str, k: int, score: str = "n", rank_col: str = "rank") -> DataFrame:
    """Ranks 1..k of ``item`` per window by descending ``score``, ties to the smaller item.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit``, so
    each task forwards at most k rows per window. Ranking is not available on
    a stream; the streaming job applies this per micro-batch to the windows
    the counting aggregate has just closed (see ``marquee.streaming``).
    """
    w = Window.partitionBy("window").orderBy(F.col(score).desc(), F.col(item).asc())
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= F.lit(k))


def with_window_end(df: DataFrame, out: str = "window_end") -> DataFrame:
    """Replace the ``window`` struct by its exclusive end."""
    return df.withColumn(out, F.col("window.end")).drop("window")
