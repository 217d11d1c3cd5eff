"""Ordered scans over fixed-width buckets of a numeric order column.

When the order column is a time or an offset, cutting it into fixed-width
buckets gives the slices of a prefix scan without sampling: each bucket is
scanned on its own, and a small table of per-bucket summaries (one row per
key and bucket, so its size grows with the covered span, not with the rows)
carries values from earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(order: Column, width: int) -> Column:
    """Fixed-width bucket number of a numeric order value."""
    return F.floor(order / F.lit(width)).cast("bigint")


def micros(ts: Column | str) -> Column:
    """A timestamp as epoch microseconds."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def running_max_before(
    df: DataFrame, order: str, value: str, out: str, width: int
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a smaller ``order``.

    ``order`` must be unique per row (collapse copies first). Rows are cut
    into buckets of ``width`` order values; the maximum within a bucket
    comes from a window over that bucket, and the maximum of all earlier
    buckets from a window over the per-bucket maxima.
    """
    b = df.withColumn("_b", bucket_of(F.col(order), width))
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.max(value).over(within))
    per_bucket = b.groupBy("_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(carry, "_b", "left")
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop("_b", "_local", "_carry")


def peak_counts(df: DataFrame, keys: Sequence[str], ts: str, span_seconds: int) -> DataFrame:
    """Per key the largest number of rows within ``span`` of a row: ``*keys, peak_n, peak_start, n``.

    For each row the rows of its key are counted from its stamp (inclusive) to
    ``span`` later (exclusive); ``peak_start`` is the earliest stamp with the
    largest count and ``n`` counts all rows. Rows are first counted per key
    and stamp, and a key's stamps are cut into slices as wide as ``span``,
    each with a copy of the next one: a slice holds all that its rows can see,
    and the clock's precision bounds it, however busy the key is.
    """
    span = span_seconds * 1_000_000
    stamps = df.where(F.col(ts).isNotNull()).groupBy(*keys, micros(ts).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    home = bucket_of(F.col("_t"), span)
    sliced = stamps.select("*", F.explode(F.array(home, home - 1)).alias("_slice"), home.alias("_home"))
    ahead = Window.partitionBy(*keys, "_slice").orderBy("_t").rangeBetween(0, span - 1)
    seen = sliced.withColumn("_seen", F.sum("_n").over(ahead)).where(F.col("_slice") == F.col("_home"))
    peak = F.max(F.struct("_seen", (-F.col("_t")).alias("_start"))).alias("_peak")
    return seen.groupBy(*keys).agg(peak, F.sum("_n").alias("n")).select(
        *keys, F.col("_peak._seen").alias("peak_n"), F.timestamp_micros(-F.col("_peak._start")).alias("peak_start"), "n"
    )


def sessions(
    df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int
) -> DataFrame:
    """Sessions per key: maximal runs of rows less than ``gap`` apart in ``ts``.

    Returns ``*keys, start, last, n`` (first and last stamp of each run and
    its rows). Rows are counted per key and bucket of width ``gap``; no two
    rows of one bucket can be a gap apart, so a bucket never splits a
    session and only the bucket summaries need ordering. A new session
    starts at a bucket whose first stamp is at least ``gap`` after the last
    stamp of the key's previous non-empty bucket.
    """
    width = gap_seconds * 1_000_000
    per_bucket = df.groupBy(*keys, bucket_of(micros(ts), width).alias("_b")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*keys).orderBy("_b")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    prev_last = F.lag("_last").over(w)
    starts = per_bucket.withColumn(
        "_start", (prev_last.isNull() | (F.col("_first") - gap >= prev_last)).cast("int")
    )
    numbered = starts.withColumn("_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("start"), F.max("_last").alias("last"), F.sum("_n").alias("n")
    ).drop("_sid")
