"""Filters, keyed aggregates, top-k selections and score bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, array_col: str, value: str) -> DataFrame:
    """Rows whose array column holds ``value`` as a whole element (case-sensitive)."""
    return df.where(F.array_contains(F.col(array_col), F.lit(value)))


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose column equals ``value`` exactly: ``ES`` and ``es-MX`` do not match ``es``."""
    return df.where(F.col(col) == F.lit(value))


def count_and_sum(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: ``n`` rows and ``total`` of ``value``.

    The building block for means that are combined later (for example after
    a join): it is computed with a map-side partial aggregate, so a hot key
    shuffles one row per map task instead of all its rows.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "avg_rating") -> DataFrame:
    """Unrounded mean of ``value`` per key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def mean_with_support(
    df: DataFrame, key: str, value: str, threshold: int, out: str = "avg_rating", keep_count: bool = False
) -> DataFrame:
    """Mean per key, kept only when the key has strictly more than ``threshold`` rows."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias(out))
    kept = agg.where(F.col("n") > F.lit(threshold))
    return kept if keep_count else kept.drop("n")


def top_k(df: DataFrame, score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score``; ties go to the smaller ``tie``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best k and
    only those reach the final task.
    """
    return df.orderBy(F.col(score).desc(), F.col(tie).asc()).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], score: str, tie: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Ranks 1..k per group by descending ``score``, ties to the smaller ``tie``.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so a large group is cut to k rows per task first.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= F.lit(k))


def argmax_by(df: DataFrame, group: Sequence[str], score: str, tie: str, out_score: str | None = None) -> DataFrame:
    """Per group, the row with the highest ``score``; ties go to the smallest ``tie``.

    One aggregate of ``min(struct(-score, tie))``: it is decided by a partial
    aggregate on each task, needs no sort, and also runs on streams.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(tie).alias("tie"))).alias("_best")
    out_score = out_score or score
    return df.groupBy(*group).agg(best).select(
        *group, F.col("_best.tie").alias(tie), (-F.col("_best.neg")).alias(out_score)
    )


def attach_titles(winners: DataFrame, titles: DataFrame, key: str = "movie_id") -> DataFrame:
    """Inner-join a small top-k result to the catalogue rows of its keys.

    ``winners`` is at most k rows by construction, so it is broadcast into
    the catalogue scan; a key missing from ``titles`` drops out and a key
    listed twice gives two rows.
    """
    return titles.join(F.broadcast(winners), key)


def score_band(score: Column) -> Column:
    """Band of a mean score: its integer part minus one (a mean below 1.0 gives -1)."""
    return (score.cast("int") - F.lit(1)).cast("int")
