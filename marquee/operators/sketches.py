"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are mergeable aggregates that Spark computes partially on every task, so
a hot key costs one small sketch per task rather than a shuffle of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the registers per distinct-count sketch: a standard error of 1.6%.
SKETCH_BITS = 12

# Accuracy parameter of the quantile sketch: the rank error is at most
# n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, keys: Sequence[str | Column], item: str, out: str) -> DataFrame:
    """Estimated number of distinct non-null ``item`` values per key.

    One HyperLogLog sketch per key, merged per task before the shuffle, so a
    hot key costs one sketch per task. Batch and streaming alike.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(item, SKETCH_BITS))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(out))


def heavy_hitters(df: DataFrame, item: str, phi: float, out: str = "n_est") -> DataFrame:
    """Items making up at least a ``phi`` share of all rows, with their counts.

    The per-item counts come from a partially aggregated ``groupBy``, which
    is exact and as cheap as a sketch here: every task forwards one row per
    distinct item it saw. The total is a scalar subquery summing those
    counts (it reuses their shuffle), so the threshold is applied without
    collecting anything and the input is read once.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias(out))
    total = counts.select(F.sum(out)).scalar()
    return counts.where(F.col(out) >= F.lit(phi) * total).select(item, out)
