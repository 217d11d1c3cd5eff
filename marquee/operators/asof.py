"""Prefix scans per key without a hot task: carry-forward and running maximum.

This is the as-of lookup the language gate, the burst finder and the
late-post rule need: for every row, the last non-null value (or the greatest
value) among the rows of the same key that come before it. Written naively as
a window partitioned by the key, the whole of a popular key (one language can
hold half of the posts; an unkeyed scan holds everything) is sorted by one
task. Instead the rows are range-partitioned on ``(key, order)``, which cuts a
large key into balanced slices, and the scan runs in three steps:

1. inside each slice, a window over ``(slice, key)`` gives the running value;
2. each slice's final value per key is reduced to one row, and a window over
   those rows (at most slices + distinct keys of them) gives the value
   carried into every slice from the slices before it;
3. the two are combined with a join on ``(slice, key)``.

The range-partitioned rows with their slice number are checkpointed (to the
shared ``spark.checkpoint.dir``) because all three steps read them.

No step holds more than one slice of data, and the carry-in table's size is
bounded by the number of slices plus the number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marquee.lineage import cut_lineage

_SLICE = "_slice"


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sliced_scan(
    df: DataFrame,
    keys: Sequence[str],
    sort: Sequence[Column],
    within: WindowSpec,
    local_agg: Column,
    slice_end: Column,
    carry_agg,
    combine,
    out: str,
    value: str,
    slices: int | None,
) -> DataFrame:
    n = _slices(df, slices)
    # The slice table feeds three branches; it is written once to the
    # checkpoint folder so the input is neither recomputed nor re-shuffled
    # per branch, and the slice number is fixed with the data.
    ranged = cut_lineage(
        df.repartitionByRange(n, *[F.col(k) for k in keys], *sort).withColumn(_SLICE, F.spark_partition_id())
    )
    local = ranged.withColumn("_local", local_agg.over(within))
    ends = ranged.where(F.col(value).isNotNull()).groupBy(_SLICE, *keys).agg(slice_end.alias("_end"))
    present = ranged.select(_SLICE, *keys).distinct()
    before = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        present.join(ends, [_SLICE, *keys], "left")
        .withColumn("_carry", carry_agg(F.col("_end")).over(before))
        .select(_SLICE, *keys, "_carry")
    )
    joined = local.join(carry, [_SLICE, *keys], "left")
    return joined.withColumn(out, combine(F.col("_local"), F.col("_carry"))).drop("_local", "_carry", _SLICE)


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = True,
    backward: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the same key up to each row.

    Rows are taken in ascending ``order``; with ``backward`` in descending
    order, which gives the first non-null value at or after each row. With
    ``inclusive`` the row's own value counts, otherwise only rows before it.
    Rows with equal order keys are in no defined order among themselves, so
    give them equal values or add a tie-breaking order column. ``keys`` must
    not be null.
    """
    sort = [F.col(c).desc() if backward else F.col(c).asc() for c in order]
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(_SLICE, *keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, frame_end)
    position = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if backward else F.max_by
    return _sliced_scan(
        df,
        keys,
        sort,
        within,
        F.last(value, ignorenulls=True),
        pick(F.col(value), position),
        lambda c: F.last(c, ignorenulls=True),
        F.coalesce,
        out,
        value,
        slices,
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the same key over rows with a smaller ``order``.

    ``order`` is one numeric column; rows sharing an order value do not see
    each other. Null when no earlier row has a value.
    """
    sort = [F.col(order).asc()]
    within = Window.partitionBy(_SLICE, *keys).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    return _sliced_scan(
        df,
        keys,
        sort,
        within,
        F.max(value),
        F.max(value),
        F.max,
        F.greatest,
        out,
        value,
        slices,
    )
