"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_pairs(sorted_arr: Column) -> Column:
    """All ``struct(a, b)`` with ``a`` before ``b`` in a sorted, distinct array.

    Used for pairs within one row (the genres of a movie, the tags of a post),
    whose length is that of the row's own list.
    """
    return F.flatten(
        F.transform(
            sorted_arr,
            lambda x, i: F.transform(
                F.slice(sorted_arr, i + 2, F.size(sorted_arr)),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
