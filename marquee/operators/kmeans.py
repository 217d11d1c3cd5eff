"""K-means over a table of vectors, with no empty cluster.

The vectors stay distributed: a pass returns one row of sums per cluster, and
only centres reach the driver. The first centres are drawn far from each
other, each row with a chance in proportion to its squared distance from the
centres so far. A cluster that loses its last row gets a new centre the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_PASSES = 100
STABLE_SHARE = 0.02  # of the rows may still prefer another centre at the end


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _far_row(rows: DataFrame, vector: str, key: str, centres: np.ndarray, draw: int) -> np.ndarray | None:
    """A row's vector, drawn with a chance in proportion to its squared distance from the nearest centre.

    The draw is the row with the least of ``-log(u) / distance``, where ``u`` is a hash of its key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(0))
            far = _distances(vectors, centres).min(axis=1) if len(centres) else np.ones(len(vectors))
            if far.any():
                rank = np.where(far > 0, -np.log(batch.column(1).to_numpy()) / np.where(far > 0, far, 1), np.inf)
                yield batch.slice(int(rank.argmin()), 1).set_column(1, "rank", pa.array([rank.min()]))

    u = (F.pmod(F.xxhash64(key, F.lit(draw)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    schema = f"{vector} array<double>, rank double"
    drawn = rows.select(vector, u.alias("u")).mapInArrow(run, schema).orderBy("rank").limit(1).collect()
    return np.array(drawn[0][0]) if drawn else None


def _pass(rows: DataFrame, vector: str, centres: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows and vector sums per cluster, and how many rows preferred another of the centres ``before``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), centres.shape[1] + 2))
        for batch in batches:
            vectors = _vectors(batch.column(0))
            nearest, moved = _distances(vectors, centres).argmin(axis=1), _distances(vectors, before).argmin(axis=1)
            for c in np.unique(nearest):
                own = nearest == c
                sums[c] += [own.sum(), (moved[own] != c).sum(), *vectors[own].sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centres)), pa.int32()), pa.array(sums.tolist())], names=["cluster", "sums"])

    partial = rows.select(vector).mapInArrow(run, "cluster int, sums array<double>")
    total = partial.groupBy("cluster").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(centres.shape[1] + 2)])
    sums = np.zeros((len(centres), centres.shape[1] + 2))
    for r in total.collect():
        sums[r.cluster] = r[1:]
    return sums[:, 0], sums[:, 2:], int(sums[:, 1].sum())


def clusters(rows: DataFrame, vector: str, key: str, k: int) -> DataFrame:
    """``rows`` with ``cluster``, from 0 to ``k - 1``: the centre nearest to each row's ``vector`` (array of doubles).

    Pass a written table, as it is read many times. Fewer clusters come out
    only where fewer than ``k`` vectors differ.
    """
    found = []
    while len(found) < k and (row := _far_row(rows, vector, key, np.array(found), len(found))) is not None:
        found.append(row)
    if not found:
        return rows.withColumn("cluster", F.lit(None).cast("int"))
    before = centres = np.array(found)
    full = False
    for step in range(1, MAX_PASSES):
        sizes, sums, moved = _pass(rows, vector, centres, before)
        if step > 1 and full and moved <= STABLE_SHARE * sizes.sum():
            break
        full, before, centres = bool(sizes.all()), centres, sums / np.maximum(sizes, 1)[:, None]
        for empty in np.flatnonzero(sizes == 0):
            held = np.array([c for c, n in zip(centres, sizes) if n])
            centres[empty] = _far_row(rows, vector, key, held, k * step + int(empty))
            sizes[empty] = 1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _distances(_vectors(batch.column(batch.schema.get_field_index(vector))), before).argmin(axis=1)
            yield batch.append_column("cluster", pa.array(nearest.astype(np.int32)))

    return rows.mapInArrow(assign, T.StructType([*rows.schema, T.StructField("cluster", T.IntegerType())]))
