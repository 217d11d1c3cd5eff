"""Readers of the landed text tables, and a mapper from texts to result columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``base_dir``: one Parquet file or a folder of them."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)  # of the GNU C library


def return_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Python workers outlive their tasks, and those of earlier stages wait beside
    the present ones, so what they hold on to adds up.
    """
    pa.default_memory_pool().release_unused()
    _trim(0)


def returning_memory(run: Callable) -> Callable:
    """``run``, a function from batches to batches, with :func:`return_memory` at its end."""

    @wraps(run)
    def wrapped(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            return_memory()

    return wrapped


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str] | None,
    make: Callable[[], Callable[[list], Sequence[Sequence]]],
    results: str,
) -> DataFrame:
    """One row per row of ``df``: a struct ``row`` of the kept columns, then ``results`` (a DDL list of fields).

    ``make()`` runs once per task and returns a function from a list of texts
    (``None`` for null) to one sequence of values per result field. The kept
    columns (all by default) travel as an untouched Arrow struct, so columns
    of ``df`` may bear any name, those of the results included.
    """
    packed = df.select(
        F.struct(*[df[c] for c in (df.columns if keep is None else keep)]).alias("row"), df[text].alias("text")
    )
    made = T.StructType.fromDDL(results)
    schema = T.StructType([packed.schema["row"], *made.fields])
    fields = list(to_arrow_schema(made))

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            values = function(batch.column(1).to_pylist())
            arrays = [pa.array(v, f.type) for v, f in zip(values, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["row", *[f.name for f in fields]])

    return packed.mapInArrow(run, schema)
