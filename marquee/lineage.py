"""Shared folders for intermediate results.

Iterative and multi-pass jobs cut their lineage by writing to a folder every
executor can reach, so a lost executor never forces a recomputation from the
first step. The folder is ``spark.checkpoint.dir``; a session that names none
uses a folder below its warehouse (``spark.sql.warehouse.dir``). The same rule
holds on every master.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Names the setting under which a query's shuffle files go when it ends; Spark versions without it ignore it.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the driver and all executors share."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the shared folder that no other run uses; nothing is created yet."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to the shared folder where it is unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a fresh lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _shuffles_end_with_query(spark: SparkSession) -> Iterator[None]:
    """Queries in this context leave no shuffle files behind; otherwise these stay until the driver collects garbage."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def land(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the table.

    Like :func:`cut_lineage`, but compressed and columnar: later steps read
    only the columns they use.
    """
    path = new_folder(df.sparkSession, purpose)
    with _shuffles_end_with_query(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` and return the table: joins on ``key`` don't move its rows."""
    spark, name = df.sparkSession, f"{purpose}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _shuffles_end_with_query(spark):
        df.write.bucketBy(buckets, key).saveAsTable(name)
    return spark.table(name)
