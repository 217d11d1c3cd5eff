"""Keyed tables: Parquet tables cut into buckets by a hash of their key, so that a merge rewrites few files.

    <path>/data/version=3/bucket=17/...   the rows of a bucket, as a merge wrote them
    <path>/commits/...                    one row per bucket and version: bucket, version, buckets, has_rows

A bucket's rows are those of its latest committed version. A merge reads only
the buckets that its rows fall into, writes only those that change, and
commits them last: one that fails midway leaves the table as it was. Earlier
versions stay on disk, so readers are never disturbed. A table takes one
writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.lineage import land

DEFAULT_BUCKETS = 32
_COMMITS = "bucket int, version int, buckets int, has_rows boolean"


def _commits(spark: SparkSession, path: str) -> dict[int, tuple]:
    """The latest commit of each bucket; empty where there is no table."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{path}/commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = commits.groupBy("bucket").agg(F.max(F.struct("version", "buckets", "has_rows")).alias("c"))
    return {r.bucket: r.c for r in latest.collect()}


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")


def _read(spark: SparkSession, path: str, schema: T.StructType, commits: dict[int, tuple]) -> DataFrame:
    folders = [f"{path}/data/version={c.version}/bucket={b}" for b, c in commits.items() if c.has_rows]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the keyed table at ``path``; none where there is no table."""
    return _read(spark, path, schema, _commits(spark, path))


def _write(rows: DataFrame, path: str, changed: Sequence[int], version: int, buckets: int) -> None:
    """Write the ``changed`` buckets of ``rows`` (with ``bucket``) and commit them."""
    spark, folder = rows.sparkSession, f"{path}/data/version={version}"
    some = rows.where(F.col("bucket").isin(list(changed)))
    some.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    filled = {r.bucket for r in some.select("bucket").distinct().collect()}
    commit = [(b, version, buckets, b in filled) for b in changed]
    spark.createDataFrame(commit, _COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def write_keyed(rows: DataFrame, path: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Make ``rows`` the content of the keyed table at ``path``.

    Choose ``buckets`` so that one bucket's rows fit a task. An existing table
    keeps its number.
    """
    commits = _commits(rows.sparkSession, path)
    if commits:
        buckets = next(iter(commits.values())).buckets
    version = max((c.version for c in commits.values()), default=0) + 1
    _write(land(rows.withColumn("bucket", _bucket(keys, buckets)), "keyed-rows"), path, range(buckets), version, buckets)


def merge_keyed(
    spark: SparkSession,
    path: str,
    delta: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> int:
    """Merge ``delta`` into the table at ``path`` (created when missing) and return how many buckets were rewritten.

    ``combine(old, new)`` gives the rows that replace the old ones, with their
    columns; it sees whole buckets and must not move rows to other keys. Where
    it changes nothing, nothing is written.
    """
    commits = _commits(spark, path)
    buckets = next(iter(commits.values())).buckets if commits else DEFAULT_BUCKETS
    delta = land(delta.withColumn("bucket", _bucket(keys, buckets)), "keyed-delta")
    touched = [r.bucket for r in delta.select("bucket").distinct().collect()]
    delta = delta.drop("bucket")
    old = _read(spark, path, delta.schema, {b: commits[b] for b in touched if b in commits})
    merged = land(combine(old, delta).select(*delta.columns, _bucket(keys, buckets)), "keyed-rows")

    def contents(rows: DataFrame) -> dict[int, tuple]:
        row = F.xxhash64(*delta.columns).cast("decimal(38,0)")
        return {r[0]: r[1:] for r in rows.groupBy("bucket").agg(F.count(F.lit(1)), F.sum(row)).collect()}

    before, after = contents(old.withColumn("bucket", _bucket(keys, buckets))), contents(merged)
    changed = sorted(b for b in touched if before.get(b) != after.get(b))
    if changed:
        _write(merged, path, changed, max((c.version for c in commits.values()), default=0) + 1, buckets)
    return len(changed)
