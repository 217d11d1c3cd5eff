"""Streaming sources: raw text lines, the post feed and the control lines.

All read a folder that a collector keeps appending files to, at any depth. The
feed and the control lines come with offsets and stamps (Parquet by default;
JSON lines or CSV with the same columns also work). The
schema is fixed, never inferred. ``max_files_per_trigger`` caps each
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.windows import with_arrival_time


def _read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str,
    max_files_per_trigger: int | None,
    options: dict[str, str] | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_raw_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded feed of text lines without stamps: ``arrived_at, payload``, one row per line that is not empty.

    Lines end at LF, CR LF or CR and are otherwise kept as they are. Each is
    stamped when the job takes it in, to the micro-batch.
    """
    lines = _read_stream(spark, path, T.StructType.fromDDL("payload string"), "text", max_files_per_trigger, None)
    return with_arrival_time(lines.where(F.col("payload") != "")).select("arrived_at", "payload")


def read_feed_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded feed of ``seq, arrived_at, payload`` rows from files landing below ``path``."""
    return _read_stream(spark, path, schemas.POST_FEED, fmt, max_files_per_trigger, options)


def read_control_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded control lines ``seq, arrived_at, line`` from files landing below ``path``."""
    return _read_stream(spark, path, schemas.CONTROL_LINES, fmt, max_files_per_trigger, options)
