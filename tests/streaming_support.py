"""Replaying a landed table as a stream of files, for the streaming tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_chunk(df: DataFrame, folder: str, name: str) -> None:
    """Add one file of rows to a stream's source folder, as a collector would."""
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def split_at(df: DataFrame, cut) -> tuple[DataFrame, DataFrame]:
    """Rows arriving up to ``cut`` and the rest."""
    return df.where(F.col("arrived_at") <= F.lit(cut)), df.where(F.col("arrived_at") > F.lit(cut))


def heartbeat(spark, after) -> DataFrame:
    """One feed row a day after ``after``: an empty JSON object, made up for the test.

    It moves the watermark past every real window and counts only in its own
    window, which stays open.
    """
    return spark.createDataFrame(
        [(10**15, None, "{}")], "seq bigint, arrived_at timestamp, payload string"
    ).withColumn("arrived_at", F.lit(after) + F.expr("INTERVAL 1 DAY"))
