"""Parquet readers for the four landed tables.

Each reader applies the table's fixed schema instead of inferring one, so the
scan's ``ReadSchema`` is exactly the columns a job selects later (Catalyst
prunes the rest) and filters on them reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the landed tables with its fixed schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue: ``movie_id, title, genres`` as landed, dirty rows included."""
    return read_table(spark, base_dir, "movies")


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating log: ``user_id, movie_id, rating, rated_at``."""
    return read_table(spark, base_dir, "ratings")


def read_post_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw post feed: ``seq, arrived_at, payload`` in delivery order."""
    return read_table(spark, base_dir, "post_feed")


def read_control_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw language control lines: ``seq, arrived_at, line``."""
    return read_table(spark, base_dir, "control_lines")
