"""Sinks: Parquet tables, folders of text lines, small results returned to the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column string DataFrame as a folder of text part files, one line per row."""
    df.write.mode(mode).text(path)


def collect_result(df: DataFrame, most: int = 10_000) -> list[Row]:
    """The rows of a small, already aggregated result; more than ``most`` raise an error instead of filling memory."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"the result has more than {most} rows: write it to a table")
    return rows
