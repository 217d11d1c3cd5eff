"""Parsing of language control lines into switch commands.

A line such as ``en=true,es=false`` holds comma-separated items applied left
to right. An item is ``key=flag``: trailing ``=`` signs are stripped first and
an item with no ``=`` left switches nothing. The key is the text before the
first ``=`` (untrimmed, case kept); the flag is true exactly when the text
between the first and any next ``=`` equals ``true`` in any letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_flag(text: Column) -> Column:
    """True only for ``true`` in any letter case; ``yes``, ``1`` and `` true`` are false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def _stripped(item: Column) -> Column:
    return F.regexp_replace(item, "=+$", "")


def command_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every comma-separated piece of every line with its 0-based position.

    ``','`` gives two empty pieces and ``''`` one. Carries ``seq`` and
    ``arrived_at`` of the line. Adds ``item`` (as stored) and ``is_command``.
    """
    pieces = lines.select(
        "seq",
        "arrived_at",
        F.posexplode(F.split(F.col(line_col), ",", -1)).alias("pos", "item"),
    )
    return pieces.withColumn("is_command", F.instr(_stripped(F.col("item")), "=") > 0)


def commands_from_items(items: DataFrame) -> DataFrame:
    """Keep the items that switch something: ``seq, arrived_at, pos, lang, enabled``."""
    kept = items.where("is_command").withColumn("_kv", F.split(_stripped(F.col("item")), "=", -1))
    return kept.select(
        "seq",
        "arrived_at",
        F.col("pos").cast("int").alias("pos"),
        F.get(F.col("_kv"), 0).alias("lang"),
        parse_flag(F.get(F.col("_kv"), 1)).alias("enabled"),
    )


def parse_commands(lines: DataFrame, strict: bool = False, line_col: str = "line") -> DataFrame:
    """Control lines to ordered commands ``seq, arrived_at, pos, lang, enabled``.

    Malformed items are skipped; with ``strict`` the first one fails the job.
    Redelivered lines give their commands again.
    """
    items = command_items(lines, line_col)
    if strict:
        items = items.withColumn(
            "is_command",
            F.when(F.col("is_command"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed control item at seq "), F.col("seq").cast("string")))
            ),
        )
    return commands_from_items(items)
