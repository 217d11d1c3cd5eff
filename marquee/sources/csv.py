"""Typed CSV scans: a lenient one that sets bad lines aside, and a strict one.

Spark's ``DROPMALFORMED`` mode decides per selected column, so the rows it
keeps change with the projection (``count()`` sees every line). The lenient
scan therefore reads each line as text and parses it with ``from_csv`` and an
explicit rule, which gives the same rows under any projection. It reads one
record per line: a quoted field may hold commas and doubled quotes, but not a
line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"


def _as_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def parse_csv_lines(
    lines: DataFrame,
    schema: T.StructType,
    line_col: str = "value",
    quote: str = '"',
    key_required: bool = True,
) -> DataFrame:
    """Parse CSV text lines into ``schema`` plus an ``accepted`` flag and the ``line``.

    A line is accepted when it has exactly as many fields as the schema and
    every field either casts to its type or is empty. Fields that the schema
    declares not nullable must be present, and with ``key_required`` the first
    field too. Empty fields become null, except empty strings inside quotes,
    which stay ``""``.
    """
    raw_schema = _as_strings(schema).add(_CORRUPT, T.StringType())
    opts = {
        "quote": quote,
        "escape": quote,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
        "nullValue": "\u0000",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    parsed = F.from_csv(F.col(line_col), raw_schema.simpleString(), opts)
    cols: list[Column] = []
    ok: Column = parsed.isNotNull() & parsed.getField(_CORRUPT).isNull()
    for i, field in enumerate(schema.fields):
        raw = parsed.getField(field.name)
        if isinstance(field.dataType, T.StringType):
            typed = raw
        else:
            typed = raw.try_cast(field.dataType)
            ok = ok & (raw.isNull() | (raw == "") | typed.isNotNull())
        if not field.nullable or (i == 0 and key_required):
            ok = ok & typed.isNotNull()
        cols.append(typed.alias(field.name))
    return lines.select(*cols, ok.alias("accepted"), F.col(line_col).alias("line"))


def read_csv_lines(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, key_required: bool = True
) -> DataFrame:
    """Every line of the CSV files at ``path``, parsed as by :func:`parse_csv_lines`.

    With ``header`` the header line (the first line read, and every line
    equal to it, as each file of a folder starts with it) is dropped;
    otherwise it fails the key parse and is not accepted.
    """
    lines = spark.read.text(path)
    parsed = parse_csv_lines(lines, schema, key_required=key_required)
    if header:
        first = lines.first()
        if first is not None:
            parsed = parsed.where(F.col("line") != F.lit(first[0]))
    return parsed


def read_csv_lenient(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files leniently: ``(accepted rows, rejected lines)``."""
    parsed = read_csv_lines(spark, path, schema, header)
    names = [f.name for f in schema.fields]
    return parsed.where("accepted").select(*names), parsed.where(~F.col("accepted")).select("line")


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV scan without leniency: a malformed line fails the job, whichever columns are read.

    Blank lines are skipped.
    """
    parsed = read_csv_lines(spark, path, schema, key_required=False).where(F.trim("line") != "")
    malformed = F.raise_error(F.concat(F.lit("malformed CSV line: "), F.col("line"))).cast("boolean")
    return parsed.where(F.when(F.col("accepted"), F.lit(True)).otherwise(malformed)).select(*schema.names)


def read_csv_columns(
    spark: SparkSession, path: str, schema: T.StructType, columns: list[str], lenient: bool = True
) -> DataFrame:
    """Read only ``columns`` of a CSV file with the full ``schema``.

    The full schema is applied first, so the rows kept never depend on the
    columns selected afterwards; the projection then narrows the result.
    """
    if lenient:
        accepted, _ = read_csv_lenient(spark, path, schema)
        return accepted.select(*columns)
    return read_csv_strict(spark, path, schema).select(*columns)
