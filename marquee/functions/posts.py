"""Parsing of raw feed records into typed post columns.

A feed record is one JSON document. Only a few paths are read: top-level
``id``, ``timestamp_ms``, ``text``, ``lang``, ``user.id``, the hashtag texts
under ``entities.hashtags`` and the ``delete.status`` of deletion notices.
Hashtags are taken from the entities, never from the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import POST_RECORD

_PARSED = "_record"


# Post columns and the top-level record field each is read from.
FIELD_SOURCES = {
    "post_id": "id",
    "lang": "lang",
    "text": "text",
    "tags": "entities",
    "is_delete": "delete",
    "user_id": "user",
    "created_ms": "timestamp_ms",
    "deleted_id": "delete",
    "deleted_user_id": "delete",
}
ALL_FIELDS = tuple(FIELD_SOURCES)


def record_schema(fields: Sequence[str] = ALL_FIELDS) -> T.StructType:
    """The JSON schema holding just the record fields behind ``fields``.

    Parsing cost grows with the fields materialised, and Spark does not
    narrow ``from_json`` by itself when a corrupt-record column is asked
    for, so each job names the post columns it reads. Validity does not
    depend on the schema: the whole document is still tokenised.
    """
    wanted = {FIELD_SOURCES[f] for f in fields} | {"_corrupt_record"}
    return T.StructType([f for f in POST_RECORD.fields if f.name in wanted])


def _record(schema: T.StructType) -> Column:
    return F.from_json(
        F.col("payload"),
        schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )


def post_lang(record: Column) -> Column:
    """Top-level ``lang`` as text; ``''`` when absent or null; numbers as their text."""
    return F.coalesce(record.getField("lang"), F.lit(""))


def post_text(record: Column) -> Column:
    """Top-level ``text``; ``''`` when absent or null. Nothing is trimmed."""
    return F.coalesce(record.getField("text"), F.lit(""))


def post_tags(record: Column) -> Column:
    """Hashtag texts from ``entities.hashtags`` in order, entries without text skipped.

    Empty when ``entities`` or ``hashtags`` is absent or null. Case and repeats
    are kept.
    """
    texts = record.getField("entities").getField("hashtags").getField("text")
    return F.coalesce(F.filter(texts, lambda t: t.isNotNull()), F.array().cast("array<string>"))


def _ends_after_object(payload: Column) -> Column:
    """Whether nothing follows the object that ``payload`` starts with; ``from_json`` ignores what does."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, F.lit(False))


def parse_feed(
    feed: DataFrame, strict: bool = False, keep_payload: bool = False, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Turn raw feed rows ``(seq, arrived_at, payload)`` into typed posts.

    Output columns: ``seq, arrived_at, is_object`` and the requested
    ``fields`` among ``post_id, lang, text, tags, is_delete, user_id,
    created_ms, deleted_id, deleted_user_id`` (plus ``payload`` when
    ``keep_payload``). Rows whose payload is not a JSON object are kept with
    ``is_object`` false so callers can route them to a quarantine;
    :func:`posts` drops them. With ``strict`` such a row fails the job.

    Each payload is parsed once: the parsed record leaves a projection
    through ``inline``, so every later filter and projection reads its
    fields instead of the optimizer copying ``from_json`` into each of them
    (a filter on a generator's output is never pushed below the generator).

    A landed post table (see :func:`landed_posts`) is accepted too: its
    columns are read directly and nothing is parsed, so jobs over a landed
    table scan only the columns they use.

    Works on batch and streaming DataFrames alike.
    """
    if is_landed_posts(feed):
        return _from_landed(feed, fields, keep_payload)
    schema = record_schema(fields)
    parsed = feed.select("seq", "arrived_at", "payload", _record(schema).alias(_PARSED)).select(
        "seq",
        "arrived_at",
        "payload",
        F.col(_PARSED).isNull().alias("_unparsed"),
        F.inline_outer(F.array(F.col(_PARSED))),
    )
    ok = (
        F.when(F.col("_unparsed"), F.lit(False))
        .when(F.col("_corrupt_record").isNull(), _ends_after_object(F.col("payload")))
        .otherwise(F.json_object_keys(F.col("payload")).isNotNull())
    )
    if strict:
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("feed record is not a JSON object at seq "), F.col("seq").cast("string")))
        )
    rec = F.struct(*[F.col(f.name) for f in schema.fields])
    delete = F.col("delete") if "delete" in schema.names else None
    exprs = {
        "post_id": lambda: F.col("id"),
        "lang": lambda: post_lang(rec),
        "text": lambda: post_text(rec),
        "tags": lambda: post_tags(rec),
        "is_delete": lambda: delete.isNotNull(),
        "user_id": lambda: F.col("user").getField("id"),
        "created_ms": lambda: F.col("timestamp_ms").try_cast("bigint"),
        "deleted_id": lambda: delete.getField("status").getField("id"),
        "deleted_user_id": lambda: delete.getField("status").getField("user_id"),
    }
    cols = [F.col("seq"), F.col("arrived_at"), ok.alias("is_object")]
    cols += [exprs[f]().alias(f) for f in ALL_FIELDS if f in fields]
    if keep_payload:
        cols.append(F.col("payload"))
    return parsed.select(*cols)


# Columns of a landed post table (see ``land_post_table``); jobs read it as
# they read the raw feed, without parsing any JSON.
LANDED_POST_COLUMNS = ("seq", "arrived_at", *ALL_FIELDS)


def is_landed_posts(df: DataFrame) -> bool:
    """True when ``df`` is a landed post table rather than raw feed rows."""
    return "payload" not in df.columns and all(c in df.columns for c in LANDED_POST_COLUMNS)


def _from_landed(df: DataFrame, fields: Sequence[str], keep_payload: bool) -> DataFrame:
    if keep_payload:
        raise ValueError("a landed post table holds no payloads")
    return df.select("seq", "arrived_at", F.lit(True).alias("is_object"), *[f for f in ALL_FIELDS if f in fields])


def landed_posts(feed: DataFrame) -> DataFrame:
    """Every valid post with all parsed columns, the form written by ``land_post_table``."""
    return posts(feed).select(*LANDED_POST_COLUMNS)


def posts(feed: DataFrame, strict: bool = False, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Posts: feed rows whose payload is a JSON object, deletion notices included.

    Redelivered rows are kept (each counts again). A deletion notice is a post
    with empty fields: ``lang`` and ``text`` are ``''`` and ``tags`` is empty.
    ``fields`` names the post columns the caller reads (see :func:`parse_feed`).
    """
    return parse_feed(feed, strict=strict, fields=fields).where(F.col("is_object"))


def tag_occurrences(posts_df: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag occurrence: ``keep`` columns, ``pos`` and ``tag``.

    Uses ``posexplode_outer`` and then drops the null rows of tagless posts,
    rather than ``posexplode``: the inner form lets the optimizer push an
    inferred ``size(tags) > 0`` filter under a streaming watermark, and
    tagless posts then stop advancing event time.
    """
    exploded = posts_df.select(*keep, F.posexplode_outer("tags").alias("pos", "tag"))
    return exploded.where(F.col("tag").isNotNull())
