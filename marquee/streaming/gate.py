"""The language gate as a stateful streaming query.

Posts and commands arrive on two streams. They are unioned and grouped by
language; each group keeps one flag in state (``enabled``), which the latest
command sets and which never expires. A post passes when its language's flag
is on at the post. Within a micro-batch a group's rows are ordered by arrival
time, commands first at equal times, then ``seq`` and item position; across
micro-batches arrival order decides. The flag is checkpointed, so a restarted
query resumes with the flags it had.

A popular language would put all its posts of a micro-batch into one task,
so posts are spread at random over ``salts`` groups per language (random so
that even many redelivered copies of one post spread), and every command is copied to
each of its language's salts: every salt then holds the same flag. A post
never changes a flag, so which salt it lands in does not change its result.
Commands are few, so the copies cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.functions.controls import parse_commands
from marquee.functions.posts import posts, tag_occurrences


_OUTPUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("passed", T.BooleanType()),
    ]
)
_STATE = T.StructType([T.StructField("enabled", T.BooleanType())])
# Groups the posts of a language are spread over.
SALTS = 32
_ORDER = ["arrived_at", "kind", "seq", "pos"]


def _gate_group(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks), ignore_index=True).sort_values(_ORDER, kind="stable")
    flags = rows["enabled"].map({True: 1.0, False: 0.0}).astype("float64")
    start = float(state.get[0]) if state.exists and state.get[0] is not None else float("nan")
    carried = pd.concat([pd.Series([start]), flags], ignore_index=True).ffill().iloc[1:].to_numpy()
    is_post = (rows["kind"] == 1).to_numpy()
    last = carried[-1] if len(carried) else start
    if last == last:
        state.update((bool(last == 1.0),))
    out = rows.loc[is_post, ["seq", "arrived_at", "lang", "tags"]].copy()
    out["passed"] = carried[is_post] == 1.0
    yield out


def gate_stream(feed_stream: DataFrame, control_stream: DataFrame, salts: int = SALTS, strict: bool = False) -> DataFrame:
    """Every post of the feed stream with ``passed``; appended once per post.

    The flags are kept per language and salt, so ``salts`` belongs to the
    checkpoint: restart a query with the number it began with. With ``strict``
    a malformed command fails the query.
    """
    p = posts(feed_stream, fields=("lang", "tags")).select(
        "seq",
        "arrived_at",
        "lang",
        F.lit(1).alias("kind"),
        F.lit(0).alias("pos"),
        F.lit(None).cast("boolean").alias("enabled"),
        "tags",
        F.floor(F.rand() * F.lit(salts)).cast("int").alias("salt"),
    )
    c = parse_commands(control_stream, strict).select(
        "seq",
        "arrived_at",
        "lang",
        F.lit(0).alias("kind"),
        "pos",
        "enabled",
        F.lit(None).cast("array<string>").alias("tags"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
    )
    events = p.unionByName(c)
    return events.groupBy("lang", "salt").applyInPandasWithState(
        _gate_group, _OUTPUT, _STATE, "append", GroupStateTimeout.NoTimeout
    )


def controlled_hashtags_stream(
    feed_stream: DataFrame, control_stream: DataFrame, salts: int = SALTS
) -> DataFrame:
    """Hashtag occurrences of posts that pass the gate: ``lang, tag``, appended once."""
    passed = gate_stream(feed_stream, control_stream, salts).where("passed")
    return tag_occurrences(passed, "lang").select("lang", "tag")


def gated_post_counts_stream(
    feed_stream: DataFrame, control_stream: DataFrame, delay: str = "10 minutes", salts: int = SALTS
) -> DataFrame:
    """Passed posts per language per minute, each window emitted once after it closes.

    The gate's output carries every post's arrival stamp; the watermark is set
    on all of them (not only the passed ones), so any post moves event time
    and closes windows in append mode. Passed posts are counted with a
    conditional count, and windows without one are dropped after the
    aggregate: a filter before it would be pushed under the watermark.
    """
    gated = gate_stream(feed_stream, control_stream, salts).withWatermark("arrived_at", delay)
    counts = gated.groupBy(F.window("arrived_at", "1 minute").alias("window"), "lang").agg(
        F.count(F.when(F.col("passed"), F.lit(1))).alias("n")
    )
    return counts.where(F.col("n") > 0).select(F.col("window.end").alias("window_end"), "lang", "n")


def gated_hashtag_counts_stream(
    feed_stream: DataFrame, control_stream: DataFrame, delay: str = "10 minutes", salts: int = SALTS
) -> DataFrame:
    """Hashtag occurrences per language and minute among passed posts, each window emitted once.

    As in :func:`gated_post_counts_stream` every post keeps moving event
    time: posts that do not pass keep one row with a null tag, and the null
    groups are dropped after the aggregate.
    """
    gated = gate_stream(feed_stream, control_stream, salts).withWatermark("arrived_at", delay)
    tags = gated.select(
        "arrived_at", "lang", F.explode_outer(F.when(F.col("passed"), F.col("tags"))).alias("tag")
    )
    counts = tags.groupBy(F.window("arrived_at", "1 minute").alias("window"), "lang", "tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.where(F.col("tag").isNotNull()).select(
        F.col("window.end").alias("window_end"), "lang", "tag", "n"
    )
