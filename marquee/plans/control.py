"""Language control: commands parsed from control lines and the post gate.

A control line ``en=true,es=false`` switches languages on and off. A
language's state is the flag of its latest command and is closed before its
first one. A post passes the gate when its language (matched exactly, ``''``
included) is open at the post's arrival. Events are ordered by arrival time,
commands before posts at equal times, then by ``seq``, then by the command's
position in its line. Opening a language never replays earlier posts.

In batch the gate is one ordered scan of posts and commands together, cut into
time buckets. The streaming gate keeps one flag per language in state
(``marquee.streaming.gate``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.controls import command_items, parse_commands
from marquee.functions.posts import posts, tag_occurrences
from marquee.operators.buckets import bucket_of, micros
from marquee.operators.windows import windowed_counts, with_window_end
from marquee.sources.tables import read_control_lines, read_post_feed

# Width of the time buckets that cut the gate's scan: one hour.
DEFAULT_BUCKET_SECONDS = 3600
# How long an open language may be without posts: ten minutes.
DEFAULT_SILENCE_SECONDS = 600
# Parts into which the posts of a language and bucket are dealt.
GATE_PARTS = 8


def parse_controls(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Commands: ``seq, arrived_at, pos, lang, enabled``; malformed items skipped."""
    return parse_commands(lines, strict)


def control_rejects(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Items that switch nothing: ``seq, arrived_at, pos, item``.

    With ``strict`` the first such item fails the job instead.
    """
    items = command_items(lines).where(~F.col("is_command"))
    if strict:
        items = items.withColumn(
            "item",
            F.raise_error(F.concat(F.lit("malformed control item at seq "), F.col("seq").cast("string"))),
        )
    return items.select("seq", "arrived_at", F.col("pos").cast("int"), "item")


def latest_control_state(lines: DataFrame) -> DataFrame:
    """Each language's switch after all commands: ``lang, enabled, set_at``."""
    cmds = parse_commands(lines)
    last = F.max_by(F.struct("enabled", "arrived_at"), F.struct("arrived_at", "seq", "pos"))
    return cmds.groupBy("lang").agg(last.alias("s")).select(
        "lang", F.col("s.enabled").alias("enabled"), F.col("s.arrived_at").alias("set_at")
    )


def language_gate_intervals(lines: DataFrame) -> DataFrame:
    """Open runs per language: ``lang, open_from, open_to``.

    A run starts at an ``on`` command whose previous command for the
    language is not ``on``, and ends at the next ``off`` command (``open_to``
    null when none follows). Only commands that change the flag matter, so
    each run is such a command and the one after it. Redelivered lines are
    dropped first (a partially aggregated distinct on seq and position).
    """
    cmds = parse_commands(lines).dropDuplicates(["seq", "pos"])
    in_order = Window.partitionBy("lang").orderBy("arrived_at", "seq", "pos")
    before = F.coalesce(F.lag("enabled").over(in_order), F.lit(False))
    changes = cmds.withColumn("_before", before).where(F.col("enabled") != F.col("_before"))
    runs = changes.withColumn("open_to", F.lead("arrived_at").over(in_order)).where("enabled")
    return runs.select("lang", F.col("arrived_at").alias("open_from"), "open_to")


def bucket_openings(cmds: DataFrame, buckets: Column) -> DataFrame:
    """``lang, _b``: those of the time ``buckets`` (an array) at whose start a language is open.

    ``cmds`` carries each command's bucket as ``_b``. The last command of a
    bucket holds until the language's next bucket with a command.
    """
    closing = cmds.groupBy("lang", "_b").agg(F.max_by("enabled", F.struct("arrived_at", "seq", "pos")).alias("enabled"))
    until = F.lead("_b").over(Window.partitionBy("lang").orderBy("_b"))
    held = closing.withColumns({"_until": until, "_all": buckets}).where("enabled")
    later = lambda b: (b > F.col("_b")) & (F.col("_until").isNull() | (b <= F.col("_until")))
    return held.select("lang", F.explode(F.filter("_all", later)).alias("_b"))


def gate_posts(
    feed: DataFrame,
    lines: DataFrame,
    post_cols: list[str] | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """Every post with ``passed``: whether its language is open at its arrival.

    Keeps ``seq, arrived_at, lang`` and ``post_cols`` of the post. Posts and
    commands are scanned together in order, each post taking the flag of the
    command before it. The scan is cut by language, time bucket and a hash of
    the post, so no language or hour is one task's work; every part gets the
    bucket's commands and the flag the bucket starts with. Hours without posts
    cost nothing. Posts without a stamp do not pass. With ``strict`` a malformed command fails the job.
    """
    post_cols = post_cols or []
    bucket = bucket_of(micros("arrived_at"), bucket_seconds * 1_000_000)
    p = posts(feed, fields=("lang", *post_cols)).select("seq", "arrived_at", "lang", *post_cols)
    p = p.withColumns(
        {"_b": bucket, "_part": F.pmod(F.xxhash64("seq"), F.lit(GATE_PARTS)).cast("int"), "_is_post": F.lit(True)}
    )
    cmds = parse_commands(lines, strict).where("arrived_at is not null").withColumn("_b", bucket)
    with_posts = feed.select(F.collect_set(bucket)).scalar()
    openings = bucket_openings(cmds, with_posts).withColumn("enabled", F.lit(True))
    flags = cmds.select("seq", "arrived_at", "lang", "_b", "pos", "enabled").unionByName(openings, allowMissingColumns=True)
    flags = flags.withColumns(
        {"_part": F.explode(F.sequence(F.lit(0), F.lit(GATE_PARTS - 1))), "_is_post": F.lit(False)}
    )
    # Openings have no stamp and sort first; false sorts before true, so commands precede posts of the same stamp.
    in_order = Window.partitionBy("lang", "_b", "_part").orderBy("arrived_at", "_is_post", "seq", "pos")
    flag = F.last("enabled", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    scanned = p.unionByName(flags, allowMissingColumns=True).withColumn("passed", F.coalesce(flag, F.lit(False)))
    return scanned.where("_is_post").select("seq", "arrived_at", "lang", *post_cols, "passed")


def silent_languages(feed: DataFrame, lines: DataFrame, span_seconds: int = DEFAULT_SILENCE_SECONDS) -> DataFrame:
    """Silences of open languages: ``lang, silent_from``.

    An open language waits from its opening and from each of its posts. A wait
    is a silence when neither a post nor a closing command follows within
    ``span``, and time has gone on for as long. Stamps are first reduced to the
    first and last of each slice as wide as ``span``: no silence begins and
    ends within one, so a busy language is a short list.
    """
    span = span_seconds * 1_000_000
    at = lambda c: micros(c).alias("at")
    runs = language_gate_intervals(lines)
    lasting = F.col("open_to").isNull() | (F.col("open_to") > F.col("open_from"))
    events = (
        gate_posts(feed, lines).where("passed").select("lang", at("arrived_at"), F.lit(True).alias("waits"))
        .unionByName(runs.select("lang", at("open_from"), lasting.alias("waits")))
        .unionByName(runs.where("open_to IS NOT NULL").select("lang", at("open_to"), F.lit(False).alias("waits")))
    )
    slices = events.groupBy("lang", bucket_of(F.col("at"), span).alias("slice")).agg(
        F.min("at").alias("first"), F.max(F.struct("at", "waits")).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("lang").orderBy("slice"))
    newest = F.greatest(*[df.select(F.max(micros("arrived_at"))).scalar() for df in (feed, lines)])
    until = F.least(F.coalesce(following, newest), newest)
    silent = slices.withColumn("until", until).where(F.col("last.waits") & (F.col("until") - F.col("last.at") >= span))
    return silent.select("lang", F.timestamp_micros("last.at").alias("silent_from"))


def gate_decisions(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Every post row with whether the gate lets it through: ``seq, lang, passed``."""
    return gate_posts(feed, lines).select("seq", "lang", "passed")


def controlled_hashtags(feed: DataFrame, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Hashtag occurrences of posts that pass the gate: ``lang, tag``; ``strict`` as in :func:`gate_posts`."""
    passed = gate_posts(feed, lines, ["tags"], strict=strict).where("passed")
    return tag_occurrences(passed, "lang").select("lang", "tag")


def gated_post_counts(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Passed posts per language per minute: ``window_end, lang, n``."""
    passed = gate_posts(feed, lines).where("passed")
    counts = windowed_counts(passed, "arrived_at", "1 minute", ["lang"])
    return with_window_end(counts).select("window_end", "lang", "n")


def gated_hashtag_counts_per_minute(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashtag occurrences per language and minute among posts the gate lets through.

    ``window_end, lang, tag, n``: the windowed form of the gated hashtags.
    """
    passed = gate_posts(feed, lines, ["tags"]).where("passed")
    occ = tag_occurrences(passed, "arrived_at", "lang")
    counts = windowed_counts(occ, "arrived_at", "1 minute", ["lang", "tag"])
    return with_window_end(counts).select("window_end", "lang", "tag", "n")


def gate_pass_rate(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per language: posts, posts the gate lets through, and their share.

    ``lang, n_posts, n_passed, pass_rate``; one row per language with a post.
    Shows which languages the control stream actually keeps open.
    """
    decisions = gate_posts(feed, lines)
    agg = decisions.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count(F.when(F.col("passed"), F.lit(1))).alias("n_passed")
    )
    return agg.withColumn("pass_rate", F.col("n_passed") / F.col("n_posts"))


# Jobs over a folder of landed tables.


def parse_controls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_controls(read_control_lines(spark, base_dir))


def control_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return control_rejects(read_control_lines(spark, base_dir))


def latest_control_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_control_state(read_control_lines(spark, base_dir))


def language_gate_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_gate_intervals(read_control_lines(spark, base_dir))


def gate_decisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate_decisions(read_post_feed(spark, base_dir), read_control_lines(spark, base_dir))


def silent_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return silent_languages(read_post_feed(spark, base_dir), read_control_lines(spark, base_dir))


def controlled_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return controlled_hashtags(read_post_feed(spark, base_dir), read_control_lines(spark, base_dir))


def gated_post_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gated_post_counts(read_post_feed(spark, base_dir), read_control_lines(spark, base_dir))


def gate_pass_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate_pass_rate(read_post_feed(spark, base_dir), read_control_lines(spark, base_dir))


def gated_hashtag_counts_per_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gated_hashtag_counts_per_minute(read_post_feed(spark, base_dir), read_control_lines(spark, base_dir))
