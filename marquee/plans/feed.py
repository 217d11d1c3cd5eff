"""Jobs over the post feed.

A feed row is ``(seq, arrived_at, payload)``. Posts are the rows whose payload
is a JSON object; deletion notices are posts with empty fields, and a
redelivered row counts again wherever posts are counted. Windows are
epoch-aligned on ``arrived_at`` and labelled by their exclusive end.

Every job takes either the raw feed or a landed post table written by
:func:`land_post_table`; on the landed table nothing is parsed.

The windowed jobs take a feed DataFrame that may be a stream: on a stream the
caller sets the watermark on ``arrived_at`` (see ``marquee.streaming``) and
each window is emitted once after it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.arrays import ordered_pairs
from marquee.lineage import land, new_folder
from marquee.functions.posts import landed_posts, parse_feed, posts, tag_occurrences
from marquee.functions.render import render_post
from marquee.operators.buckets import micros, peak_counts, running_max_before, sessions
from marquee.operators.graph import connected_components, undirected
from marquee.operators.relational import filter_equals
from marquee.operators.sketches import approx_distinct, heavy_hitters
from marquee.operators.windows import windowed_argmax, windowed_counts, windowed_sums, windowed_top_k, with_window_end
from marquee.sources.keyed import merge_keyed, read_keyed
from marquee.sources.sinks import write_table
from marquee.sources.tables import read_post_feed

MINUTE = "1 minute"
HOUR = "1 hour"
# Defaults: the language filter's language, the ranks kept per window, the
# heavy-hitter share, the silence that ends a burst, the lateness bound.
DEFAULT_LANG = "es"
DEFAULT_TOP_K = 3
DEFAULT_PHI = 0.001
DEFAULT_BURST_GAP_SECONDS = 600
DEFAULT_LATE_SECONDS = 600
# How far apart a post and its deletion notice may be stamped: seven days.
DEFAULT_KEEP_SECONDS = 7 * 86400
# Posts within a span that make a flood.
DEFAULT_FLOOD = 5
DEFAULT_FLOOD_SECONDS = 600
# Seq offsets per bucket of the running-maximum scan.
DEFAULT_SEQ_BUCKET = 100_000


# Landing, quarantine and rendering.


def parsed_posts(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Typed posts: ``seq, arrived_at, post_id, lang, text, tags, is_delete``."""
    cols = ("post_id", "lang", "text", "tags", "is_delete")
    return posts(feed, strict, cols).select("seq", "arrived_at", *cols)


def land_post_table(feed: DataFrame, path: str) -> None:
    """Parse the feed once and write every post with all its columns.

    Every feed job accepts the table this writes in place of the raw feed
    and then reads its columns instead of parsing JSON again: at volume the
    parse, not the aggregation, is the cost of a feed job.
    """
    write_table(landed_posts(feed), path)


def post_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows whose payload is not a JSON object, as stored."""
    parsed = parse_feed(feed, keep_payload=True)
    return parsed.where(~F.col("is_object")).select("seq", "arrived_at", "payload")


def land_posts(feed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed posts and the invalid records as two Parquet tables."""
    write_table(parsed_posts(feed), table_path)
    write_table(post_quarantine(feed), quarantine_path)


def rendered_posts(feed: DataFrame) -> DataFrame:
    """Each post as ``Tweet [language=..., text=..., tags=[...]]``: ``seq, line``."""
    p = posts(feed, fields=("lang", "text", "tags"))
    return p.select("seq", render_post(F.col("lang"), F.col("text"), F.col("tags")).alias("line"))


def hashtag_occurrences(feed: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``seq, arrived_at, lang, tag, pos``."""
    occ = tag_occurrences(posts(feed, fields=("lang", "tags")), "seq", "arrived_at", "lang")
    return occ.select("seq", "arrived_at", "lang", "tag", F.col("pos").cast("int"))


def delete_notices(feed: DataFrame) -> DataFrame:
    """Deletion notices: ``seq, arrived_at, deleted_id, user_id``."""
    p = posts(feed, fields=("is_delete", "deleted_id", "deleted_user_id")).where("is_delete")
    return p.select("seq", "arrived_at", "deleted_id", F.col("deleted_user_id").alias("user_id"))


def posts_after_deletes(feed: DataFrame) -> DataFrame:
    """Posts with a numeric id, one per seq, minus those a deletion notice names.

    A notice removes its post whether it arrives before or after it.
    """
    return _without_deleted(_posts_and_notices(feed)).where(F.col("seq").isNotNull()).select("seq", "post_id", "lang", "text")


def _posts_and_notices(feed: DataFrame) -> DataFrame:
    """Rows of a post table: posts with a numeric id, and the ids that notices name, which have no ``seq``."""
    p = posts(feed, fields=("post_id", "lang", "text", "is_delete", "deleted_id"))
    of_post = lambda c: F.when(~F.col("is_delete"), F.col(c)).alias(c)
    named = F.when(F.col("is_delete"), F.col("deleted_id")).otherwise(F.col("post_id")).alias("post_id")
    return p.select(named, *map(of_post, ("seq", "lang", "text"))).where(F.col("post_id").isNotNull())


def _without_deleted(rows: DataFrame) -> DataFrame:
    """Each notice and each post that none names, once."""
    kept = rows.where(F.col("seq").isNotNull()).dropDuplicates(["seq"])
    notices = rows.where(F.col("seq").isNull()).dropDuplicates(["post_id"])
    return kept.join(notices.select("post_id"), "post_id", "left_anti").unionByName(notices)


def merge_feed_into_post_table(spark: SparkSession, path: str, feed_batch: DataFrame) -> int:
    """Merge a batch of feed rows into the post table at ``path``; returns how many of its buckets changed.

    The table is keyed by post id and keeps the ids that notices named, so a
    notice that arrives before its post still removes it when the post comes.
    Merging the same batch again changes nothing. Read it with :func:`read_post_table`.
    """
    return _merge_post_rows(path, _posts_and_notices(feed_batch))


def _merge_post_rows(path: str, rows: DataFrame) -> int:
    return merge_keyed(rows.sparkSession, path, rows, ["post_id"], lambda old, new: _without_deleted(old.unionByName(new)))


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    """The posts of a post table: ``seq, post_id, lang, text``."""
    rows = read_keyed(spark, path, T.StructType.fromDDL("post_id bigint, seq bigint, lang string, text string"))
    return rows.where(F.col("seq").isNotNull()).select("seq", "post_id", "lang", "text")


def deletions_and_posts(feed: DataFrame) -> DataFrame:
    """Posts and the deletion notices that name them: ``post_id, arrived_at, is_notice``."""
    p = posts(feed, fields=("post_id", "is_delete", "deleted_id"))
    named = F.when(F.col("is_delete"), F.col("deleted_id")).otherwise(F.col("post_id"))
    return p.select(named.alias("post_id"), "arrived_at", F.col("is_delete").alias("is_notice")).where(F.col("post_id").isNotNull())


def post_lifetimes(feed: DataFrame, keep_seconds: int = DEFAULT_KEEP_SECONDS) -> DataFrame:
    """How long each deleted post had stood: ``post_id, deleted_at, posted_at, stood_seconds``.

    The earliest notice of an id counts, and the earliest post stamped at most
    ``keep`` before or after it; ids whose post is not known have no ``posted_at``.
    """
    events = deletions_and_posts(feed).withColumn("at", micros("arrived_at"))
    deleted = events.where("is_notice").groupBy("post_id").agg(F.min("at").alias("deleted"))
    stamps = events.where("NOT is_notice").select("post_id", "at").join(deleted, "post_id")
    near = stamps.where(F.abs(F.col("at") - F.col("deleted")) <= keep_seconds * 1_000_000)
    posted = near.groupBy("post_id").agg(F.min("at").alias("posted"))
    return lifetimes(deleted.join(posted, "post_id", "left"))


def lifetimes(found: DataFrame) -> DataFrame:
    """The report on ``post_id, deleted, posted``, both in microseconds."""
    return found.select(
        "post_id",
        F.timestamp_micros("deleted").alias("deleted_at"),
        F.timestamp_micros("posted").alias("posted_at"),
        ((F.col("deleted") - F.col("posted")) / 1_000_000).alias("stood_seconds"),
    )


def dedup_post_feed(feed: DataFrame) -> DataFrame:
    """The feed with redeliveries dropped: one row per seq (copies are equal)."""
    return feed.dropDuplicates(["seq"]).select("seq", "arrived_at", "payload")


# Language filter and windowed counts.


def posts_in_language(feed: DataFrame, lang: str = DEFAULT_LANG, strict: bool = False) -> DataFrame:
    """Posts whose language equals ``lang`` exactly: ``lang, text``. Stateless."""
    return filter_equals(posts(feed, strict, ("lang", "text")), "lang", lang).select("lang", "text")


def render_posts_in_language(rows: DataFrame) -> DataFrame:
    """The language filter's rows as ``Tweet [language=..., text=..., tags=null]`` lines."""
    return rows.select(render_post(F.col("lang"), F.col("text"), None).alias("line"))


def posts_per_language(feed: DataFrame, duration: str = MINUTE, strict: bool = False) -> DataFrame:
    """Posts per language per window: ``lang, n, window_end``."""
    counts = windowed_counts(posts(feed, strict, ("lang",)), "arrived_at", duration, ["lang"])
    return with_window_end(counts).select("lang", "n", "window_end")


def posts_per_language_hour(feed: DataFrame) -> DataFrame:
    """Posts per language per one-hour window: ``lang, n, window_end``."""
    return posts_per_language(feed, HOUR)


def posts_per_language_sliding(feed: DataFrame, duration: str = "5 minutes", slide: str = MINUTE) -> DataFrame:
    """Posts per language over sliding windows: ``window_end, lang, n``."""
    counts = windowed_counts(posts(feed, fields=("lang",)), "arrived_at", duration, ["lang"], slide=slide)
    return with_window_end(counts).select("window_end", "lang", "n")


def language_share_per_hour(feed: DataFrame) -> DataFrame:
    """Each language's share of the posts of each hour: ``window_end, lang, n, share``.

    The per-window total is a window sum over the already aggregated
    (window, language) rows, one per language.
    """
    counts = windowed_counts(posts(feed, fields=("lang",)), "arrived_at", HOUR, ["lang"])
    total = F.sum("n").over(Window.partitionBy("window"))
    shared = counts.withColumn("share", F.col("n") / total)
    return with_window_end(shared).select("window_end", "lang", "n", "share")


def hashtag_counts_per_minute(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Occurrences per hashtag per minute: ``window_end, tag, n``."""
    occ = tag_occurrences(posts(feed, strict, ("tags",)), "arrived_at")
    return with_window_end(windowed_counts(occ, "arrived_at", MINUTE, ["tag"])).select("window_end", "tag", "n")


def hashtag_counts_per_language_minute(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Occurrences per language and hashtag per minute: ``window_end, lang, tag, n``."""
    occ = tag_occurrences(posts(feed, strict, ("lang", "tags")), "arrived_at", "lang")
    counts = windowed_counts(occ, "arrived_at", MINUTE, ["lang", "tag"])
    return with_window_end(counts).select("window_end", "lang", "tag", "n")


def feed_volume_per_language_minute(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Hashtags and characters posted per language and minute: ``window_end, lang, n_tags, n_chars``.

    Posts without tags or text weigh nothing but still give their language a row.
    """
    p = posts(feed, strict, ("lang", "text", "tags")).select(
        "arrived_at", "lang", F.size("tags").alias("n_tags"), F.char_length("text").alias("n_chars")
    )
    sums = windowed_sums(p, "arrived_at", MINUTE, ["lang"], ["n_tags", "n_chars"])
    return with_window_end(sums).select("window_end", "lang", "n_tags", "n_chars")


def top_hashtag(feed: DataFrame, duration: str = MINUTE, strict: bool = False) -> DataFrame:
    """The most frequent hashtag per window: ``window_end, tag, n``.

    Ties go to the smallest tag. Two chained aggregates: counts per (window,
    tag), each combined partially per task, then the arg-max per window.
    """
    occ = tag_occurrences(posts(feed, strict, ("tags",)), "arrived_at")
    counts = windowed_counts(occ, "arrived_at", duration, ["tag"])
    return with_window_end(windowed_argmax(counts, [], "tag")).select("window_end", "tag", "n")


def top_hashtag_hour(feed: DataFrame) -> DataFrame:
    """The most frequent hashtag per one-hour window: ``window_end, tag, n``."""
    return top_hashtag(feed, HOUR)


def top_hashtag_per_language(feed: DataFrame, duration: str = MINUTE, strict: bool = False) -> DataFrame:
    """The most frequent hashtag per language per window: ``window_end, lang, tag, n``."""
    occ = tag_occurrences(posts(feed, strict, ("lang", "tags")), "arrived_at", "lang")
    counts = windowed_counts(occ, "arrived_at", duration, ["lang", "tag"])
    return with_window_end(windowed_argmax(counts, ["lang"], "tag")).select("window_end", "lang", "tag", "n")


def hashtag_window_counts(feed: DataFrame, duration: str = MINUTE) -> DataFrame:
    """Occurrences per (window, tag), keeping the ``window`` struct for later steps."""
    occ = tag_occurrences(posts(feed, fields=("tags",)), "arrived_at")
    return windowed_counts(occ, "arrived_at", duration, ["tag"])


def rank_window_counts(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Ranks 1..k per window of (window, tag, n) rows: ``window_end, rank, tag, n``."""
    ranked = windowed_top_k(counts, "tag", k)
    return with_window_end(ranked).select("window_end", F.col("rank").cast("int"), "tag", "n")


def top_k_hashtags_per_minute(feed: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent hashtags per minute, ranked: ``window_end, rank, tag, n``."""
    return rank_window_counts(hashtag_window_counts(feed, MINUTE), k)


def hashtag_hourly_trend(feed: DataFrame) -> DataFrame:
    """Each hashtag's occurrences per hour and the change from the hour before.

    ``window_end, tag, n, prev_n, change``: one row per hour and tag used in
    it; ``prev_n`` is the tag's count in the preceding hour (0 when unused).
    The previous hour is found by an equi-join on (tag, hour end), so no tag
    is ever ordered in one task.
    """
    occ = tag_occurrences(posts(feed, fields=("tags",)), "arrived_at")
    counts = with_window_end(windowed_counts(occ, "arrived_at", HOUR, ["tag"]))
    earlier = counts.select(
        "tag", (F.col("window_end") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), F.col("n").alias("prev_n")
    )
    joined = counts.join(earlier, ["tag", "window_end"], "left")
    prev = F.coalesce(F.col("prev_n"), F.lit(0)).cast("bigint")
    return joined.select("window_end", "tag", "n", prev.alias("prev_n"), (F.col("n") - prev).alias("change"))


# Whole-feed hashtag and language statistics.


def hashtag_first_seen(feed: DataFrame) -> DataFrame:
    """Per hashtag: the first arrival among its occurrences and its total count."""
    occ = tag_occurrences(posts(feed, fields=("tags",)), "arrived_at")
    return occ.groupBy("tag").agg(F.min("arrived_at").alias("first_seen"), F.count(F.lit(1)).alias("n"))


def hashtag_pairs(feed: DataFrame) -> DataFrame:
    """Posts holding both of two different hashtags: ``tag_a, tag_b, n`` with ``tag_a < tag_b``."""
    distinct_tags = F.array_sort(F.array_distinct(F.col("tags")))
    pairs = posts(feed, fields=("tags",)).select(F.explode(ordered_pairs(distinct_tags)).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(F.count(F.lit(1)).alias("n"))


def hashtags_per_post_stats(feed: DataFrame) -> DataFrame:
    """Per language: posts, posts with tags, mean tags per post."""
    p = posts(feed, fields=("lang", "tags")).withColumn("n_tags", F.size("tags"))
    return p.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("n_tags") > 0, F.lit(1))).alias("n_tagged"),
        F.avg("n_tags").alias("avg_tags"),
    )


def post_length_by_language(feed: DataFrame) -> DataFrame:
    """Per language: posts, mean and greatest text length in code points."""
    p = posts(feed, fields=("lang", "text")).withColumn("chars", F.char_length("text"))
    return p.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("chars").alias("avg_chars"),
        F.max("chars").cast("bigint").alias("max_chars"),
    )


def hashtag_case_variants(feed: DataFrame) -> DataFrame:
    """Hashtags used in several letter-case forms: ``tag_lower, variants, n``.

    Occurrences are first counted per exact form; the second aggregate then
    groups forms, of which a tag has only a handful.
    """
    occ = tag_occurrences(posts(feed, fields=("tags",)))
    per_form = occ.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_form.groupBy(F.lower("tag").alias("tag_lower")).agg(
        F.array_sort(F.collect_list("tag")).alias("variants"), F.sum("n").alias("n")
    )
    return grouped.where(F.size("variants") >= 2)


def approx_distinct_hashtags_per_language(feed: DataFrame) -> DataFrame:
    """Estimated distinct hashtags per language (HyperLogLog++): ``lang, n_tags_est``."""
    occ = tag_occurrences(posts(feed, fields=("lang", "tags")), "lang")
    return approx_distinct(occ, ["lang"], "tag", "n_tags_est")


def approx_distinct_posters_per_minute(feed: DataFrame) -> DataFrame:
    """Estimated distinct posting users per minute: ``window_end, n_users_est``."""
    p = posts(feed, fields=("user_id", "is_delete")).where(F.col("user_id").isNotNull() & ~F.col("is_delete"))
    counts = approx_distinct(p, [F.window("arrived_at", MINUTE).alias("window")], "user_id", "n_users_est")
    return with_window_end(counts).select("window_end", "n_users_est")


def heavy_hitter_hashtags(feed: DataFrame, phi: float = DEFAULT_PHI) -> DataFrame:
    """Hashtags with at least a ``phi`` share of all occurrences: ``tag, n_est``."""
    return heavy_hitters(tag_occurrences(posts(feed, fields=("tags",))), "tag", phi)


def hashtag_bursts(feed: DataFrame, gap_seconds: int = DEFAULT_BURST_GAP_SECONDS) -> DataFrame:
    """Bursts per hashtag: runs of occurrences less than ``gap`` apart.

    ``tag, burst_start, burst_end, n``: the burst's first arrival, its last
    arrival plus the gap, and its occurrences. Occurrences are first reduced
    per (tag, gap-wide bucket) by a partial aggregate, so a tag used
    everywhere costs one row per bucket rather than a sort of its rows.
    """
    occ = tag_occurrences(posts(feed, fields=("tags",)), "arrived_at").select("tag", "arrived_at")
    runs = sessions(occ, ["tag"], "arrived_at", gap_seconds)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    return runs.select("tag", F.col("start").alias("burst_start"), (F.col("last") + gap).alias("burst_end"), "n")


def posting_floods(feed: DataFrame, threshold: int = DEFAULT_FLOOD, span_seconds: int = DEFAULT_FLOOD_SECONDS) -> DataFrame:
    """Users with at least ``threshold`` posts within a span: ``user_id, peak_n, peak_start, n``.

    Spans start at posts, not at full minutes. Redelivered records count once;
    posts without a numeric user are left out.
    """
    p = posts(feed, fields=("user_id",)).where(F.col("user_id").isNotNull()).dropDuplicates(["seq"])
    return peak_counts(p, ["user_id"], "arrived_at", span_seconds).where(F.col("peak_n") >= threshold)


def hashtag_components(feed: DataFrame) -> DataFrame:
    """Connected components of the hashtag co-occurrence graph: ``tag, component, size``.

    Each post links its tags to its smallest tag (a star rather than every
    pair, which keeps the same components with one edge per tag), and the
    edges are de-duplicated before the iterative labelling.
    """
    p = posts(feed, fields=("tags",)).select(F.array_distinct("tags").alias("tags")).where(F.size("tags") > 0)
    star = p.select(F.array_min("tags").alias("hub"), F.explode("tags").alias("tag"))
    nodes = star.select(F.col("tag").alias("node")).distinct()
    edges = undirected(star.select(F.col("tag").alias("src"), F.col("hub").alias("dst")).distinct())
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def posts_per_language_event_time(
    feed: DataFrame, late_seconds: int = DEFAULT_LATE_SECONDS, seq_bucket: int = DEFAULT_SEQ_BUCKET
) -> tuple[DataFrame, DataFrame]:
    """Posts per language per minute of creation time, and the late posts set aside.

    Returns ``(counts, late)``. Posts are taken in ``seq`` order; a post is
    late when its creation time is more than ``late_seconds`` before the
    greatest creation time among posts with a smaller seq. Copies of a seq
    are collapsed first, then the running maximum is a two-level scan over
    seq buckets (a window without a key would sort the whole feed in one
    task), and the result is joined back by seq.
    """
    p = posts(feed, fields=("lang", "created_ms", "is_delete")).where(
        F.col("created_ms").isNotNull() & ~F.col("is_delete")
    ).select("seq", "arrived_at", "lang", "created_ms")
    per_seq = p.groupBy("seq").agg(F.max("created_ms").alias("_created"))
    scanned = running_max_before(per_seq, "seq", "_created", "_max_before", seq_bucket)
    flagged = p.join(scanned.select("seq", "_max_before"), "seq")
    bound = F.col("_max_before") - F.lit(late_seconds * 1000)
    flagged = flagged.withColumn("is_late", F.coalesce(F.col("created_ms") < bound, F.lit(False)))
    created = F.timestamp_millis(F.col("created_ms"))
    on_time = flagged.where(~F.col("is_late")).withColumn("created_at", created)
    counts = with_window_end(windowed_counts(on_time, "created_at", MINUTE, ["lang"])).select("window_end", "lang", "n")
    late = flagged.where("is_late").select("seq", "arrived_at", "lang", created.alias("created_at"))
    return counts, late


def late_posts(feed: DataFrame) -> DataFrame:
    """The posts the event-time count sets aside as late: ``seq, arrived_at, lang, created_at``."""
    return posts_per_language_event_time(feed)[1]


# Jobs over a folder of landed tables.


def parsed_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_posts(read_post_feed(spark, base_dir))


def post_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_quarantine(read_post_feed(spark, base_dir))


def rendered_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rendered_posts(read_post_feed(spark, base_dir))


def hashtag_occurrences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_occurrences(read_post_feed(spark, base_dir))


def delete_notices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delete_notices(read_post_feed(spark, base_dir))


def posts_after_deletes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the posts as a table, merge the deletion notices into it and return the posts left."""
    rows, path = land(_posts_and_notices(read_post_feed(spark, base_dir)), "parsed-posts"), new_folder(spark, "posts")
    _merge_post_rows(path, rows.where(F.col("seq").isNotNull()))
    _merge_post_rows(path, rows.where(F.col("seq").isNull()))
    return read_post_table(spark, path)


def dedup_post_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_post_feed(read_post_feed(spark, base_dir))


def posts_in_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_in_language(read_post_feed(spark, base_dir))


def posts_per_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_language(read_post_feed(spark, base_dir))


def posts_per_language_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_language_hour(read_post_feed(spark, base_dir))


def posts_per_language_sliding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_language_sliding(read_post_feed(spark, base_dir))


def language_share_per_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_share_per_hour(read_post_feed(spark, base_dir))


def hashtag_counts_per_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_counts_per_minute(read_post_feed(spark, base_dir))


def hashtag_counts_per_language_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_counts_per_language_minute(read_post_feed(spark, base_dir))


def top_hashtag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_hashtag(read_post_feed(spark, base_dir))


def top_hashtag_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_hashtag_hour(read_post_feed(spark, base_dir))


def top_hashtag_per_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_hashtag_per_language(read_post_feed(spark, base_dir))


def top_k_hashtags_per_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_k_hashtags_per_minute(read_post_feed(spark, base_dir))


def hashtag_first_seen_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_first_seen(read_post_feed(spark, base_dir))


def hashtag_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_pairs(read_post_feed(spark, base_dir))


def hashtags_per_post_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags_per_post_stats(read_post_feed(spark, base_dir))


def post_length_by_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_length_by_language(read_post_feed(spark, base_dir))


def hashtag_case_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_case_variants(read_post_feed(spark, base_dir))


def approx_distinct_hashtags_per_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_hashtags_per_language(read_post_feed(spark, base_dir))


def approx_distinct_posters_per_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_posters_per_minute(read_post_feed(spark, base_dir))


def heavy_hitter_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_hashtags(read_post_feed(spark, base_dir))


def hashtag_bursts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_bursts(read_post_feed(spark, base_dir))


def hashtag_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_components(read_post_feed(spark, base_dir))


def posts_per_language_event_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_language_event_time(read_post_feed(spark, base_dir))[0]


def feed_volume_per_language_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_volume_per_language_minute(read_post_feed(spark, base_dir))


def post_lifetimes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_lifetimes(read_post_feed(spark, base_dir))


def posting_floods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posting_floods(read_post_feed(spark, base_dir))


def hashtag_hourly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_hourly_trend(read_post_feed(spark, base_dir))


def late_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_posts(read_post_feed(spark, base_dir))
