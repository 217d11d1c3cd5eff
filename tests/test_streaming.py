"""Streaming forms equal the batch jobs, across a stop and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from marquee.plans import control, feed
from marquee.sources.streams import read_control_stream, read_feed_stream, read_raw_feed_stream
from marquee.sources.tables import read_control_lines, read_post_feed
from marquee.streaming import gate, jobs, timers
from tests.compare import normalise
from tests.streaming_support import heartbeat, split_at, write_chunk


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    """Streaming state lives per shuffle partition; a few are enough for these inputs."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def feed_table(spark, data_root):
    return read_post_feed(spark, os.path.join(data_root, "sf0.001"))


def _midpoint(df):
    row = df.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) / 2, row["hi"]


def _replay(spark, scratch_dir, feed_df, build, finish_with_heartbeat=True):
    """Run ``build(stream)`` twice over a two-part replay and return the sink's rows."""
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ckpt")
    cut, last = _midpoint(feed_df)
    first, second = split_at(feed_df, cut)
    write_chunk(first, src, "part-1")
    q = jobs.start_append(build(read_feed_stream(spark, src)), out, ckpt, available_now=True)
    q.awaitTermination()
    write_chunk(second, src, "part-2")
    if finish_with_heartbeat:
        write_chunk(heartbeat(spark, last), src, "part-3")
    q = jobs.start_append(build(read_feed_stream(spark, src)), out, ckpt, available_now=True)
    q.awaitTermination()
    return spark.read.parquet(out)


@pytest.mark.parametrize(
    "job",
    [
        feed.posts_per_language,
        feed.top_hashtag,
        feed.top_hashtag_per_language,
        feed.hashtag_counts_per_minute,
        feed.hashtag_counts_per_language_minute,
        feed.posts_per_language_hour,
        feed.top_hashtag_hour,
        feed.posts_per_language_sliding,
        feed.feed_volume_per_language_minute,
        feed.approx_distinct_posters_per_minute,
    ],
    ids=lambda f: f.__name__,
)
def test_windowed_stream_equals_batch(spark, scratch_dir, feed_table, job):
    streamed = _replay(spark, scratch_dir, feed_table, lambda s: jobs.windowed_job(s, job))
    batch = job(feed_table)
    assert normalise(streamed.select(*batch.columns).collect()) == normalise(batch.collect())


def test_language_filter_stream_survives_restart(spark, scratch_dir, feed_table):
    streamed = _replay(spark, scratch_dir, feed_table, jobs.posts_in_language_stream, finish_with_heartbeat=False)
    batch = feed.posts_in_language(feed_table)
    assert normalise(streamed.collect()) == normalise(batch.collect())


def test_dedup_stream_emits_each_seq_once(spark, scratch_dir, feed_table):
    streamed = _replay(spark, scratch_dir, feed_table, jobs.dedup_feed_stream, finish_with_heartbeat=False)
    batch = feed.dedup_post_feed(feed_table)
    assert normalise(streamed.collect()) == normalise(batch.collect())


def test_top_k_stream_equals_batch(spark, scratch_dir, feed_table):
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ckpt")
    cut, last = _midpoint(feed_table)
    first, second = split_at(feed_table, cut)
    write_chunk(first, src, "part-1")
    jobs.top_k_hashtags_stream(read_feed_stream(spark, src), out, ckpt, available_now=True).awaitTermination()
    write_chunk(second, src, "part-2")
    write_chunk(heartbeat(spark, last), src, "part-3")
    jobs.top_k_hashtags_stream(read_feed_stream(spark, src), out, ckpt, available_now=True).awaitTermination()
    streamed = spark.read.parquet(out).drop("batch")
    batch = feed.top_k_hashtags_per_minute(feed_table)
    assert normalise(streamed.select(*batch.columns).collect()) == normalise(batch.collect())


def test_gate_stream_equals_batch_across_restart(spark, scratch_dir, data_root):
    base = os.path.join(data_root, "sf0.01")
    posts_table = read_post_feed(spark, base)
    lines = read_control_lines(spark, base)
    cut, _ = _midpoint(posts_table)
    psrc, csrc = os.path.join(scratch_dir, "posts"), os.path.join(scratch_dir, "controls")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    p1, p2 = split_at(posts_table, cut)
    c1, c2 = split_at(lines, cut)

    def run():
        df = gate.gate_stream(read_feed_stream(spark, psrc), read_control_stream(spark, csrc))
        jobs.start_append(df, out, ckpt, available_now=True).awaitTermination()

    write_chunk(p1, psrc, "part-1")
    write_chunk(c1, csrc, "part-1")
    run()
    write_chunk(p2, psrc, "part-2")
    write_chunk(c2, csrc, "part-2")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
    streamed = spark.read.parquet(out).select("seq", "lang", "passed")
    batch = control.gate_decisions(posts_table, lines)
    assert normalise(streamed.collect()) == normalise(batch.collect())


def test_burst_stream_equals_batch(spark, scratch_dir, feed_table):
    streamed = _replay(spark, scratch_dir, feed_table, jobs.hashtag_bursts_stream)
    batch = feed.hashtag_bursts(feed_table)
    assert normalise(streamed.select(*batch.columns).collect()) == normalise(batch.collect())


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (gate.gated_post_counts_stream, control.gated_post_counts),
        (gate.gated_hashtag_counts_stream, control.gated_hashtag_counts_per_minute),
    ],
    ids=["posts", "hashtags"],
)
def test_gated_counts_stream_equals_batch(spark, scratch_dir, data_root, stream_job, batch_job):
    base = os.path.join(data_root, "sf0.01")
    posts_table = read_post_feed(spark, base)
    lines = read_control_lines(spark, base)
    cut, last = _midpoint(posts_table)
    psrc, csrc = os.path.join(scratch_dir, "posts"), os.path.join(scratch_dir, "controls")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    p1, p2 = split_at(posts_table, cut)
    c1, c2 = split_at(lines, cut)

    def run():
        df = stream_job(read_feed_stream(spark, psrc), read_control_stream(spark, csrc))
        jobs.start_append(df, out, ckpt, available_now=True).awaitTermination()

    write_chunk(p1, psrc, "part-1")
    write_chunk(c1, csrc, "part-1")
    run()
    write_chunk(p2, psrc, "part-2")
    write_chunk(c2, csrc, "part-2")
    write_chunk(heartbeat(spark, last), psrc, "part-3")
    run()
    streamed = spark.read.parquet(out)
    batch = batch_job(posts_table, lines)
    assert normalise(streamed.select(*batch.columns).collect()) == normalise(batch.collect())


def test_event_time_streams_equal_batch(spark, scratch_dir, feed_table):
    from marquee.streaming import event_time

    src = os.path.join(scratch_dir, "src")
    staging, late = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "late")
    out = os.path.join(scratch_dir, "out")
    ck1, ck2 = os.path.join(scratch_dir, "ck1"), os.path.join(scratch_dir, "ck2")
    cut = feed_table.approxQuantile("seq", [0.5], 0.0)[0]
    first, second = feed_table.where(F.col("seq") <= cut), feed_table.where(F.col("seq") > cut)
    last_ms = feed_table.select(F.max("arrived_at")).first()[0]

    def run():
        event_time.split_late_posts(read_feed_stream(spark, src), staging, late, ck1, available_now=True).awaitTermination()
        counts = event_time.staged_counts_stream(spark, staging)
        jobs.start_append(counts, out, ck2, available_now=True).awaitTermination()

    write_chunk(first, src, "part-1")
    run()
    write_chunk(second, src, "part-2")
    # A post created a day after the feed (made up for the test) closes every window.
    far = int(last_ms.timestamp() * 1000) + 86_400_000
    beat = spark.createDataFrame(
        [(10**15, last_ms, '{"timestamp_ms":"%d"}' % far)], "seq bigint, arrived_at timestamp, payload string"
    )
    write_chunk(beat, src, "part-3")
    run()
    batch_counts, batch_late = feed.posts_per_language_event_time(feed_table)
    assert normalise(spark.read.parquet(out).select(*batch_counts.columns).collect()) == normalise(batch_counts.collect())
    assert normalise(spark.read.parquet(late).select(*batch_late.columns).collect()) == normalise(batch_late.collect())


def test_windowed_stream_equals_batch_on_dirty_tables(spark, scratch_dir, data_root):
    dirty = read_post_feed(spark, os.path.join(data_root, "odd"))
    streamed = _replay(spark, scratch_dir, dirty, lambda s: jobs.windowed_job(s, feed.top_hashtag_per_language))
    batch = feed.top_hashtag_per_language(dirty)
    assert normalise(streamed.select(*batch.columns).collect()) == normalise(batch.collect())


def test_feed_stream_reads_json_lines(spark, scratch_dir, feed_table):
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    feed_table.coalesce(1).write.json(os.path.join(src, "part-1"))
    stream = read_feed_stream(spark, src, fmt="json")
    jobs.start_append(jobs.posts_in_language_stream(stream), out, ckpt, available_now=True).awaitTermination()
    batch = feed.posts_in_language(feed_table)
    assert normalise(spark.read.parquet(out).collect()) == normalise(batch.collect())


def test_burst_stream_splits_stamps_exactly_one_gap_apart(spark, scratch_dir):
    # Three posts made up for the test: the second follows at once, the third one gap later.
    payload = '{"id":1,"entities":{"hashtags":[{"text":"a"}]}}'
    stamps = ["2024-01-01 00:00:00", "2024-01-01 00:01:00", "2024-01-01 00:11:00"]
    made = spark.createDataFrame([(i, s, payload) for i, s in enumerate(stamps)], "seq bigint, arrived_at string, payload string")
    made = made.withColumn("arrived_at", F.to_timestamp("arrived_at"))
    streamed = _replay(spark, scratch_dir, made, jobs.hashtag_bursts_stream)
    batch = feed.hashtag_bursts(made)
    assert normalise(streamed.select(*batch.columns).collect()) == normalise(batch.collect())
    assert sorted(r.n for r in streamed.collect()) == [1, 2]


def test_staged_posts_of_a_replayed_batch_count_once(spark, scratch_dir):
    from marquee.streaming import event_time

    staging, out, ckpt = (os.path.join(scratch_dir, x) for x in ("staging", "out", "ckpt"))
    row = "timestamp'2024-01-01 00:00:05' arrived_at, 'en' lang, {} created_at, {}L batch_id, {} copy"
    stamp, later = "timestamp'2024-01-01 00:00:00'", "timestamp'2024-01-02 00:00:00'"

    def stage(seq, created, batch, copy):
        made = spark.sql(f"select {seq}L seq, " + row.format(created, batch, copy))
        made.write.mode("append").parquet(f"{staging}/batch={batch}")

    def run():
        counts = event_time.staged_counts_stream(spark, staging)
        jobs.start_append(counts, out, ckpt, available_now=True).awaitTermination()

    stage(1, stamp, 0, 1)
    stage(1, stamp, 0, 2)  # a second copy in the feed counts
    run()
    stage(1, stamp, 0, 1)  # the batch again
    stage(1, stamp, 0, 2)
    run()
    stage(2, later, 1, 1)
    run()
    assert [(r.lang, r.n) for r in spark.read.parquet(out).collect()] == [("en", 2)]


def test_raw_lines_land_once_whatever_their_files(spark, scratch_dir, feed_table):
    """Lines invented for this test, among real ones: repeated, broken, blank and with odd line ends."""
    lines = [r.payload for r in feed_table.limit(50).collect()] + ["{broken", " \t", "same", "same", "caf\u00e9 \u2028 x", "", ""]
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    os.mkdir(src)
    started = spark.sql("SELECT current_timestamp()").first()[0]
    for part, ends in enumerate(("\n", "\r\n", "\r")):
        with open(os.path.join(src, f"{part}.txt"), "w", newline="", encoding="utf-8") as f:
            f.write(ends.join(lines[part::3]))
        query = jobs.start_append(read_raw_feed_stream(spark, src, 1), out, ckpt, available_now=True)
        query.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert sorted(r.payload for r in rows) == sorted(x for line in lines for x in re.split("\r\n|\r|\n", line) if x)
    assert all(r.arrived_at >= started for r in rows)


def test_lifetimes_of_deleted_posts_equal_batch(spark, scratch_dir, feed_table):
    keep = 2 * 3600
    streamed = _replay(spark, scratch_dir, feed_table, lambda s: timers.post_lifetimes_stream(s, keep))
    batch = feed.post_lifetimes(feed_table, keep).collect()
    assert normalise(streamed.collect()) == normalise(batch)
    assert any(r.posted_at for r in batch) and not all(r.posted_at for r in batch)


def test_lifetimes_settle_many_ids_in_one_call(spark, scratch_dir, feed_table):
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    write_chunk(feed_table, src, "part-1")
    query = jobs.start_append(timers.post_lifetimes_stream(read_feed_stream(spark, src), groups=5), out, ckpt, available_now=True)
    query.awaitTermination()
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert kept and 0 < max(kept) <= 5


def silences(posts, commands, newest, span):
    """Plain Python over (stamp, lang) and (stamp, seq, pos, lang, enabled)."""
    out = []
    for lang in {c[3] for c in commands}:
        events = sorted([(t, 0, s, p, e) for t, s, p, of, e in commands if of == lang] + [(t, 1, 0, 0, None) for t, of in posts if of == lang])
        is_open, since = False, None
        for t, kind, _, _, enabled in events:
            if is_open and (kind or not enabled):
                out += [(lang, since)] if t - since >= span else []
                is_open, since = bool(kind), t
            elif not is_open and enabled:
                is_open, since = True, t
        out += [(lang, since)] if is_open and newest - since >= span else []
    return sorted(out)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_silent_languages_in_batch_and_as_a_stream(spark, scratch_dir, data_root, table_set):
    base = os.path.join(data_root, table_set)
    table, lines = read_post_feed(spark, base), read_control_lines(spark, base)
    said = {(r.arrived_at, r.lang) for r in feed.parsed_posts(table).collect()}
    commands = {(r.arrived_at, r.seq, r.pos, r.lang, r.enabled) for r in control.parse_controls(lines).collect()}
    newest = max(r.arrived_at for df in (table, lines) for r in df.select("arrived_at").collect())
    want = silences(said, commands, newest, dt.timedelta(minutes=10))
    assert want and sorted(map(tuple, control.silent_languages(table, lines).collect())) == want
    src, commanded, out, ckpt = (os.path.join(scratch_dir, n) for n in ("posts", "commands", "out", "ckpt"))
    cut, _ = _midpoint(table)
    last = heartbeat(spark, newest).withColumn("arrived_at", F.lit(newest) + F.expr("INTERVAL 10 MINUTES"))
    for part, (some, of) in enumerate(zip(split_at(table, cut), split_at(lines, cut))):
        write_chunk(some if part == 0 else some.unionByName(last), src, f"part-{part}")
        write_chunk(of, commanded, f"part-{part}")
        streams = read_feed_stream(spark, src), read_control_stream(spark, commanded)
        jobs.start_append(timers.silent_languages_stream(*streams), out, ckpt, available_now=True).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == want
