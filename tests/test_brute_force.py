"""Jobs without an exact SQL statement, checked against brute-force versions."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.functions.posts import posts, tag_occurrences
from marquee.operators.asof import carry_forward, running_max_before as sliced_running_max
from marquee.operators.buckets import running_max_before, sessions
from marquee.plans import feed, ratings
from marquee.sources.tables import read_movies, read_post_feed, read_ratings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_within_ten_percent(spark, base):
    r = read_ratings(spark, base)
    est = {x.movie_id: x.n_users_est for x in ratings.approx_distinct_raters_per_movie(r).collect()}
    exact = {x.movie_id: x.n for x in r.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.1 * n


def test_approx_distinct_tags_and_posters_within_ten_percent(spark, base):
    raw = read_post_feed(spark, base)
    occ = tag_occurrences(posts(raw), "lang")
    exact = {x.lang: x.n for x in occ.groupBy("lang").agg(F.count_distinct("tag").alias("n")).collect()}
    est = {x.lang: x.n_tags_est for x in feed.approx_distinct_hashtags_per_language(raw).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= 0.1 * n for k, n in exact.items())
    p = posts(raw).where(F.col("user_id").isNotNull())
    exact_w = {
        x.window_end: x.n
        for x in p.groupBy(F.window("arrived_at", "1 minute").end.alias("window_end"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    est_w = {x.window_end: x.n_users_est for x in feed.approx_distinct_posters_per_minute(raw).collect()}
    assert est_w.keys() == exact_w.keys()
    assert all(abs(est_w[k] - n) <= 0.1 * n for k, n in exact_w.items())


def test_approx_median_rank_within_one_percent(spark, base):
    movies, r = read_movies(spark, base), read_ratings(spark, base)
    hist = defaultdict(Counter)
    for x in ratings.genre_rating_histogram(movies, r).collect():
        hist[x.genre][x.rating] += x.n
    for x in ratings.approx_rating_median_per_genre(movies, r).collect():
        counts = hist[x.genre]
        n = sum(counts.values())
        assert x.n == n
        target, slack = math.ceil(n / 2), max(1, 0.01 * n)
        below = sum(c for v, c in counts.items() if v < x.median_rating)
        lo, hi = below + 1, below + counts[x.median_rating]
        assert lo - slack <= target <= hi + slack


def test_heavy_hitters_guarantee(spark, base):
    raw = read_post_feed(spark, base)
    counts = Counter(x.tag for x in tag_occurrences(posts(raw)).collect())
    total, phi = sum(counts.values()), 0.001
    got = {x.tag: x.n_est for x in feed.heavy_hitter_hashtags(raw, phi).collect()}
    for tag, n in counts.items():
        if n >= phi * total:
            assert tag in got
    for tag, est in got.items():
        assert counts[tag] >= phi * total / 2
        assert abs(est - counts[tag]) <= phi * total / 2


def test_hashtag_components_match_union_find(spark, base):
    raw = read_post_feed(spark, base)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in posts(raw).select("tags").collect():
        for t in row.tags:
            parent.setdefault(t, t)
        for t in row.tags[1:]:
            a, b = find(row.tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    want = {}
    for group in members.values():
        for t in group:
            want[t] = (min(group), len(group))
    got = {x.tag: (x.component, x.size) for x in feed.hashtag_components(raw).collect()}
    assert got == want


def _sorted_by(rows, *keys):
    return sorted(rows, key=lambda r: tuple(r[k] for k in keys))


def test_bursts_match_a_sequential_scan(spark, base):
    raw = read_post_feed(spark, base)
    gap = 600
    by_tag = defaultdict(list)
    for x in tag_occurrences(posts(raw), "arrived_at").collect():
        by_tag[x.tag].append(x.arrived_at)
    want = []
    for tag, stamps in by_tag.items():
        stamps.sort()
        start = prev = stamps[0]
        n = 1
        for s in stamps[1:]:
            if (s - prev).total_seconds() >= gap:
                want.append((tag, start, prev, n))
                start, n = s, 0
            prev = s
            n += 1
        want.append((tag, start, prev, n))
    import datetime as dt

    want = sorted((t, a, b + dt.timedelta(seconds=gap), n) for t, a, b, n in want)
    got = sorted(tuple(x) for x in feed.hashtag_bursts(raw, gap).collect())
    assert got == want


def test_scans_match_sequential_versions(spark):
    rows = [(k, t, v) for k in ("a", "b") for t in range(40) for v in [None if (t * 7 + len(k)) % 3 else t * 10]]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint")
    out = {(r.k, r.t): r.c for r in carry_forward(df, ["k"], ["t"], "v", "c", slices=5).collect()}
    back = {(r.k, r.t): r.c for r in carry_forward(df, ["k"], ["t"], "v", "c", inclusive=False, backward=True, slices=5).collect()}
    for k in ("a", "b"):
        last = None
        for t in range(40):
            v = next(r[2] for r in rows if r[0] == k and r[1] == t)
            last = v if v is not None else last
            assert out[(k, t)] == last
        for t in range(40):
            later = [r[2] for r in rows if r[0] == k and r[1] > t and r[2] is not None]
            assert back[(k, t)] == (min(r[1] for r in rows if r[0] == k and r[1] > t and r[2] is not None) * 10 if later else None)
    seqs = spark.createDataFrame([(i, (i * 37) % 101) for i in range(300)], "seq bigint, m bigint")
    for result in (
        running_max_before(seqs, "seq", "m", "mb", width=16).collect(),
        sliced_running_max(seqs, [], "seq", "m", "mb", slices=4).collect(),
    ):
        got = {r.seq: r.mb for r in result}
        best = None
        for i in range(300):
            assert got[i] == best
            m = (i * 37) % 101
            best = m if best is None else max(best, m)


def test_sessions_on_bucket_borders(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    stamps = [0, 5, 9.999, 10, 25, 34.9, 60, 61]
    df = spark.createDataFrame([("x", t0 + dt.timedelta(seconds=s)) for s in stamps], "k string, ts timestamp")
    got = sorted((r.start, r.last, r.n) for r in sessions(df, ["k"], "ts", 10).collect())
    at = lambda s: t0 + dt.timedelta(seconds=s)
    assert got == [(at(0), at(10), 4), (at(25), at(34.9), 2), (at(60), at(61), 2)]


def test_distinct_estimates_of_large_and_tiny_groups(spark):
    from marquee.operators.sketches import approx_distinct

    big = spark.range(50_000).select(F.lit("big").alias("k"), (F.col("id") % 30_000).alias("v"))
    tiny = spark.createDataFrame([("tiny", v) for v in (1, 2, 2, 3, 5, 8, 13, 21, 34)], "k string, v bigint")
    got = {r.k: r.n for r in approx_distinct(big.unionByName(tiny), ["k"], "v", "n").collect()}
    assert got["tiny"] == 8
    assert abs(got["big"] - 30_000) <= 3_000


def test_bucket_widths_do_not_change_results(spark, base):
    from marquee.plans import control
    from marquee.sources.tables import read_control_lines
    from tests.compare import normalise

    raw, lines = read_post_feed(spark, base), read_control_lines(spark, base)
    gates = [
        normalise(control.gate_posts(raw, lines, ["tags"], bucket_seconds=w).collect()) for w in (60, 3600, 86400)
    ]
    assert gates[0] == gates[1] == gates[2]
    late = [normalise(feed.posts_per_language_event_time(raw, seq_bucket=w)[1].collect()) for w in (7, 1000, 10**6)]
    assert late[0] == late[1] == late[2]
