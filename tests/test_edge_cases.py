"""Hand-written inputs with the awkward cases of each job family.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.controls import parse_commands
from marquee.plans import catalogue, control, feed, ratings
from marquee.sources.csv import read_csv_lenient, read_csv_strict

MOVIES_CSV = """movieId,title,genres
1,"Harbour, The (1999)",War|Drama|War
2,L'été (2001),Drama
3,Loud (2003),Docudrama|drama
4,"Say ""Hi"" (2004)",War
5,Unrated,(no genres listed)
x,Bad id,Drama
6,Too short
7,Too long,Drama,extra
,No id,Drama
"""

RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,5.0,0
2,1,4.0,0
3,1,3.0,0
1,2,4.0,0
2,2,4.0,0
1,3,0.5,0
2,3,0.5,0
1,4,1.0,0
1,99,5.0,0
2,99,5.0,0
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def catalogue_files(scratch_dir):
    return _write(scratch_dir, "movies.csv", MOVIES_CSV), _write(scratch_dir, "ratings.csv", RATINGS_CSV)


def _movies(spark, path):
    accepted, rejected = read_csv_lenient(spark, path, schemas.MOVIES)
    return accepted, rejected


def _ratings(spark, path):
    return read_csv_strict(spark, path, schemas.RATINGS)


def test_lenient_scan_keeps_same_rows_under_any_projection(spark, catalogue_files):
    accepted, rejected = _movies(spark, catalogue_files[0])
    assert sorted(r.movie_id for r in accepted.collect()) == [1, 2, 3, 4, 5]
    assert accepted.count() == 5
    assert accepted.select("title").count() == 5
    titles = {r.movie_id: r.title for r in accepted.collect()}
    assert titles[1] == "Harbour, The (1999)"
    assert titles[4] == 'Say "Hi" (2004)'
    assert rejected.count() == 4


def test_genre_filter_is_whole_token_and_case_sensitive(spark, catalogue_files):
    movies, _ = _movies(spark, catalogue_files[0])
    rows = {r.title: r.genres for r in catalogue.movies_in_genre(movies, "Drama").collect()}
    assert rows == {"Harbour, The (1999)": ["Drama", "War"], "L'été (2001)": ["Drama"]}


def test_genre_average_uses_first_genre_and_weights_rows(spark, catalogue_files):
    movies, _ = _movies(spark, catalogue_files[0])
    r = _ratings(spark, catalogue_files[1])
    got = {x.genre: x.avg_rating for x in ratings.genre_average_rating(movies, r).collect()}
    assert got == {"War": 3.25, "Drama": 4.0, "Docudrama": 0.5}


def test_support_threshold_is_strict(spark, catalogue_files):
    r = _ratings(spark, catalogue_files[1])
    assert [x.movie_id for x in ratings.movies_with_support(r, 2).collect()] == [1]


def test_top_k_chooses_winners_before_titles(spark, catalogue_files):
    movies, _ = _movies(spark, catalogue_files[0])
    r = _ratings(spark, catalogue_files[1])
    got = [tuple(x) for x in ratings.top_rated_movies(movies, r, threshold=1, k=2).collect()]
    assert got == [(1, "Harbour, The (1999)", 4.0)]


def test_band_below_one_is_minus_one(spark, catalogue_files):
    r = _ratings(spark, catalogue_files[1])
    bands = {x.movie_id: x.band for x in ratings.score_bands(r, 1).collect()}
    assert bands[3] == -1 and bands[99] == 4


def test_strict_scan_fails_on_a_bad_rating(spark, scratch_dir):
    path = _write(scratch_dir, "bad.csv", RATINGS_CSV + "1,2,oops,0\n")
    with pytest.raises(Exception):
        _ratings(spark, path).select("rating").collect()


def test_rendered_movie_lines(spark, catalogue_files):
    movies, _ = _movies(spark, catalogue_files[0])
    lines = {r.line for r in catalogue.rendered_movies(movies).collect()}
    assert "Movie{name='Harbour, The (1999)', genres=[Drama, War]}" in lines
    assert "Movie{name='Loud (2003)', genres=[Docudrama, drama]}" in lines


def test_movies_in_genre_written_as_text_parts(spark, catalogue_files, scratch_dir):
    movies, _ = _movies(spark, catalogue_files[0])
    out = os.path.join(scratch_dir, "drama")
    catalogue.write_movies_in_genre(movies, out, "Drama")
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == [
        "Movie{name='Harbour, The (1999)', genres=[Drama, War]}",
        "Movie{name='L'été (2001)', genres=[Drama]}",
    ]


# Posts: arrival time on 2024-01-01 UTC and the raw record (invented).
POSTS = [
    ("00:00:01.000", '{"lang":"en","text":"one","entities":{"hashtags":[{"text":"b"},{"text":"a"}]}}'),
    ("00:00:10.000", '{"lang":"es","text":"dos","entities":{"hashtags":[{"text":"c"},{"text":"c"},{"text":"C"}]}}'),
    ("00:00:20.000", '{"delete":{"status":{"id":1}}}'),
    ("00:00:30.000", '{"lang":null,"text":"x","entities":{}}'),
    ("00:00:40.000", "{broken"),  # a deliberately truncated record, made up for the test
    ("00:00:59.999", '{"lang":"ES","text":"#ignored"}'),
    ("00:01:00.000", '{"lang":"en","text":"edge","entities":{"hashtags":[{"text":"z"},{}]}}'),
    ("00:03:00.000", '{"lang":"es"}'),
]


def _at(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec, ms = s.split(".")
    return dt.datetime(2024, 1, 1, int(h), int(m), int(sec), int(ms) * 1000)


def _end(hms: str) -> dt.datetime:
    return _at(hms + ":00.000" if hms.count(":") == 1 else hms)


@pytest.fixture()
def posts_feed(spark):
    rows = [(i + 1, _at(t), p) for i, (t, p) in enumerate(POSTS)]
    return spark.createDataFrame(rows, schemas.POST_FEED)


def test_language_filter_is_exact(spark, posts_feed):
    got = sorted(tuple(r) for r in feed.posts_in_language(posts_feed, "es").collect())
    assert got == [("es", ""), ("es", "dos")]


def test_posts_per_language_counts_missing_language_as_empty(spark, posts_feed):
    got = sorted((r.window_end, r.lang, r.n) for r in feed.posts_per_language(posts_feed).collect())
    assert got == sorted(
        [
            (_end("00:01"), "en", 1),
            (_end("00:01"), "es", 1),
            (_end("00:01"), "ES", 1),
            (_end("00:01"), "", 2),
            (_end("00:02"), "en", 1),
            (_end("00:04"), "es", 1),
        ]
    )


def test_top_hashtag_counts_repeats_and_keeps_case(spark, posts_feed):
    got = sorted(tuple(r) for r in feed.top_hashtag(posts_feed).collect())
    assert got == [(_end("00:01"), "c", 2), (_end("00:02"), "z", 1)]


def test_top_hashtag_per_language_breaks_ties_by_smallest_tag(spark, posts_feed):
    got = sorted(tuple(r) for r in feed.top_hashtag_per_language(posts_feed).collect())
    assert got == [
        (_end("00:01"), "en", "a", 1),
        (_end("00:01"), "es", "c", 2),
        (_end("00:02"), "en", "z", 1),
    ]


def test_invalid_record_goes_to_quarantine(spark, posts_feed):
    assert [r.payload for r in feed.post_quarantine(posts_feed).collect()] == ["{broken"]
    assert feed.parsed_posts(posts_feed).count() == len(POSTS) - 1


def test_strict_parse_fails_on_invalid_record(spark, posts_feed):
    with pytest.raises(Exception):
        feed.posts_in_language(posts_feed, "es", strict=True).collect()


def _lines(spark, lines):
    rows = [(i + 1, dt.datetime(2024, 1, 1, 0, 0, i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.CONTROL_LINES)


@pytest.mark.parametrize(
    "line,expected",
    [
        ("en=true,es=false", [(0, "en", True), (1, "es", False)]),
        ("en=TRUE", [(0, "en", True)]),
        ("en=true,", [(0, "en", True)]),
        ("en=true=x", [(0, "en", True)]),
        ("en=yes", [(0, "en", False)]),
        ("en= true", [(0, "en", False)]),
        ("en==true", [(0, "en", False)]),
        ("en=true, es=true", [(0, "en", True), (1, " es", True)]),
        ("=true", [(0, "", True)]),
        (",", []),
        ("en", []),
        ("en=", []),
        ("", []),
        ("en=true,,es=true", [(0, "en", True), (2, "es", True)]),
    ],
)
def test_command_parsing(spark, line, expected):
    got = [(r.pos, r.lang, r.enabled) for r in control.parse_controls(_lines(spark, [line])).orderBy("pos").collect()]
    assert got == expected


def test_rejected_items_are_listed(spark):
    got = sorted((r.seq, r.pos, r.item) for r in control.control_rejects(_lines(spark, ["en=true,", ",", "en", "a=b"])).collect())
    assert got == [(1, 1, ""), (2, 0, ""), (2, 1, ""), (3, 0, "en")]


def test_strict_command_parsing_fails(spark):
    with pytest.raises(Exception):
        control.parse_controls(_lines(spark, ["en=true,en"]), strict=True).collect()


def test_gate_timeline(spark):
    def post(sec, seq, lang, tags):
        tag_json = ",".join('{"text":"%s"}' % t for t in tags)
        payload = '{"lang":"%s","text":"t","entities":{"hashtags":[%s]}}' % (lang, tag_json)
        return (seq, dt.datetime(2024, 1, 1, 0, 0, sec), payload)

    feed_df = spark.createDataFrame(
        [
            post(1, 1, "en", ["early"]),
            post(2, 2, "en", ["a", "a"]),
            post(3, 3, "es", ["b"]),
            post(4, 4, "en", ["c"]),
            post(6, 5, "en", ["d"]),
            post(7, 6, "es", ["e"]),
        ],
        schemas.POST_FEED,
    )
    lines = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 1, 1, 0, 0, 2), "en=true"),
            (2, dt.datetime(2024, 1, 1, 0, 0, 5), "en=true,en=false,es=true"),
        ],
        schemas.CONTROL_LINES,
    )
    got = sorted(tuple(r) for r in control.controlled_hashtags(feed_df, lines).collect())
    assert got == [("en", "a"), ("en", "a"), ("en", "c"), ("es", "e")]
    intervals = sorted(tuple(r) for r in control.language_gate_intervals(lines).collect())
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    assert intervals == [("en", at(2), at(5)), ("es", at(5), None)]
    state = {r.lang: r.enabled for r in control.latest_control_state(lines).collect()}
    assert state == {"en": False, "es": True}


def test_column_masked_read_keeps_the_same_rows(spark, catalogue_files):
    from marquee.sources.csv import read_csv_columns

    assert sorted(r.movie_id for r in read_csv_columns(spark, catalogue_files[0], schemas.MOVIES, ["movie_id"]).collect()) == [1, 2, 3, 4, 5]
    assert read_csv_columns(spark, catalogue_files[1], schemas.RATINGS, ["movie_id", "rating"], lenient=False).count() == 10


def test_language_filter_renders_tweet_lines(spark, posts_feed):
    lines = sorted(r.line for r in feed.render_posts_in_language(feed.posts_in_language(posts_feed, "es")).collect())
    assert lines == ["Tweet [language=es, text=, tags=null]", "Tweet [language=es, text=dos, tags=null]"]


def test_text_after_a_complete_object_makes_a_record_bad(spark):
    from marquee.functions.posts import parse_feed

    # Payloads made up for this test.
    payloads = ['{"id":1}', '{"id":1} xyz', '{"id":1}{"id":2}', '{"id":1,"text":"a}{b"}', ' {"id":1} \n', '{"id":1},{"id":2}']
    rows = [(i, None, p) for i, p in enumerate(payloads)]
    parsed = parse_feed(spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, payload string"), fields=("lang",))
    assert [r.is_object for r in parsed.orderBy("seq").collect()] == [True, False, False, True, True, False]


def test_a_post_far_in_the_future_costs_the_gate_no_more(spark):
    """Invented posts and commands, centuries apart."""
    stamp = lambda s: dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)
    posts = [(1, stamp("2026-05-04 10:00"), '{"lang": "en"}'), (2, stamp("2400-01-01 00:30"), '{"lang": "en"}'), (3, stamp("2400-01-01 00:30"), '{"lang": "es"}')]
    lines = [(1, stamp("2026-05-04 09:00"), "en=true,es=true"), (2, stamp("2026-05-05 09:00"), "es=false")]
    feed, commands = spark.createDataFrame(posts, schemas.POST_FEED), spark.createDataFrame(lines, schemas.CONTROL_LINES)
    assert {r.seq: r.passed for r in control.gate_decisions(feed, commands).collect()} == {1: True, 2: True, 3: False}
    cmds = parse_commands(commands).withColumn("_b", F.lit(1))
    assert control.bucket_openings(cmds, F.array(F.lit(1), F.lit(5), F.lit(10**7))).count() == 2
