"""Properties over random small tables: results equal a plain-Python version
and do not depend on row order or partition count. All rows are generated."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee import schemas
from marquee.plans import ratings as R

GENRES = st.sampled_from(["Drama", "drama", "War", "Comedy", "(no genres listed)", "IMAX", ""])
MOVIE = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(["A (1999)", "B", "C, The (2001) "])),
    st.one_of(st.none(), st.lists(GENRES, max_size=4).map("|".join)),
)
RATING = st.tuples(
    st.integers(1, 4),
    st.integers(1, 7),
    st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0]),
    st.one_of(st.none(), st.integers(0, 5)),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _valid(movies):
    return [m for m in movies if m[0] is not None and m[1] is not None and m[2] is not None]


def _frames(spark, movies, rows, parts):
    m = spark.createDataFrame(movies, schemas.MOVIES)
    r = spark.createDataFrame(rows, schemas.RATINGS)
    return m.repartition(parts), r.repartition(parts)


@SETTINGS
@given(st.lists(MOVIE, max_size=8), st.lists(RATING, min_size=1, max_size=30), st.integers(1, 5))
def test_genre_average_equals_plain_python(spark, movies, rows, parts):
    totals = defaultdict(lambda: [0.0, 0])
    for mid, _, genres in _valid(movies):
        genre = genres.split("|")[0]
        for _, rmid, rating, _ in rows:
            if rmid == mid:
                totals[genre][0] += rating
                totals[genre][1] += 1
    want = {g: s / n for g, (s, n) in totals.items()}
    m, r = _frames(spark, movies, rows, parts)
    got = {x.genre: x.avg_rating for x in R.genre_average_rating(m, r).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) < 1e-12


@SETTINGS
@given(st.lists(RATING, min_size=1, max_size=40), st.integers(1, 5))
def test_current_ratings_equal_plain_python(spark, rows, parts):
    best = {}
    for user, movie, rating, at in rows:
        key = (at is not None, at if at is not None else 0, rating)
        if (user, movie) not in best or key > best[(user, movie)][0]:
            best[(user, movie)] = (key, rating, at)
    want = sorted((u, m, v[1], v[2]) for (u, m), v in best.items())
    _, r = _frames(spark, [], rows, parts)
    got = sorted(tuple(x) for x in R.current_ratings(r).collect())
    assert got == want
    merged = sorted(tuple(x) for x in R.rating_batch_merge(r, cutoff=3).collect())
    assert merged == want


@SETTINGS
@given(st.lists(MOVIE, max_size=8), st.lists(RATING, min_size=1, max_size=40), st.integers(1, 5))
def test_top_rated_movies_equal_plain_python(spark, movies, rows, parts):
    per = defaultdict(list)
    for _, movie, rating, _ in rows:
        per[movie].append(rating)
    means = {m: sum(v) / len(v) for m, v in per.items() if len(v) > 2}
    winners = sorted(means, key=lambda m: (-means[m], m))[:3]
    titles = [(mid, title) for mid, title, _ in _valid(movies)]
    want = sorted(((mid, t, means[mid]) for mid, t in titles if mid in winners), key=lambda x: (-x[2], x[0], x[1]))
    m, r = _frames(spark, movies, rows, parts)
    got = [tuple(x) for x in R.top_rated_movies(m, r, threshold=2, k=3).collect()]
    assert got == want
