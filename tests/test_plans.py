"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os
import re

import pytest

from marquee.plans import catalogue, control, feed, ratings
from marquee.sources.tables import read_control_lines, read_movies, read_post_feed, read_ratings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    return read_movies(spark, base), read_ratings(spark, base), read_post_feed(spark, base), read_control_lines(spark, base)




def test_no_python_in_batch_plans(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    # These two run Spark jobs while they are built (model fitting, labelling
    # rounds); their plans are checked by their own tests.
    skip = {"rating_matrix_factorization_job", "hashtag_components_job"}
    for module in (catalogue, ratings, feed, control):
        for name in dir(module):
            if name.endswith("_job") and name not in skip:
                text = plan(getattr(module, name)(spark, base))
                assert not any(node in text for node in PYTHON_NODES), name


def test_top_rated_movies_takes_k_then_broadcasts(tables):
    movies, r, _, _ = tables
    text = plan(ratings.top_rated_movies(movies, r))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_genre_filter_needs_no_shuffle(tables):
    movies = tables[0]
    assert "Exchange" not in plan(catalogue.movies_in_genre(movies))


def test_rating_joins_see_per_movie_aggregates(tables):
    movies, r, _, _ = tables
    text = plan(ratings.genre_average_rating(movies, r))
    join_at = text.find("Join")
    assert join_at >= 0 and "partial_count" in text[join_at:]


def test_scans_read_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    text = plan(ratings.movie_rating_means(read_ratings(spark, base)))
    assert "struct<movie_id:bigint,rating:double>" in text


def test_each_feed_scan_parses_json_once(tables):
    posts = tables[2]
    for job in (feed.top_hashtag, feed.posts_per_language, feed.parsed_posts):
        text = plan(job(posts))
        assert text.count("from_json") == text.count("Scan parquet"), job.__name__


def test_gate_is_a_scan_without_joins(tables):
    """Posts meet commands in one ordered scan, so no post is compared with every open interval."""
    _, _, posts, lines = tables
    gate_plan = plan(control.gate_decisions(posts, lines))
    assert "Join" not in gate_plan and "Window " in gate_plan
    assert "rangepartitioning" not in gate_plan.lower()


def test_top_rated_movies_keeps_the_catalogue_scan_parallel(tables):
    movies, r, _, _ = tables
    text = plan(ratings.top_rated_movies(movies, r))
    assert "Coalesce" not in text and "rangepartitioning" not in text.lower()


@pytest.mark.parametrize("job", [ratings.user_top_genre])
def test_genre_counts_per_user_hold_no_entry_per_rating(tables, job):
    """An aggregate by user and movie would hold nearly every rating of its task."""
    movies, r, _, _ = tables
    text = plan(job(movies, r))
    assert re.search(r"keys=\[user_id#\d+L, genre", text)
    assert not re.search(r"keys=\[user_id#\d+L, movie_id", text)
