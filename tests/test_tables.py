"""Written tables: landing, quarantine, rendered text and the current-ratings merge."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from marquee.lineage import land
from marquee.plans import catalogue, feed, ratings
from marquee.schemas import RATINGS
from marquee.sources.csv import read_csv_strict
from marquee.sources.keyed import merge_keyed, read_keyed
from marquee.sources.tables import read_movies, read_post_feed, read_ratings
from tests.compare import normalise


def test_catalogue_landing_splits_every_row_once(spark, data_root, scratch_dir):
    movies = read_movies(spark, os.path.join(data_root, "odd"))
    table, quarantine = os.path.join(scratch_dir, "cat"), os.path.join(scratch_dir, "cat_q")
    catalogue.land_catalogue(movies, table, quarantine)
    landed, rejected = spark.read.parquet(table), spark.read.parquet(quarantine)
    assert landed.count() + rejected.count() == movies.count()
    assert normalise(landed.unionByName(rejected).collect()) == normalise(movies.collect())
    assert landed.select("title").count() == landed.count()


def test_post_landing_accounts_for_every_feed_row(spark, data_root, scratch_dir):
    raw = read_post_feed(spark, os.path.join(data_root, "odd"))
    table, quarantine = os.path.join(scratch_dir, "posts"), os.path.join(scratch_dir, "posts_q")
    feed.land_posts(raw, table, quarantine)
    assert spark.read.parquet(table).count() + spark.read.parquet(quarantine).count() == raw.count()


def test_rating_landing_keeps_every_row(spark, data_root, scratch_dir):
    r = read_ratings(spark, os.path.join(data_root, "odd"))
    out = os.path.join(scratch_dir, "ratings")
    ratings.land_ratings(r, out)
    landed = spark.read.parquet(out)
    assert landed.count() == r.count()
    assert landed.select("movie_id").count() == r.count()


def test_batch_merge_equals_whole_log_and_repeats_are_no_ops(spark, data_root, scratch_dir):
    r = read_ratings(spark, os.path.join(data_root, "odd"))
    base, delta = ratings.split_batches(r)
    path = os.path.join(scratch_dir, "current")
    ratings.write_current_ratings(base, path)
    assert ratings.merge_into_current_ratings(spark, path, delta) > 0
    merged = ratings.read_current_ratings(spark, path)
    assert normalise(merged.collect()) == normalise(ratings.current_ratings(r).collect())
    assert ratings.merge_into_current_ratings(spark, path, delta) == 0
    assert normalise(ratings.read_current_ratings(spark, path).collect()) == normalise(merged.collect())


def test_a_small_batch_leaves_most_of_the_table_alone(spark, data_root, scratch_dir):
    r = read_ratings(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch_dir, "current")
    ratings.write_current_ratings(r, path)
    files = set(ratings.read_current_ratings(spark, path).inputFiles())
    batch = spark.createDataFrame([(1, 1, 5.0, 2**40), (2, 1, 0.5, 2**40), (1, 1, 1.0, None)], RATINGS)
    assert ratings.merge_into_current_ratings(spark, path, batch) in (1, 2)
    merged = ratings.read_current_ratings(spark, path)
    assert len(files - set(merged.inputFiles())) <= 2 < len(files)
    assert normalise(merged.collect()) == normalise(ratings.current_ratings(r.unionByName(batch)).collect())


def test_a_bucket_may_lose_all_its_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")
    rows = spark.range(3).withColumn("v", F.lit("x"))
    assert merge_keyed(spark, path, rows, ["id"], lambda old, new: new) > 0
    assert merge_keyed(spark, path, rows.where("id = 1"), ["id"], lambda old, new: old.join(new, "id", "left_anti")) == 1
    assert sorted(r.id for r in read_keyed(spark, path, rows.schema).collect()) == [0, 2]
    assert merge_keyed(spark, path, rows.limit(0), ["id"], lambda old, new: old) == 0


def test_current_ratings_do_not_depend_on_row_order(spark, data_root):
    r = read_ratings(spark, os.path.join(data_root, "odd"))
    shuffled = r.repartition(7).sortWithinPartitions("rating")
    assert normalise(ratings.current_ratings(shuffled).collect()) == normalise(ratings.current_ratings(r).collect())


def _to_csv(df, path, header):
    """Write a table as CSV with a header line, quoting as the landed files do."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").option("quote", '"').option(
        "escape", '"'
    ).option("emptyValue", '""').option("nullValue", "").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(path)


def test_catalogue_csv_round_trip(spark, data_root, scratch_dir):
    movies = read_movies(spark, os.path.join(data_root, "odd"))
    clean = catalogue.catalogue_ingest(movies)
    csv = os.path.join(scratch_dir, "movies_csv")
    _to_csv(clean.select(F.col("movie_id").alias("movieId"), "title", "genres"), csv, True)
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    catalogue.ingest_catalogue_csv(spark, csv, table, quarantine)
    assert normalise(spark.read.parquet(table).collect()) == normalise(clean.collect())
    assert spark.read.parquet(quarantine).count() == 0


def test_ratings_csv_round_trip(spark, data_root, scratch_dir):
    r = read_ratings(spark, os.path.join(data_root, "odd"))
    csv = os.path.join(scratch_dir, "ratings_csv")
    _to_csv(r.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating", F.col("rated_at").alias("timestamp")), csv, True)
    table = os.path.join(scratch_dir, "t")
    ratings.ingest_ratings_csv(spark, csv, table)
    assert normalise(spark.read.parquet(table).collect()) == normalise(r.collect())


def test_post_table_applies_notices_that_arrive_before_or_after_posts(spark, data_root, scratch_dir):
    raw = read_post_feed(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch_dir, "posts")
    cut = raw.approxQuantile("seq", [0.5], 0.0)[0]
    first, second = raw.where(F.col("seq") <= cut), raw.where(F.col("seq") > cut)
    # Later rows first, so some notices land before the posts they name.
    feed.merge_feed_into_post_table(spark, path, second)
    feed.merge_feed_into_post_table(spark, path, first)
    want = normalise(feed.posts_after_deletes(raw).collect())
    assert normalise(feed.read_post_table(spark, path).collect()) == want
    feed.merge_feed_into_post_table(spark, path, first)
    assert normalise(feed.read_post_table(spark, path).collect()) == want


@pytest.mark.parametrize(
    "job",
    [
        feed.top_hashtag,
        feed.posts_per_language,
        feed.hashtag_bursts,
        feed.posts_after_deletes,
        feed.posts_per_language_event_time,
        feed.approx_distinct_posters_per_minute,
        feed.rendered_posts,
    ],
    ids=lambda f: f.__name__,
)
def test_jobs_over_landed_posts_equal_jobs_over_raw_feed(spark, data_root, scratch_dir, job):
    raw = read_post_feed(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch_dir, "landed")
    feed.land_post_table(raw, path)
    landed = spark.read.parquet(path)
    a, b = job(raw), job(landed)
    if isinstance(a, tuple):
        a, b = a[0], b[0]
    assert normalise(b.collect()) == normalise(a.collect())


def _lines(spark, path, *lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_every_catalogue_line_lands_once(spark, scratch_dir):
    bad = ["8,,Drama", "x,Title,War", "9,Title", "9,Title,War,More", ",Title,War"]
    good = ['10,"",War', '11,"A, ""B""",', "12,C,Drama|War"]
    csv = _lines(spark, os.path.join(scratch_dir, "csv"), "movieId,title,genres", *bad, *good)
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    catalogue.ingest_catalogue_csv(spark, csv, table, quarantine)
    rows = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert rows == [(10, "", "War"), (11, 'A, "B"', ""), (12, "C", "Drama|War")]
    assert sorted(r.line for r in spark.read.parquet(quarantine).collect()) == sorted(bad)


@pytest.mark.parametrize("line", ["1,2,oops,0", "1,2,3.0", "1,2,3.0,4,5", "1,2,,0", ",2,3.0,0", "1,,3.0,0"])
def test_a_malformed_rating_fails_every_read(spark, scratch_dir, line):
    csv = _lines(spark, os.path.join(scratch_dir, "csv"), "userId,movieId,rating,timestamp", "1,2,3.5,10", line)
    rows = read_csv_strict(spark, csv, RATINGS)
    for read in (rows.count, rows.select("movie_id").collect, rows.select("rating").collect):
        with pytest.raises(Exception, match="malformed CSV line"):
            read()


def test_writing_current_ratings_twice_and_merging_into_none(spark, data_root, scratch_dir):
    r = read_ratings(spark, os.path.join(data_root, "odd"))
    want = normalise(ratings.current_ratings(r).collect())
    twice, empty = os.path.join(scratch_dir, "twice"), os.path.join(scratch_dir, "empty")
    ratings.write_current_ratings(r, twice)
    ratings.write_current_ratings(r, twice)
    assert normalise(ratings.read_current_ratings(spark, twice).collect()) == want
    ratings.write_current_ratings(r.limit(0), empty)
    assert ratings.merge_into_current_ratings(spark, empty, r) > 0
    assert normalise(ratings.read_current_ratings(spark, empty).collect()) == want


def test_rendered_movies_as_text(spark, data_root, scratch_dir):
    movies = read_movies(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch_dir, "lines")
    catalogue.write_rendered_movies(movies, path)
    assert normalise(spark.read.text(path).collect()) == normalise(catalogue.rendered_movies(movies).collect())


def test_landing_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f and os.path.exists(f)}

    before = shuffled()
    landed = land(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    until = time.monotonic() + 20  # files go in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before and landed.count() == 10
