"""Jobs over the rating log, alone or joined with the catalogue.

The rating log is the large table, and one movie can hold a tenth of it.
Jobs that need the catalogue therefore first reduce the log per movie (or per
movie and rating value, or per movie and year) with a partially aggregated
``groupBy``, and join the catalogue to that: the join then sees one row per
movie instead of every rating, whatever the skew. Means are combined as
``sum(total) / sum(n)``, which equals the mean over the joined rating rows.

Pairs: a rating row joined with a valid catalogue row of its movie. An id
listed twice in the catalogue gives each of its ratings twice, and ratings of
movies the catalogue does not list drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import first_genre, genre_set, genre_tokens, valid_catalogue
from marquee.functions.time import utc_year_from_epoch_seconds
from marquee.lineage import new_folder
from marquee.operators.latest import latest_per_key, merge_latest
from marquee.operators.relational import (
    attach_titles,
    count_and_sum,
    mean_by,
    mean_with_support,
    score_band,
    top_k,
    top_k_per_group,
)
from marquee.operators.sketches import approx_distinct
from marquee.schemas import RATINGS
from marquee.sources.csv import read_csv_strict
from marquee.sources.keyed import merge_keyed, read_keyed, write_keyed
from marquee.sources.sinks import write_table
from marquee.sources.tables import read_movies, read_ratings

# What identifies a current rating.
RATING_KEY = ["user_id", "movie_id"]
# Defaults of the top-k reports: more than 50 ratings, the 10 best.
DEFAULT_THRESHOLD = 50
DEFAULT_K = 10
# Default split point of the batch merge, in epoch seconds.
DEFAULT_CUTOFF = 1700000000


def _movie_genre(movies: DataFrame) -> DataFrame:
    """``movie_id, genre`` (first-listed genre) for every valid catalogue row."""
    return valid_catalogue(movies).select("movie_id", first_genre("genres").alias("genre"))


def _mean(total: str = "total", n: str = "n") -> F.Column:
    return F.sum(total) / F.sum(n)


def genre_average_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per first-listed genre over all pairs: ``genre, avg_rating``.

    Weighted by rating row, not a mean of per-movie means.
    """
    per_movie = count_and_sum(ratings, ["movie_id"], "rating")
    joined = _movie_genre(movies).join(per_movie, "movie_id")
    return joined.groupBy("genre").agg(_mean().alias("avg_rating"))


def all_genre_average_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre token, each pair counted under every token of its row."""
    per_movie = count_and_sum(ratings, ["movie_id"], "rating")
    tokens = valid_catalogue(movies).select(
        "movie_id", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre")
    )
    joined = tokens.join(per_movie, "movie_id")
    return joined.groupBy("genre").agg(F.sum("n").alias("n"), _mean().alias("avg_rating"))


def genre_mean_of_movie_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per first-listed genre, the unweighted mean of its rated catalogue rows' movie means."""
    per_movie = mean_by(ratings, ["movie_id"], "rating", "movie_mean")
    joined = _movie_genre(movies).join(per_movie, "movie_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"), F.avg("movie_mean").alias("avg_rating")
    )


def genre_rating_histogram(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pairs per first-listed genre and rating value: ``genre, rating, n``."""
    per_value = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    joined = _movie_genre(movies).join(per_value, "movie_id")
    return joined.groupBy("genre", "rating").agg(F.sum("n").alias("n"))


def genre_average_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pairs and mean rating per first-listed genre and UTC year of rating."""
    dated = ratings.where(F.col("rated_at").isNotNull()).withColumn("year", utc_year_from_epoch_seconds("rated_at"))
    per_movie_year = count_and_sum(dated, ["movie_id", "year"], "rating")
    joined = _movie_genre(movies).join(per_movie_year, "movie_id")
    return joined.groupBy("genre", "year").agg(F.sum("n").alias("n"), _mean().alias("avg_rating"))


def user_top_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each user's most-rated first-listed genre with its pair count and mean.

    Ties go to the smallest genre. Ratings meet at their user before they are
    counted: a task then holds one entry per user and genre of its own, not
    one per rating. The join on movie id relies on adaptive execution to split
    the partition of a hot movie.
    """
    joined = ratings.join(_movie_genre(movies), "movie_id").select("user_id", "genre", "rating").repartition("user_id")
    per_genre = count_and_sum(joined, ["user_id", "genre"], "rating")
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("genre"), (F.col("total") / F.col("n")).alias("avg")))
    return per_genre.groupBy("user_id").agg(best.alias("b")).select(
        "user_id",
        F.col("b.genre").alias("genre"),
        (-F.col("b.neg")).alias("n"),
        F.col("b.avg").alias("avg_rating"),
    )


def movie_rating_means(ratings: DataFrame) -> DataFrame:
    """Row count and mean rating per movie id in the log, listed or not."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def movies_with_support(ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Mean rating per movie with strictly more than ``threshold`` rows."""
    return mean_with_support(ratings, "movie_id", "rating", threshold)


def top_rated_movies(
    movies: DataFrame, ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD, k: int = DEFAULT_K
) -> DataFrame:
    """The ``k`` best-supported means, then their titles: ``movie_id, title, avg_rating``.

    Winners are chosen before titles are attached, so a winner missing from
    the catalogue is dropped, not replaced. The winners (at most ``k`` rows)
    are broadcast into the catalogue scan, which stays parallel; only the
    joined rows (the winners' catalogue lines) move to one task to be
    ordered, as a global sort would sample and range-partition them first.
    """
    supported = mean_with_support(ratings, "movie_id", "rating", threshold)
    winners = top_k(supported, "avg_rating", "movie_id", k)
    titles = valid_catalogue(movies).select("movie_id", "title")
    joined = attach_titles(winners, titles).select("movie_id", "title", "avg_rating")
    return joined.repartition(1).sortWithinPartitions(F.col("avg_rating").desc(), F.col("movie_id"), F.col("title"))


def score_bands(ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Well-supported movies with their mean and band (integer part of the mean minus 1)."""
    supported = mean_with_support(ratings, "movie_id", "rating", threshold)
    return supported.withColumn("band", score_band(F.col("avg_rating")))


def top_movies_per_band(ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best movies within each score band: ``band, rank, movie_id, avg_rating``."""
    ranked = top_k_per_group(score_bands(ratings, threshold), ["band"], "avg_rating", "movie_id", k)
    return ranked.select("band", F.col("rank").cast("int"), "movie_id", "avg_rating")


def top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD, k: int = DEFAULT_K
) -> DataFrame:
    """The ``k`` best well-supported movies within each first-listed genre.

    A movie belongs to every first genre its valid catalogue rows give it;
    repeated rows do not repeat it within a genre.
    """
    supported = mean_with_support(ratings, "movie_id", "rating", threshold)
    memberships = _movie_genre(movies).distinct()
    joined = memberships.join(supported, "movie_id")
    ranked = top_k_per_group(joined, ["genre"], "avg_rating", "movie_id", k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "avg_rating")


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and mean rating per UTC year (null year for undated rows)."""
    dated = ratings.withColumn("year", utc_year_from_epoch_seconds("rated_at"))
    return dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Rows and mean rating per movie and UTC year of rating (undated rows left out)."""
    dated = ratings.where(F.col("rated_at").isNotNull()).withColumn("year", utc_year_from_epoch_seconds("rated_at"))
    return dated.groupBy("movie_id", "year").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, distinct raters, mean, extremes, first and last rating time."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rated_catalogue_report(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every valid catalogue row with its rating count (0 when none) and mean (null when none)."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    rows = valid_catalogue(movies).select("movie_id", "title", genre_set("genres").alias("genres"))
    joined = rows.join(per_movie, "movie_id", "left")
    return joined.select(
        "movie_id", "title", "genres", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "avg_rating"
    )


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows whose movie id no valid catalogue row lists, all columns as stored."""
    listed = valid_catalogue(movies).select("movie_id").distinct()
    return ratings.join(listed, "movie_id", "left_anti").select("user_id", "movie_id", "rating", "rated_at")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid catalogue rows whose id no rating row names: ``movie_id, title``."""
    rated = ratings.select("movie_id").distinct()
    return valid_catalogue(movies).join(rated, "movie_id", "left_anti").select("movie_id", "title")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie): its latest row's rating and time."""
    cur = latest_per_key(ratings, RATING_KEY, "rated_at", "rating")
    return cur.select("user_id", "movie_id", "rating", "rated_at")


def split_batches(ratings: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """``(base, delta)``: rows before ``cutoff`` or undated, and the rest."""
    early = F.col("rated_at").isNull() | (F.col("rated_at") < F.lit(cutoff))
    return ratings.where(early), ratings.where(~early)


def rating_batch_merge(ratings: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Current ratings of the base batch with the delta batch merged in."""
    base, delta = split_batches(ratings, cutoff)
    merged = merge_latest(current_ratings(base), delta, RATING_KEY, "rated_at", "rating")
    return merged.select("user_id", "movie_id", "rating", "rated_at")


def write_current_ratings(ratings: DataFrame, path: str) -> None:
    """Make the current ratings of ``ratings`` the content of the keyed table at ``path``."""
    write_keyed(current_ratings(ratings), path, RATING_KEY)


def read_current_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a current-ratings table."""
    return read_keyed(spark, path, RATINGS)


def merge_into_current_ratings(spark: SparkSession, path: str, delta: DataFrame) -> int:
    """Upsert a batch of rating rows into the table at ``path``; returns how many of its buckets changed.

    Merging the same batch again changes nothing.
    """
    latest = current_ratings(delta)
    return merge_keyed(spark, path, latest, RATING_KEY, lambda old, new: merge_latest(old, new, RATING_KEY, "rated_at", "rating"))


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per movie id (HyperLogLog++)."""
    return approx_distinct(ratings, ["movie_id"], "user_id", "n_users_est")


def approx_rating_median_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per first-listed genre: exact pair count and an approximate median rating.

    The quantile sketch is merged per task, so a hot genre costs one sketch
    per task; the join relies on adaptive execution to split a hot movie.
    """
    pairs = ratings.select("movie_id", "rating").join(_movie_genre(movies), "movie_id")
    return pairs.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, 10000).alias("median_rating"),
    )


def land_ratings(ratings: DataFrame, path: str) -> None:
    """Write the rating log unchanged as a Parquet table."""
    write_table(ratings.select("user_id", "movie_id", "rating", "rated_at"), path)


def ingest_ratings_csv(spark: SparkSession, csv_path: str, table_path: str) -> None:
    """Land rating CSV files with a typed, strict scan: a malformed line fails the job."""
    land_ratings(read_csv_strict(spark, csv_path, RATINGS), table_path)


# Jobs over a folder of landed tables.


def ratings_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_ratings(spark, base_dir).select("user_id", "movie_id", "rating", "rated_at")


def genre_average_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_average_rating(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def all_genre_average_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_genre_average_rating(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def genre_mean_of_movie_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_mean_of_movie_means(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def genre_rating_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_rating_histogram(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def genre_average_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_average_by_year(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def user_top_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_top_genre(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def movie_rating_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_rating_means(read_ratings(spark, base_dir))


def movies_with_support_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movies_with_support(read_ratings(spark, base_dir))


def top_rated_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_movies(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def score_bands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_bands(read_ratings(spark, base_dir))


def top_movies_per_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_movies_per_band(read_ratings(spark, base_dir))


def top_movies_per_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_movies_per_genre(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def ratings_per_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_per_year(read_ratings(spark, base_dir))


def movie_rating_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_rating_trend(read_ratings(spark, base_dir))


def movie_rating_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_rating_summary(read_ratings(spark, base_dir))


def user_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_activity(read_ratings(spark, base_dir))


def rated_catalogue_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rated_catalogue_report(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def orphan_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_ratings(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def unrated_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unrated_movies(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def current_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_ratings(read_ratings(spark, base_dir))


def rating_batch_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the base batch as a table, merge the delta into it and return its rows."""
    base, delta = split_batches(read_ratings(spark, base_dir))
    path = new_folder(spark, "current-ratings")
    write_current_ratings(base, path)
    merge_into_current_ratings(spark, path, delta)
    return read_current_ratings(spark, path)


def approx_distinct_raters_per_movie_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_raters_per_movie(read_ratings(spark, base_dir))


def approx_rating_median_per_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_rating_median_per_genre(read_movies(spark, base_dir), read_ratings(spark, base_dir))
