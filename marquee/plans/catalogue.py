"""Jobs over the movie catalogue alone.

The catalogue is landed as it arrived: lines may repeat, an id may be listed
twice with other values, and fields that failed to parse are null. A row is
usable ("valid") when its id, title and genres are all present; the others
form the quarantine. Genre strings are pipe-separated lists in source order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.arrays import ordered_pairs
from marquee.functions.genres import first_genre, genre_set, genre_tokens, is_valid_catalogue_row, valid_catalogue
from marquee.functions.render import render_movie
from marquee.lineage import new_folder
from marquee.schemas import MOVIE_MASTER, MOVIES
from marquee.sources.csv import read_csv_lines
from marquee.operators.relational import filter_contains
from marquee.sources.keyed import read_keyed, write_keyed
from marquee.sources.sinks import write_table, write_text_lines
from marquee.sources.tables import read_movies

# Default genre of the genre filter.
DEFAULT_GENRE = "Drama"


def catalogue_ingest(movies: DataFrame) -> DataFrame:
    """Valid catalogue rows, unchanged and not de-duplicated."""
    return valid_catalogue(movies).select("movie_id", "title", "genres")


def catalogue_quarantine(movies: DataFrame) -> DataFrame:
    """Catalogue rows with a missing id, title or genres, nulls kept."""
    return movies.where(~is_valid_catalogue_row()).select("movie_id", "title", "genres")


def land_catalogue(movies: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the valid rows and the rejected rows as two Parquet tables."""
    write_table(catalogue_ingest(movies), table_path)
    write_table(catalogue_quarantine(movies), quarantine_path)


def ingest_catalogue_csv(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str) -> None:
    """Land catalogue CSV files: valid rows as a table, all other lines as another.

    Lines with a missing or unparseable id, the wrong number of fields or no
    title go to the quarantine as they are. A title that is an empty quoted
    string and an empty genres field stay ``''``. Repeats are kept.
    """
    lines = read_csv_lines(spark, csv_path, MOVIES).withColumn("genres", F.coalesce(F.col("genres"), F.lit("")))
    valid = F.col("accepted") & is_valid_catalogue_row()
    write_table(lines.where(valid).select("movie_id", "title", "genres"), table_path)
    write_table(lines.where(~valid).select("line"), quarantine_path)


def movie_master(movies: DataFrame) -> DataFrame:
    """One entry per movie id: ``movie_id, title, release_year, genres``.

    An id listed with different titles or genres gets the version on most of
    its rows, of equals the smallest title, then genres, by code point; a title
    never meets another version's genres. The year is the ``(YYYY)`` that ends
    the title. Joined on this table, a rating meets one movie at most.
    """
    versions = valid_catalogue(movies).groupBy("movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("rank"), "title", "genres")).alias("v")
    year = F.regexp_extract("v.title", r"\(([0-9]{4})\) *\z", 1)
    return versions.groupBy("movie_id").agg(best).select(
        "movie_id", "v.title", year.try_cast("int").alias("release_year"), genre_set("v.genres").alias("genres")
    )


def write_movie_master(movies: DataFrame, path: str) -> None:
    """Make the movie master the content of the table at ``path``, keyed by movie (see ``marquee.sources.keyed``)."""
    write_keyed(movie_master(movies), path, ["movie_id"])


def read_movie_master(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a movie master table."""
    return read_keyed(spark, path, MOVIE_MASTER)


def movie_genre_sets(movies: DataFrame) -> DataFrame:
    """Each valid row with its genres as a distinct, code-point-sorted array."""
    return valid_catalogue(movies).select("movie_id", "title", genre_set("genres").alias("genres"))


def movie_primary_genre(movies: DataFrame) -> DataFrame:
    """Each valid row's first-listed genre in source order."""
    return valid_catalogue(movies).select("movie_id", first_genre("genres").alias("genre"))


def rendered_movies(movies: DataFrame) -> DataFrame:
    """Each valid row as a ``Movie{name='...', genres=[...]}`` display line."""
    return valid_catalogue(movies).select(render_movie(F.col("title"), genre_set("genres")).alias("line"))


def write_rendered_movies(movies: DataFrame, path: str) -> None:
    """Write every valid row's display line into a folder of text part files."""
    write_text_lines(rendered_movies(movies), path)


def movies_in_genre(movies: DataFrame, genre: str = DEFAULT_GENRE) -> DataFrame:
    """Valid rows whose genre tokens include ``genre`` exactly: ``title, genres``.

    Whole-token, case-sensitive membership: ``drama`` and ``Docudrama`` do
    not match ``Drama``. No shuffle: a scan, a filter and a projection.
    """
    sets = movie_genre_sets(movies)
    return filter_contains(sets, "genres", genre).select("title", "genres")


def write_movies_in_genre(movies: DataFrame, path: str, genre: str = DEFAULT_GENRE) -> None:
    """Write the genre filter's rows as rendered lines into a folder of text part files."""
    rows = movies_in_genre(movies, genre)
    write_text_lines(rows.select(render_movie(F.col("title"), F.col("genres")).alias("line")), path)


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    """Per genre token, the number of valid rows listing it (a repeat within a row counts once)."""
    tokens = valid_catalogue(movies).select(F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))
    return tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Per unordered pair of different tokens, the number of valid rows listing both."""
    pairs = valid_catalogue(movies).select(F.explode(ordered_pairs(genre_set("genres"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Ids on two or more rows: ``movie_id, n_rows, n_versions``.

    A version is a distinct ``(title, genres)`` pair, null equal to null.
    """
    agg = (
        movies.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("title", "genres")).alias("n_versions"),
        )
    )
    return agg.where(F.col("n_rows") >= 2)


# Jobs over a folder of landed tables.


def catalogue_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_ingest(read_movies(spark, base_dir))


def catalogue_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_quarantine(read_movies(spark, base_dir))


def movie_master_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the movie master as a table and return its rows."""
    path = new_folder(spark, "movie-master")
    write_movie_master(read_movies(spark, base_dir), path)
    return read_movie_master(spark, path)


def movie_genre_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_genre_sets(read_movies(spark, base_dir))


def movie_primary_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_primary_genre(read_movies(spark, base_dir))


def rendered_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rendered_movies(read_movies(spark, base_dir))


def movies_in_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movies_in_genre(read_movies(spark, base_dir))


def genre_movie_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_movie_counts(read_movies(spark, base_dir))


def genre_pair_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_pair_counts(read_movies(spark, base_dir))


def duplicate_movie_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_movie_ids(read_movies(spark, base_dir))
