"""Genre-string expressions and the catalogue validity rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Genres are separated by a single pipe character.
GENRE_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tokens(genres: Column | str) -> Column:
    """Pieces of the genre string split at '|', empty pieces dropped, in source order.

    Case and spaces are kept. ``''`` and ``'|'`` give an empty array.
    """
    pieces = F.split(_col(genres), r"\|")
    return F.filter(pieces, lambda g: g != F.lit(""))


def genre_set(genres: Column | str) -> Column:
    """Distinct genre tokens sorted ascending by Unicode code point."""
    return F.array_sort(F.array_distinct(genre_tokens(genres)))


def first_genre(genres: Column | str) -> Column:
    """Text before the first '|' in source order, or the whole string when there is none.

    Never taken from a sorted set: for ``War|Drama`` it is ``War``.
    """
    return F.substring_index(_col(genres), GENRE_SEPARATOR, 1)


def is_valid_catalogue_row() -> Column:
    """A catalogue row is usable when its id, title and genres are all present."""
    return F.col("movie_id").isNotNull() & F.col("title").isNotNull() & F.col("genres").isNotNull()


def valid_catalogue(movies: DataFrame) -> DataFrame:
    """Catalogue rows with id, title and genres present; repeats are kept."""
    return movies.where(is_valid_catalogue_row())
