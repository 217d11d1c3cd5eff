"""Display lines for movies and posts. Nothing is escaped or trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_movie(title: Column, genres: Column) -> Column:
    """``Movie{name='<title>', genres=[<g1>, <g2>]}`` from a title and a genre array."""
    return F.concat(
        F.lit("Movie{name='"), title, F.lit("', genres=["), F.array_join(genres, ", "), F.lit("]}")
    )


def render_post(lang: Column, text: Column, tags: Column | None) -> Column:
    """``Tweet [language=<lang>, text=<text>, tags=[<t1>, <t2>]]``.

    With ``tags`` None the line ends in ``tags=null``, the form the language
    filter prints.
    """
    tail = F.lit("null") if tags is None else F.concat(F.lit("["), F.array_join(tags, ", "), F.lit("]"))
    return F.concat(F.lit("Tweet [language="), lang, F.lit(", text="), text, F.lit(", tags="), tail, F.lit("]"))
