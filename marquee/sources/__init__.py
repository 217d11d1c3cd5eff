"""Readers for the landed tables, CSV files and streams, and the sinks."""

from marquee.sources.tables import (
    read_control_lines,
    read_movies,
    read_post_feed,
    read_ratings,
    read_table,
)

__all__ = [
    "read_table",
    "read_movies",
    "read_ratings",
    "read_post_feed",
    "read_control_lines",
]
