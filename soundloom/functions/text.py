"""Text normalization for comparing titles, genres and artist names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, get, lit

from soundloom.functions.sql_text import quoted

UNKNOWN_GENRE = "unknown"


def clean_text(name: str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return expr(f"lower(nullif(trim({quoted(name)}), ''))")


def genre_label(name: str = "genre") -> Column:
    """Return the normalized genre, or ``UNKNOWN_GENRE`` if it is missing."""
    return coalesce(clean_text(name), lit(UNKNOWN_GENRE))


def parse_artist_names(name: str = "artists") -> Column:
    """Split a ``;``-separated list into distinct normalized names, preserving credit order."""
    return expr(
        f"array_distinct(array_remove(split(lower(trim({quoted(name)})), ' *; *'), ''))"
    )


def lead_artist(name: str = "artists") -> Column:
    """Return the first credited artist, or null if there is none."""
    return get(parse_artist_names(name), 0)
