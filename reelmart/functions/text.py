"""Expressions for parsing and normalizing titles and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GENRE_SEPARATOR = r"\|"
_TRAILING_YEAR = r"\(([0-9]{4})\)\z"
_BLANKS = r"[ \t\xA0]+"


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def trim_title(title: Column | str) -> Column:
    """Trim leading and trailing spaces, preserving tabs and non-breaking spaces."""
    return F.trim(title)


def split_genres(genres: Column | str) -> Column:
    """Split on ``|``, keeping empty and duplicate tokens. Null or empty input returns null."""
    return F.split(null_if_empty(genres), _GENRE_SEPARATOR)


def distinct_genres(genres: Column | str) -> Column:
    return F.array_distinct(split_genres(genres))


def release_year(title: Column | str) -> Column:
    """Extract the year from a trimmed title's ``(yyyy)`` suffix, or return null if absent."""
    return _year_text(title).cast("int")


def release_decade(title: Column | str) -> Column:
    """Return a decade label such as ``1990s``, or ``unknown`` if the title has no year."""
    decade = F.concat(F.substring(_year_text(title), 1, 3), F.lit("0s"))
    return F.coalesce(decade, F.lit("unknown"))


def match_key(text: Column | str) -> Column:
    """Normalize case and whitespace for matching, returning null if the result is empty."""
    return null_if_empty(F.trim(F.regexp_replace(F.lower(text), _BLANKS, " ")))


def _year_text(title: Column | str) -> Column:
    return null_if_empty(F.regexp_extract(title, _TRAILING_YEAR, 1))
