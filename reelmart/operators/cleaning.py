"""Validation, normalization and deduplication of staged data.

``per`` lists additional grouping columns that identify separate datasets, such as a row's source
archive or snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import epoch_to_timestamp
from reelmart.functions.text import trim_title
from reelmart.operators.skew import join_lookup

# Valid rating range, inclusive.
MIN_RATING = Decimal("0.5")
MAX_RATING = Decimal("5.0")

# Maps source file column names to staging column names.
STAGED_COLUMN_MAPPING = {"movieId": "movie_id", "userId": "user_id"}


def rename_columns(rows: DataFrame) -> DataFrame:
    """Rename source columns to their staging names, leaving unmapped columns unchanged."""
    return rows.withColumnsRenamed(STAGED_COLUMN_MAPPING)


def rating_in_range() -> Column:
    return F.col("rating").between(F.lit(MIN_RATING), F.lit(MAX_RATING))


def is_clean_rating() -> Column:
    return rating_in_range() & F.col("rating_timestamp").isNotNull()


def clean_ratings(staged: DataFrame) -> DataFrame:
    """Keep in-range ratings with a non-null epoch time, and convert that time to a timestamp.

    Duplicates, null ids and ratings of movies missing from the catalogue are retained.
    """
    return staged.filter(is_clean_rating()).withColumn(
        "rating_timestamp", epoch_to_timestamp("rating_timestamp")
    )


def rename_to_fact_columns(ratings: DataFrame) -> DataFrame:
    """Rename the columns of clean ratings to match the fact table, as all analyses expect."""
    return ratings.withColumnRenamed("rating_timestamp", "rating_time")


def clean_events(events: DataFrame) -> DataFrame:
    """Clean feed events, apply fact column names and drop redeliveries (exact duplicates)."""
    return rename_to_fact_columns(clean_ratings(events)).distinct()


def filter_titled_movies(staged: DataFrame) -> DataFrame:
    """Keep catalogue rows with a non-null id and title, and trim titles. Duplicate ids remain."""
    return staged.filter(
        F.col("movie_id").isNotNull() & F.col("title").isNotNull()
    ).withColumn("title", trim_title("title"))


def clean_movies(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per movie, keeping the minimum ``(title, genres)`` regardless of row order."""
    return _deduplicate_movies(filter_titled_movies(staged), per).select(
        *per, "movie_id", "kept.*"
    )


def set_aside_movies(staged: DataFrame) -> DataFrame:
    """Return the rows that ``clean_movies`` drops as duplicates, with counts in ``num_rows``."""
    valid_movies = filter_titled_movies(staged)
    duplicates = (
        _deduplicate_movies(valid_movies, ())
        .filter(F.col("copies") > 1)
        .select("movie_id", "kept")
    )
    is_retained = F.struct("title", "genres") == F.col("kept")
    return (
        join_lookup(valid_movies, duplicates, "movie_id")
        .groupBy("movie_id", "title", "genres")
        .agg((F.count("*") - F.max(is_retained.cast("int"))).alias("num_rows"))
        .filter(F.col("num_rows") > 0)
    )


def filter_non_null_ids(ratings: DataFrame, *id_cols: str) -> DataFrame:
    """Keep rows where all ``id_cols`` are non-null.

    Unlike ``dropna``, this allows predicate pushdown to the scan.
    """
    for id_col in id_cols:
        ratings = ratings.filter(F.col(id_col).isNotNull())
    return ratings


def _deduplicate_movies(movies: DataFrame, per: Sequence[str]) -> DataFrame:
    return movies.groupBy(*per, "movie_id").agg(
        F.min(F.struct("title", "genres")).alias("kept"), F.count("*").alias("copies")
    )
