"""The tables of the star schema, derived from the clean layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.functions.text import release_year, split_genres
from reelmart.operators.cleaning import rename_to_fact_columns, filter_non_null_ids
from reelmart.operators.numbering import number_stored_rows
from reelmart.operators.skew import join_lookup

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rating_time")
MASTER_COLUMNS = (
    "rating_id",
    "user_id",
    "rating",
    "rating_time",
    "movie_id",
    "title",
    "genres",
    "release_year",
)


def build_user_dimension(ratings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return filter_non_null_ids(ratings, "user_id").select(*per, "user_id").distinct()


def get_distinct_dates(ratings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    rating_date = dates.utc_date("rating_time").alias("date")
    return rename_to_fact_columns(ratings).select(*per, rating_date).distinct()


def build_date_dimension(ratings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build calendar attributes for every date that has a rating. Gaps are not filled."""
    return get_distinct_dates(ratings, per).withColumns(
        {
            "date_id": dates.date_key("date"),
            "year": F.year("date"),
            "month": F.month("date"),
            "month_name": dates.month_name("date"),
            "quarter": dates.quarter_label("date"),
            "day_of_week": dates.weekday_name("date"),
            "is_weekend": dates.is_weekend("date"),
        }
    )


def fact_rows(
    stored_ratings: DataFrame, first_id: int = 1, per: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from materialized clean ratings, with gap-free surrogate key ``rating_id``."""
    return rename_to_fact_columns(
        number_stored_rows(stored_ratings, "rating_id", first_id, per)
    )


def build_genre_bridge(movies: DataFrame) -> DataFrame:
    """Return one row per genre token of each movie, with its 1-based position."""
    tokens = F.posexplode(split_genres("genres")).alias("index", "genre")
    return movies.select("movie_id", tokens).select(
        "movie_id", (F.col("index") + 1).alias("token_no"), "genre"
    )


def join_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner-join ratings to movies, dropping ratings with a null or unmatched ``movie_id``."""
    return join_lookup(ratings, movies, "movie_id")


def reporting_master(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Denormalize ratings with their movie's title, genres and release year."""
    return join_movies(fact, with_release_year(movies)).select(*MASTER_COLUMNS)


def with_release_year(movies: DataFrame) -> DataFrame:
    return movies.withColumn("release_year", release_year("title"))


def with_year_month(df: DataFrame, time_col: str = "rating_time") -> DataFrame:
    """Add ``year_month``, the partition column of the ratings tables."""
    return df.withColumn("year_month", dates.month_label(dates.utc_date(time_col)))
