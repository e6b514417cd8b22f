"""Queries for the cleaned layer, the star schema and key validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import cleaning, keys, star
from reelmart.operators.numbering import numbered_scan
from reelmart.operators.periods import aggregate_movie_totals
from reelmart.plans import warehouse as plans
from reelmart.queries.defaults import LOOKUP_WINDOW, REPORT_YEAR
from reelmart.scratch import materialize, scratch_folder
from reelmart.sources.datasets import StagedData
from reelmart.sources.rating_tables import RatingTable
from reelmart.sources.tables import Table


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six tables, quarantining key violations, and return a summary of each."""
    return plans.build_warehouse(
        spark, data_dir, scratch_folder(spark, "warehouse"), strict=False
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed movie rows that have an id and a title, before primary key validation."""
    return cleaning.filter_titled_movies(StagedData(spark, data_dir).table("movies"))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings that have a valid value and a timestamp."""
    return _create_scratch_warehouse(spark).refresh_clean_ratings(
        StagedData(spark, data_dir).table("ratings")
    )


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie dimension: one row per movie, including unrated movies."""
    return _create_scratch_warehouse(spark).refresh_dim_movie(
        StagedData(spark, data_dir).table("movies")
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension: one row per user with a cleaned rating."""
    return _create_scratch_warehouse(spark).refresh_dim_user(
        StagedData(spark, data_dir).ratings()
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension: calendar attributes for each date with a cleaned rating."""
    return _create_scratch_warehouse(spark).refresh_dim_date(
        StagedData(spark, data_dir).ratings()
    )


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct UTC dates in the cleaned ratings."""
    return star.get_distinct_dates(StagedData(spark, data_dir).ratings())


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the three dimensions."""
    staged = StagedData(spark, data_dir)
    return plans.count_table_rows(
        {
            "dim_movie": staged.movies(),
            "dim_user": star.build_user_dimension(staged.ratings()),
            "dim_date": star.build_date_dimension(staged.ratings()),
        }
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys, starting at 1, to cleaned ratings without a shuffle."""
    return star.fact_rows(materialize(StagedData(spark, data_dir).ratings()))


def fact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings fact table after validating its surrogate key."""
    return _create_scratch_warehouse(spark).refresh_fact(
        StagedData(spark, data_dir).ratings()
    )


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table, with one row per genre token of each movie."""
    return star.build_genre_bridge(StagedData(spark, data_dir).movies())


def join_fact_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned ratings to movie titles and genres, dropping unmatched ratings."""
    staged = StagedData(spark, data_dir)
    return star.join_movies(staged.ratings(), staged.movies())


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned rating into one row per genre token of its movie."""
    staged = StagedData(spark, data_dir)
    return star.join_movies(
        staged.ratings(), star.build_genre_bridge(staged.movies()).drop("token_no")
    )


def reporting_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table with title, genres and release year, without writing it."""
    movies = StagedData(spark, data_dir).movies()
    return star.reporting_master(surrogate_key(spark, data_dir), movies)


def build_reporting_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized reporting table, clustered for time and movie lookups."""
    staged = StagedData(spark, data_dir)
    with numbered_scan(staged.ratings(), "rating_id") as fact_df:
        return _create_scratch_warehouse(spark).refresh_reporting_master(
            fact_df, staged.movies()
        )


def filter_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year of cleaned ratings, with the filter pushed down to the scan."""
    return StagedData(spark, data_dir).ratings([REPORT_YEAR])


def clustered_window_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned ratings by month and movie, then read one window using partition pruning."""
    return cleaning.rename_to_fact_columns(
        _write_clustered_ratings(spark, data_dir).fetch([LOOKUP_WINDOW])
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned ratings by month and movie, then return them with the partition column."""
    return cleaning.rename_to_fact_columns(
        _write_clustered_ratings(spark, data_dir).read()
    )


def clustered_movie_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned ratings by month and movie, then read the most-rated movie's ratings."""
    table = _write_clustered_ratings(spark, data_dir)
    top_movie = (
        aggregate_movie_totals(table.read())
        .orderBy(F.desc("num_ratings"), "movie_id")
        .first()
    )
    return cleaning.rename_to_fact_columns(
        table.fetch(movie_id=top_movie.movie_id if top_movie else 0)
    )


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw movies to a table, then overwrite it with its own cleaned rows."""
    table = Table(spark, scratch_folder(spark, "movies"))
    table.replace(StagedData(spark, data_dir).table("movies"))
    table.replace(cleaning.clean_movies(table.read()))
    return table.read()


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate movie ids and missing user ids that would fail a strict build."""
    staged = StagedData(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.check_inputs(staged.table("movies"), staged.table("ratings"))
    return warehouse.key_violations.read().select(
        "table_name", "violation", F.col("key_value").cast("bigint"), "num_rows"
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the movie and user keys, and report the result and violations for each."""
    staged = StagedData(spark, data_dir)
    return _create_scratch_warehouse(spark).check_inputs(
        staged.table("movies"), staged.table("ratings")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the raw movies, ignoring nulls as a unique constraint does."""
    return keys.find_unique_violations(
        StagedData(spark, data_dir).table("movies"), "movie_id"
    )


def _create_scratch_warehouse(spark: SparkSession) -> plans.Warehouse:
    return plans.Warehouse(spark, scratch_folder(spark, "warehouse"))


def _write_clustered_ratings(spark: SparkSession, data_dir: str) -> RatingTable:
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh_clean_ratings(StagedData(spark, data_dir).table("ratings"))
    return warehouse.clean_ratings
