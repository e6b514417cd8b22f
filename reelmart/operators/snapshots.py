"""Operators on dated full snapshots of the catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import month_label, utc_date, utc_month
from reelmart.functions.text import split_genres
from reelmart.operators.cleaning import clean_movies
from reelmart.operators.periods import aggregate_movie_totals, with_segment
from reelmart.session import create_local_df

VERSION_COLUMNS = ("movie_id", "valid_from", "valid_to", "title", "genres")


def collect_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. There is at most one snapshot per day."""
    return sorted(
        row[0] for row in snapshots.select("snapshot_date").distinct().collect()
    )


def build_snapshot_intervals(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each snapshot's clean movies, valid from its date until the next snapshot's.

    ``segment`` is the zero-based index of the snapshot.
    """
    intervals = [
        (index, *bounds) for index, bounds in enumerate(zip(dates, [*dates[1:], None]))
    ]
    intervals_df = create_local_df(
        snapshots.sparkSession, intervals, "segment int, valid_from date, valid_to date"
    )
    return (
        clean_movies(snapshots, per=["snapshot_date"])
        .withColumnRenamed("snapshot_date", "valid_from")
        .join(intervals_df, "valid_from")
        .select(*VERSION_COLUMNS, "segment")
    )


def merge_versions(intervals: DataFrame) -> DataFrame:
    """Merge a movie's adjacent intervals with the same title and genres into one version."""
    movie_window = Window.partitionBy("movie_id").orderBy("valid_from")
    previous_end = F.lag(F.struct("valid_to", "title", "genres")).over(movie_window)
    current_start = F.struct(F.col("valid_from").alias("valid_to"), "title", "genres")
    return (
        intervals.withColumn(
            "starts", (~previous_end.eqNullSafe(current_start)).cast("int")
        )
        .withColumn("version", F.sum("starts").over(movie_window))
        .groupBy("movie_id", "version", "title", "genres")
        .agg(
            F.min("valid_from").alias("first_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .withColumnRenamed("first_from", "valid_from")
        .select(*VERSION_COLUMNS, F.col("valid_to").isNull().alias("is_current"))
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the movies added, removed or changed in each snapshot since the previous one."""
    intervals = build_snapshot_intervals(snapshots, collect_snapshot_dates(snapshots))
    join_keys = ["snapshot_date", "movie_id"]

    def select_with_prefix(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
        columns = [*join_keys, f"{prefix}_title", f"{prefix}_genres"]
        return df.select(date_col, "movie_id", "title", "genres").toDF(*columns)

    old = select_with_prefix(
        intervals.filter(F.col("valid_to").isNotNull()), "valid_to", "old"
    )
    new = select_with_prefix(
        intervals.filter(F.col("segment") > 0), "valid_from", "new"
    )
    same_title = F.col("old_title") == F.col("new_title")
    change_type = (
        F.when(F.col("old_title").isNull(), "added")
        .when(F.col("new_title").isNull(), "removed")
        .when(
            ~(same_title & F.col("old_genres").eqNullSafe(F.col("new_genres"))),
            "changed",
        )
    )
    attribute_cols = ["old_title", "old_genres", "new_title", "new_genres"]
    return (
        old.join(new, join_keys, "full")
        .select(*join_keys, change_type.alias("change_type"), *attribute_cols)
        .filter(F.col("change_type").isNotNull())
    )


def count_genre_ratings_as_of(ratings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count ratings per month and genre, using the snapshot in effect on each rating's date.

    Ratings that predate the first snapshot use that snapshot. Resolving the snapshot by date turns
    the as-of join into an equi-join of per-movie totals.
    """
    dates = collect_snapshot_dates(snapshots)
    first_date, last_date = (
        (dates[0], dates[-1]) if dates else (date.today(), date.today())
    )
    clamped_date = F.least(
        F.greatest(utc_date("rating_time"), F.lit(first_date)), F.lit(last_date)
    )
    segmented = with_segment(
        ratings, clamped_date, [*dates, last_date + timedelta(days=1)]
    )
    return (
        aggregate_movie_totals(
            segmented, utc_month("rating_time").alias("month"), "segment"
        )
        .join(build_snapshot_intervals(snapshots, dates), ["segment", "movie_id"])
        .withColumn("genre", F.explode(split_genres("genres")))
        .groupBy("month", "genre")
        .agg(F.sum("num_ratings").alias("total_ratings"))
        .select(month_label("month").alias("year_month"), "genre", "total_ratings")
    )
