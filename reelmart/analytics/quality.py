"""Data quality checks: issues in the staged data and their impact on the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import (
    epoch_to_timestamp,
    month_label,
    utc_date,
    utc_month,
)
from reelmart.functions.numbers import bit_mask, tenths
from reelmart.functions.text import match_key
from reelmart.operators.cleaning import (
    clean_events,
    rating_in_range,
    filter_non_null_ids,
)
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.periods import aggregate_movie_totals
from reelmart.operators.skew import join_lookup
from reelmart.operators.star import build_genre_bridge
from reelmart.scratch import with_bounded_tasks, materialize

SECONDS_PER_HOUR = 3600


def find_duplicate_ratings(staged_ratings: DataFrame) -> DataFrame:
    """Find ``(user_id, movie_id, rating_timestamp)`` keys that occur more than once.

    More than one distinct rating indicates a conflict rather than an exact duplicate. As in a
    unique constraint, rows with a null in the key are never considered duplicates.
    """
    key_cols = ["user_id", "movie_id", "rating_timestamp"]
    # A bitmap of the 199 values from -9.9 to 9.9 avoids the extra shuffle of a distinct count.
    bit_index = tenths(F.col("rating")) + 99
    masks = [
        F.when(F.shiftright(bit_index, 6) == i, bit_mask(bit_index)).otherwise(0)
        for i in range(4)
    ]
    return (
        filter_non_null_ids(staged_ratings, *key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("num_rows"),
            sum(F.bit_count(F.bit_or(m)) for m in masks)
            .cast("bigint")
            .alias("distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter(F.col("num_rows") > 1)
    )


def reconcile_layers(staged_ratings: DataFrame, staged_movies: DataFrame) -> DataFrame:
    """Count all staged ratings by month and outcome: a rejection reason or ``reportable``."""
    reason = (
        F.when(F.col("rating").isNull(), "null_rating")
        .when(~rating_in_range(), "out_of_range")
        .when(F.col("rating_timestamp").isNull(), "null_time")
        .when(F.col("movie_id").isNull(), "null_movie")
    )
    month = utc_month(epoch_to_timestamp("rating_timestamp"))
    by_movie = staged_ratings.groupBy(
        month.alias("month"), reason.alias("fault"), "movie_id"
    ).agg(F.count("*").alias("rows"), F.count("user_id").alias("with_user"))
    outcome = F.coalesce(
        "fault", F.when(F.col("titled"), "reportable").otherwise("unknown_movie")
    )
    year_month = F.coalesce(month_label("month"), F.lit("unknown"))
    return (
        by_movie.join(_catalogue_movies(staged_movies), "movie_id", "left")
        .groupBy("month", outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("num_rows"),
            F.sum(F.col("rows") - F.col("with_user")).alias("null_users"),
        )
        .select(year_month.alias("year_month"), "outcome", "num_rows", "null_users")
    )


def orphan_ratings(ratings: DataFrame, staged_movies: DataFrame) -> DataFrame:
    """Find rated movies excluded from all reports because they are ``unlisted`` or ``untitled``."""
    rated = filter_non_null_ids(ratings, "movie_id").select(
        "movie_id", "user_id", "rating_time"
    )
    reason = F.when(F.col("titled").isNull(), "unlisted").when(
        ~F.col("titled"), "untitled"
    )
    return (
        join_lookup(rated, _catalogue_movies(staged_movies), "movie_id", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("movie_id", "reason")
        .agg(
            F.count("*").alias("num_ratings"),
            F.count_distinct("user_id").alias("num_users"),
            F.min("rating_time").alias("first_time"),
            F.max("rating_time").alias("last_time"),
        )
    )


@with_bounded_tasks()
def profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Profile each column's null count, exact distinct count and min/max (length, for strings).

    The input is scanned once, and each task shuffles each distinct value only once.
    """
    is_string = {name: dtype == "string" for name, dtype in rows.dtypes}

    def build_profile(name: str) -> Column:
        counts = F.when(F.col("_column") == name, F.col("_copies"))
        measure = F.length(name) if is_string[name] else F.col(name)
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(counts), F.lit(0)).alias("num_rows"),
            F.coalesce(F.sum(F.when(F.col(name).isNull(), counts)), F.lit(0)).alias(
                "null_count"
            ),
            F.count(name).alias("distinct_count"),
            F.min(measure).cast("decimal(20,1)").alias("min_value"),
            F.max(measure).cast("decimal(20,1)").alias("max_value"),
        )

    grouping_col = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in is_string)
    )
    value_counts = rows.groupingSets([[name] for name in is_string], *is_string).agg(
        grouping_col.alias("_column"), F.count("*").alias("_copies")
    )
    return value_counts.agg(
        F.array(*map(build_profile, is_string)).alias("all")
    ).select(F.inline("all"))


def duplicate_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find movies whose titles match ignoring case and spacing, grouped under their smallest id."""
    titles = movies.select("movie_id", "title", match_key("title").alias("match_key"))
    duplicate_groups = (
        titles.groupBy("match_key")
        .agg(F.min("movie_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return (
        join_lookup(titles, duplicate_groups, "match_key")
        .join(aggregate_movie_totals(ratings), "movie_id", "left")
        .select("movie_id", "title", "group_id", "group_size", "num_ratings")
        .fillna(0, ["num_ratings"])
    )


def genre_label_variants(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find genre tokens that are blank, or case or whitespace variants of a more common label.

    The rankings do not normalize tokens, so these fill the list of least rated genres.
    ``canonical_genre`` is the most frequent spelling, or null for a blank token.
    """
    tokens = materialize(
        build_genre_bridge(movies)
        .join(aggregate_movie_totals(ratings), "movie_id", "left")
        .fillna(0, ["num_ratings"])
        .groupBy("genre")
        .agg(
            F.count("*").alias("num_uses"), F.sum("num_ratings").alias("total_ratings")
        )
        .withColumn("match_key", match_key("genre"))
    )
    most_frequent = get_top_k_rows(
        tokens, [F.desc("num_uses"), "genre"], 1, per=["match_key"]
    )
    canonical = most_frequent.select(
        "match_key", F.col("genre").alias("canonical_genre")
    )
    return (
        join_lookup(tokens, canonical, "match_key", "left")
        .filter(~F.col("genre").eqNullSafe(F.col("canonical_genre")))
        .select("genre", "canonical_genre", "num_uses", "total_ratings")
    )


def month_completeness(
    feed: DataFrame, grace_days: Sequence[int] = (0, 1, 7, 30)
) -> DataFrame:
    """Return the share of each rating month's clean events received by month end + ``grace_days``.

    This shows how much completeness would improve by delaying a month's reports that long.
    """
    month = utc_month("rating_time")
    days_late = F.date_diff(utc_date("received_at"), F.last_day(month))
    shares = [
        (F.count_if(days_late <= days) / F.count("*")).alias(f"share_after_{days}d")
        for days in grace_days
    ]
    return (
        clean_events(feed)
        .groupBy(month_label(month).alias("year_month"))
        .agg(F.count("*").alias("num_events"), *shares)
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Count events that are redelivered, late, early or missing a timestamp, per arrival date."""
    events = feed.groupBy("event_id", "received_at", "rating_timestamp").agg(
        F.count("*").alias("copies")
    )
    delay = F.unix_seconds("received_at") - F.col("rating_timestamp")
    rating_month = utc_month(epoch_to_timestamp("rating_timestamp"))
    return events.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count("*").alias("num_events"),
        F.sum(F.col("copies") - 1).alias("resent_rows"),
        F.count_if(delay.isNull()).alias("undated"),
        F.count_if(delay < 0).alias("ahead"),
        F.count_if(delay > SECONDS_PER_HOUR).alias("over_an_hour"),
        F.count_if(rating_month < utc_month("received_at")).alias("earlier_month"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _catalogue_movies(staged_movies: DataFrame) -> DataFrame:
    """Return one row per movie id, with ``titled`` true if any of its rows has a non-null title."""
    return (
        filter_non_null_ids(staged_movies, "movie_id")
        .groupBy("movie_id")
        .agg((F.count("title") > 0).alias("titled"))
    )
