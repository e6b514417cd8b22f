"""Audience and engagement metrics.

Window functions run over a user's active days or months rather than individual ratings, so the
date range bounds the window partition size even when the data is heavily skewed towards one user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.functions.numbers import (
    mean_rating,
    merged_totals,
    rating_precedence,
    rating_totals,
)
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.periods import generate_dense_range
from reelmart.operators.sequences import (
    SESSION_GAP_SECONDS,
    aggregate_activity_spans,
    merge_spans,
)
from reelmart.operators.star import build_genre_bridge, join_movies
from reelmart.scratch import with_bounded_tasks, materialize


def user_engagement(ratings: DataFrame) -> DataFrame:
    """Compute monthly active users, rating counts and ratings per user."""
    return (
        ratings.groupBy(dates.utc_month("rating_time").alias("month"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count("*").alias("num_ratings"),
        )
        .select(
            dates.month_label("month").alias("year_month"),
            "active_users",
            "num_ratings",
            F.try_divide("num_ratings", "active_users").alias("ratings_per_user"),
        )
    )


def calendar_rollup(ratings: DataFrame) -> DataFrame:
    """Roll up rating volume, exact distinct counts and mean by month, quarter, year and overall.

    A user or movie is counted only in its first active month within each period. Grouping by month
    and previous active month therefore makes the distinct counts additive.
    """
    month = dates.utc_month("rating_time").alias("month")
    is_weekend = dates.is_weekend(dates.utc_date("rating_time"))
    metrics = ratings.groupBy(month).agg(
        *rating_totals(), F.count_if(is_weekend).alias("weekend")
    )
    for key, count_col in (("user_id", "users"), ("movie_id", "movies")):
        distinct_counts = (
            filter_non_null_ids(ratings, key)
            .select(key, month)
            .distinct()
            .withColumn(
                "previous",
                F.lag("month").over(Window.partitionBy(key).orderBy("month")),
            )
            .groupBy("month", "previous")
            .agg(F.count("*").alias(count_col))
        )
        metrics = metrics.unionByName(distinct_counts, allowMissingColumns=True)
    previous_period = _period_labels_by_grain("previous")[F.col("grain")]
    is_first_in_period = F.col("previous").isNull() | (
        previous_period != F.col("period")
    )
    return (
        metrics.select(
            "*", F.explode(_period_labels_by_grain("month")).alias("grain", "period")
        )
        .filter(is_first_in_period)
        .groupBy("grain", "period")
        .agg(
            *merged_totals(),
            F.sum("weekend").alias("weekend_ratings"),
            F.coalesce(F.sum("users"), F.lit(0)).alias("num_users"),
            F.coalesce(F.sum("movies"), F.lit(0)).alias("num_movies"),
        )
        .withColumn("avg_rating", mean_rating())
        .drop("rating_sum")
    )


def user_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's activity metrics, mean rating and most frequently rated genre."""
    valid_ratings = filter_non_null_ids(ratings, "user_id")
    time_bounds = [
        F.min("rating_time").alias("first"),
        F.max("rating_time").alias("last"),
    ]
    activity = (
        valid_ratings.groupBy("user_id", dates.utc_day_number("rating_time"))
        .agg(*rating_totals(), *time_bounds)
        .groupBy("user_id")
        .agg(
            *merged_totals(),
            F.count("*").alias("active_days"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
    )
    movie_counts = valid_ratings.groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("num_movies")
    )
    genres = build_genre_bridge(movies).select(
        "movie_id", F.col("genre").alias("favourite_genre")
    )
    genre_counts = (
        join_movies(valid_ratings, genres).groupBy("user_id", "favourite_genre").count()
    )
    top_genres = get_top_k_rows(
        genre_counts, [F.desc("count"), "favourite_genre"], 1, per=["user_id"]
    )
    return (
        activity.join(movie_counts, "user_id")
        .join(top_genres, "user_id", "left")
        .select(
            "user_id",
            "num_ratings",
            "num_movies",
            "active_days",
            "first_time",
            "last_time",
            mean_rating().alias("avg_rating"),
            "favourite_genre",
        )
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute each monthly cohort's retention rate by months since the first rating."""
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    return (
        _active_months(ratings)
        .withColumn("cohort", cohort)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        # Every user is active in their first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort"))
        )
        .select(
            _format_month_number(F.col("cohort")).alias("cohort_month"),
            "months_since",
            "active_users",
            "cohort_users",
            (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        )
    )


def user_lifecycle(ratings: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed users for every calendar month."""
    month_gap = F.col("month") - F.lag("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    monthly = (
        _active_months(ratings)
        .withColumn("pause", month_gap)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("pause").isNull()).alias("new_users"),
            F.count_if(F.col("pause") == 1).alias("retained_users"),
            F.count_if(F.col("pause") > 1).alias("returning_users"),
        )
    )
    monthly = materialize(monthly)
    prior_month = monthly.select(F.col("month") + 1, "active_users").toDF(
        "month", "active_before"
    )
    return (
        generate_dense_range(monthly, "month")
        .join(monthly, "month", "left")
        .join(prior_month, "month", "left")
        .fillna(0)
        .select(
            _format_month_number(F.col("month")).alias("year_month"),
            *monthly.columns[1:],
            (F.col("active_before") - F.col("retained_users")).alias("lapsed_users"),
        )
    )


def rolling_active_users(
    ratings: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact active user counts for every date over trailing windows of ``spans`` days.

    An active day counts only until the user's next active day, which avoids double counting.
    Users are pre-aggregated by day and gap length, so only those counts are exploded across days.
    """
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap_counts = materialize(
        filter_non_null_ids(ratings, "user_id")
        .select("user_id", dates.utc_day_number("rating_time").alias("day"))
        .distinct()
        .withColumn("pause", F.least(next_day - F.col("day"), F.lit(max(spans))))
        .groupBy("day", "pause")
        .count()
    )
    count_exprs = {
        f"users_{span}d": F.when(F.col("age") < span, F.col("count")) for span in spans
    }
    rolling_counts = (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
        )
        .groupBy((F.col("day") + F.col("age")).alias("day"))
        .agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
    )
    return (
        generate_dense_range(gap_counts, "day")
        .join(rolling_counts, "day", "left")
        .fillna(0)
        .select(F.date_from_unix_date("day").alias("activity_date"), *count_exprs)
    )


def rating_sessions(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's ratings, splitting on gaps longer than ``gap_seconds``."""
    sessions = merge_spans(aggregate_activity_spans(ratings, gap_seconds), gap_seconds)
    return sessions.withColumn("avg_rating", mean_rating()).drop("rating_sum")


@with_bounded_tasks()
def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Summarize first-to-last rating changes of user-movie pairs by the last rating's month.

    For ratings in the same second, the lower rating is treated as the earlier one.
    """
    change = F.col("change")
    return (
        filter_non_null_ids(ratings, "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(
            F.min("rating_time").alias("first_time"),
            F.max("rating_time").alias("last_time"),
            (
                F.max_by("rating", rating_precedence())
                - F.min_by("rating", rating_precedence())
            ).alias("change"),
        )
        .filter(F.col("last_time") > F.col("first_time"))
        .groupBy(dates.month_label(dates.utc_date("last_time")).alias("year_month"))
        .agg(
            F.count("*").alias("revised_pairs"),
            F.count_if(change > 0).alias("raised"),
            F.count_if(change < 0).alias("lowered"),
            (F.sum(change).cast("double") / F.count("*")).alias("mean_change"),
        )
    )


def _period_labels_by_grain(month_col: str) -> Column:
    """Build a map from each grain to the label of the period containing the month."""
    year = F.year(month_col).cast("string")
    labels = {
        "month": dates.month_label(month_col),
        "quarter": F.concat_ws("-", year, dates.quarter_label(month_col)),
        "year": year,
        "all": F.lit("all"),
    }
    return F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))


def _active_months(ratings: DataFrame) -> DataFrame:
    month = dates.month_number(dates.utc_date("rating_time")).alias("month")
    return filter_non_null_ids(ratings, "user_id").select("user_id", month).distinct()


def _format_month_number(month_number: Column) -> Column:
    return dates.month_label(dates.month_from_number(month_number))
