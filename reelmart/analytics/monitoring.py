"""Checks to review before publishing monthly reports: key metrics, volume anomalies and drift.

Ratings are pre-aggregated to a few rows per day or month, so the date range bounds all windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.functions.numbers import mean_rating, merged_totals, rating_totals
from reelmart.operators.periods import generate_dense_range, aggregate_movie_totals
from reelmart.operators.rankings import RankingRules, compute_all_rankings
from reelmart.scratch import materialize

_TOP_ONE_RULES = RankingRules(movies=1, genres=1)


def monthly_digest(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize each month's volume, growth, user counts, mean rating, top movie and top genre."""
    month = dates.utc_month("rating_time").alias("month")
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("user_id")
    )
    metrics = materialize(
        ratings.groupBy("user_id", month)
        .agg(*rating_totals())
        .withColumn("is_new", is_first_month & F.col("user_id").isNotNull())
        .groupBy("month")
        .agg(
            *merged_totals(),
            F.count("user_id").alias("active_users"),
            F.count_if("is_new").alias("new_users"),
        )
    )
    prev_counts = metrics.select(dates.month_add("month", 1), "num_ratings").toDF(
        "month", "before"
    )
    top_ranked = (
        compute_all_rankings(
            aggregate_movie_totals(ratings, month), movies, ["month"], _TOP_ONE_RULES
        )
        .groupBy("month")
        .pivot(
            "report", [_TOP_ONE_RULES.movie_reports[0], _TOP_ONE_RULES.genre_reports[0]]
        )
        .agg(F.max("name"))
        .toDF("month", "best_movie", "top_genre")
    )
    return (
        metrics.join(prev_counts, "month", "left")
        .join(top_ranked, "month", "left")
        .select(
            dates.month_label("month").alias("year_month"),
            "num_ratings",
            (F.col("num_ratings") / F.col("before") - 1).alias("growth"),
            "active_users",
            "new_users",
            mean_rating().alias("avg_rating"),
            "best_movie",
            "top_genre",
        )
    )


def volume_anomalies(
    ratings: DataFrame, weeks: int = 8, factor: float = 2.0
) -> DataFrame:
    """Flag days with a ``drop`` or ``spike`` in ratings, e.g. after a missed or duplicate load.

    The baseline is the median for the same weekday over the preceding ``weeks``. A day must deviate
    both by ``factor`` and by five Poisson standard deviations, to avoid false alarms at low volume.
    """
    day = dates.utc_day_number("rating_time").alias("day")
    daily_counts = materialize(
        ratings.groupBy(day).agg(F.count("*").alias("num_ratings"))
    )
    baseline_window = (
        Window.partitionBy(F.pmod("day", 7)).orderBy("day").rowsBetween(-weeks, -1)
    )
    actual = F.col("num_ratings")
    baseline = F.col("usual_ratings")
    anomaly = F.when(actual > baseline * factor, "spike").when(
        actual * factor < baseline, "drop"
    )
    return (
        generate_dense_range(daily_counts, "day")
        .join(daily_counts, "day", "left")
        .fillna(0)
        .withColumn("usual_ratings", F.percentile(actual, 0.5).over(baseline_window))
        .filter(anomaly.isNotNull() & ((actual - baseline) ** 2 > 25 * (baseline + 1)))
        .select(F.date_from_unix_date("day"), actual, baseline, anomaly)
        .toDF("rating_date", "num_ratings", "usual_ratings", "finding")
    )


def rating_drift(ratings: DataFrame, months: int = 12) -> DataFrame:
    """Compare each month's rating distribution with that of the preceding ``months``.

    ``drift`` is the total variation distance: the share of the month's ratings that would have to
    change to match the earlier distribution. A scale change or a broken client shows up here long
    before it shows up in the mean.
    """
    month = dates.utc_month("rating_time").alias("month")
    month_window = Window.partitionBy("month")
    overlap = F.least(
        F.try_divide("own", "num_ratings"), F.try_divide("prior", "prior_ratings")
    )
    return (
        ratings.groupBy(month, "rating")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .groupBy(F.add_months("month", F.col("age")).alias("month"), "rating")
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("count")).otherwise(0)).alias("own"),
            F.sum(F.when(F.col("age") > 0, F.col("count")).otherwise(0)).alias("prior"),
        )
        .withColumn("num_ratings", F.sum("own").over(month_window))
        .withColumn("prior_ratings", F.sum("prior").over(month_window))
        .filter(F.col("num_ratings") > 0)
        .groupBy("month", "num_ratings", "prior_ratings")
        .agg(F.when(F.col("prior_ratings") > 0, 1 - F.sum(overlap)).alias("drift"))
        .withColumn("month", dates.month_label("month"))
        .withColumnRenamed("month", "year_month")
    )
