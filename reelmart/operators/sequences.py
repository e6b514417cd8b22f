"""Operators on each user's chronological rating history.

Ratings can be heavily skewed towards one user, so every window partition is bounded, either by
checking the row count per user or by pre-aggregating to one row per time interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import merged_totals, rating_totals
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.numbering import rank_rows
from reelmart.operators.skew import split_hot_keys

SESSION_GAP_SECONDS = 1800


def get_consecutive_pairs(ratings: DataFrame, value_col: str) -> DataFrame:
    """Return ``(user_id, previous, current)`` for each user's consecutive distinct non-null values.

    Values are ordered by first rating time, then by value. Hot users are handled with a distributed
    sort and a self-join on rank.
    """

    def get_first_seen(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("user_id", F.col(value_col).alias("current"))
        return grouped.agg(F.min("rating_time").alias("since"))

    order_by = ["since", "current"]
    output_cols = ["user_id", "previous", "current"]
    regular_df, hot_df = split_hot_keys(
        filter_non_null_ids(ratings, "user_id", value_col), "user_id"
    )
    previous = F.lag("current").over(Window.partitionBy("user_id").orderBy(*order_by))
    pairs = filter_non_null_ids(
        get_first_seen(regular_df).withColumn("previous", previous), "previous"
    )
    if hot_df is None:
        return pairs.select(output_cols)
    ranked = rank_rows(get_first_seen(hot_df), order_by, per=["user_id"])
    lagged = ranked.select("user_id", "current", F.col("place") + 1)
    hot_pairs = ranked.join(
        lagged.toDF("user_id", "previous", "place"), ["user_id", "place"]
    )
    return pairs.select(output_cols).union(hot_pairs.select(output_cols))


def aggregate_activity_spans(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate ratings per user and ``gap_seconds`` time bucket, which can't span two sessions."""
    time_bucket = F.floor(F.unix_seconds("rating_time") / max(gap_seconds, 1)).alias(
        "slot"
    )
    return (
        filter_non_null_ids(ratings, "user_id")
        .groupBy("user_id", time_bucket)
        .agg(*_time_bounds("rating_time", "rating_time"), *rating_totals())
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge each user's possibly overlapping spans into sessions numbered from 1 in time order."""
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    max_previous_end = F.max(F.unix_seconds("end_time")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.unix_seconds("start_time") - max_previous_end > gap_seconds, F.lit(True)
    )
    return (
        spans.withColumn("opens", is_new_session.cast("int"))
        .withColumn("session_no", F.sum("opens").over(user_window).cast("int"))
        .groupBy("user_id", "session_no")
        .agg(*_time_bounds("start_time", "end_time"), *merged_totals())
    )


def _time_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("start_time"), F.max(end_col).alias("end_time")]
