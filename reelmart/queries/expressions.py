"""Queries that apply each column function to a table and return its input and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import csv_text, dates, numbers, text
from reelmart.operators.periods import aggregate_movie_totals
from reelmart.sources.datasets import StagedData


def trim_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each raw title."""
    movies = StagedData(spark, data_dir).table("movies")
    return movies.select("movie_id", "title", text.trim_title("title").alias("trimmed"))


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw genre list and return its token count, first token and last token."""
    tokens = text.split_genres("genres")
    token_columns = {
        "num_tokens": F.coalesce(F.array_size(tokens), F.lit(0)),
        "first_genre": F.try_element_at(tokens, F.lit(1)),
        "last_genre": F.try_element_at(tokens, F.lit(-1)),
    }
    return (
        StagedData(spark, data_dir)
        .table("movies")
        .drop("title")
        .withColumns(token_columns)
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged rating's Unix epoch to a timestamp."""
    rating_time = dates.epoch_to_timestamp("rating_timestamp").alias("rating_time")
    return (
        StagedData(spark, data_dir)
        .table("ratings")
        .select("rating_timestamp", rating_time)
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each cleaned rating."""
    rating_date = dates.utc_date("rating_time").alias("date")
    return StagedData(spark, data_dir).ratings().select("rating_time", rating_date)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with an integer ``yyyyMMdd`` date key."""
    return _count_daily_ratings(spark, data_dir).withColumn(
        "date_id", dates.date_key("date")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with year, quarter and month columns."""
    parts = {
        "year": F.year("date"),
        "quarter": F.quarter("date"),
        "month": F.month("date"),
    }
    return _count_daily_ratings(spark, data_dir).withColumns(parts)


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with padded month and weekday names."""
    names = {
        "month_name": dates.month_name("date"),
        "day_of_week": dates.weekday_name("date"),
    }
    return _count_daily_ratings(spark, data_dir).withColumns(names)


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with a quarter label (``Q1`` to ``Q4``)."""
    return _count_daily_ratings(spark, data_dir).withColumn(
        "quarter", dates.quarter_label("date")
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with a flag for Saturdays and Sundays."""
    return _count_daily_ratings(spark, data_dir).withColumn(
        "is_weekend", dates.is_weekend("date")
    )


def month_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with each date truncated to the start of its month."""
    return _count_daily_ratings(spark, data_dir).withColumn(
        "month_start", dates.month_floor("date")
    )


def month_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with the dates one month earlier and one month later."""
    shifted_dates = {
        "month_before": dates.month_add("date", -1),
        "month_after": dates.month_add("date", 1),
    }
    return _count_daily_ratings(spark, data_dir).withColumns(shifted_dates)


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts with day and month labels."""
    labels = {
        "day_label": dates.day_label("date"),
        "year_month": dates.month_label("date"),
    }
    return _count_daily_ratings(spark, data_dir).withColumns(labels)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's start date strictly as ``yyyy-MM-dd`` and join that day's rating count."""
    runs = StagedData(spark, data_dir).table("report_runs")
    parsed_runs = runs.select(
        "run_id", "start_date", dates.parse_date("start_date").alias("date")
    )
    return parsed_runs.join(_count_daily_ratings(spark, data_dir), "date", "left")


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's start as a date or a month (its first day) and join the daily count."""
    runs = StagedData(spark, data_dir).table("report_runs")
    parsed_date = dates.parse_period(F.col("start_date")).alias("date")
    parsed_runs = runs.select("run_id", "start_date", parsed_date)
    return parsed_runs.join(_count_daily_ratings(spark, data_dir), "date", "left")


def round_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's rating count, sum and mean (rounded half-up to two decimals)."""
    totals = aggregate_movie_totals(StagedData(spark, data_dir).ratings())
    return totals.withColumn("avg_rating", numbers.mean_rating())


def cast_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct rating string in the CSV files with its count and parsed value."""
    lines = (
        StagedData(spark, data_dir)
        .table("rating_csv_lines")
        .filter(F.col("line_no") > 1)
    )
    rating_field = F.get(csv_text.split_fields(F.col("line_text")), 2).alias("field")
    return (
        lines.select(rating_field)
        .groupBy(csv_text.field_text(F.col("field")).alias("rating_text"))
        .agg(F.count("*").alias("num_lines"))
        .withColumn("rating", numbers.parse_rating(F.col("rating_text")))
    )


def _count_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    rating_date = dates.utc_date("rating_time").alias("date")
    return (
        StagedData(spark, data_dir)
        .ratings()
        .groupBy(rating_date)
        .agg(F.count("*").alias("num_ratings"))
    )
