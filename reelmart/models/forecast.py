"""Forecasts of monthly rating volume by genre."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.analytics.genres import genre_month_totals
from reelmart.functions.dates import month_label, month_number
from reelmart.scratch import materialize


def forecast_genre_volume(
    ratings: DataFrame,
    movies: DataFrame,
    first_month: date,
    horizon_months: int = 3,
    half_life_months: float = 6,
    trend_damping: float = 0.5,
) -> DataFrame:
    """Return ``(genre, year_month, actual, forecast)`` starting at the month of ``first_month``.

    The model is a linear trend in each genre's ratings per day, with multiplicative monthly
    seasonality. It is fitted to all earlier months since the genre's first rating, including empty
    ones. In the trend fit, weights decay exponentially with a half-life of ``half_life_months``.
    The trend is extrapolated with a damped slope. ``actual`` is included only for evaluation.
    """
    origin = F.lit(first_month.replace(day=1))
    volumes = materialize(genre_month_totals(ratings, movies)).withColumn(
        "step", month_number("month") - month_number(origin)
    )
    step = F.col("step")
    days_in_month = F.dayofmonth(F.last_day("month"))
    monthly_series = (
        volumes.filter(step < 0)
        .groupBy("genre")
        .agg(
            F.explode(F.sequence(F.min(step), F.lit(horizon_months - 1))).alias("step")
        )
        .join(volumes.select("genre", "step", "num_ratings"), ["genre", "step"], "left")
        .fillna(0, ["num_ratings"])
        .withColumn("month", F.add_months(origin, step))
        .withColumn("rate", F.when(step < 0, F.col("num_ratings") / days_in_month))
    )
    weight = F.when(step < 0, F.pow(F.lit(2), step / half_life_months))
    level, slope = _fit_weighted_line(F.col("rate") / F.col("season"), step + 1, weight)
    trend = F.greatest(level + trend_damping * slope * (step + 1), F.lit(0.0))
    return (
        _with_seasonality(monthly_series)
        .withColumn("forecast", trend * F.col("season") * days_in_month)
        .filter(step >= 0)
        .select("genre", month_label("month"), "num_ratings", "forecast")
        .toDF("genre", "year_month", "actual", "forecast")
    )


def _with_seasonality(monthly_series: DataFrame) -> DataFrame:
    """Add ``season``: each calendar month's mean ratio to the centred 12-month moving average.

    The index is smoothed with one pseudo-observation of 1, so an outlier in a month observed only
    once has half the effect.
    """
    centred_window = Window.partitionBy("genre").orderBy("step").rowsBetween(-6, 6)
    endpoint_sum = F.first("rate").over(centred_window) + F.last("rate").over(
        centred_window
    )
    moving_avg = (F.sum("rate").over(centred_window) - endpoint_sum / 2) / 12
    ratio = F.when(
        F.count("rate").over(centred_window) == 13, F.try_divide("rate", moving_avg)
    )
    month_window = Window.partitionBy("genre", F.month("month"))
    ratio_sum = F.coalesce(F.sum("ratio").over(month_window), F.lit(0.0))
    seasonal_index = (ratio_sum + 1) / (F.count("ratio").over(month_window) + 1)
    return monthly_series.withColumn("ratio", ratio).withColumn(
        "season", seasonal_index
    )


def _fit_weighted_line(y: Column, x: Column, weight: Column) -> tuple[Column, Column]:
    """Return the intercept and slope of a weighted least-squares fit for each genre."""

    def mean(value: Column) -> Column:
        genre_window = Window.partitionBy("genre")
        return F.sum(weight * value).over(genre_window) / F.sum(weight).over(
            genre_window
        )

    covariance = mean(x * y) - mean(x) * mean(y)
    variance = mean(x * x) - mean(x) ** 2
    slope = F.coalesce(F.try_divide(covariance, variance), F.lit(0.0))
    return mean(y) - slope * mean(x), slope
