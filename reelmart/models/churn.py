"""Churn prediction for recently active users."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import utc_date
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.scratch import materialize
from reelmart.windows import add_months

ACTIVE_WITHIN_MONTHS = 12
RECENT_DAYS = (30, 90, 365)


def predict_churn(
    ratings: DataFrame, cutoff: date, horizon_months: int = 3
) -> DataFrame:
    """Predict churn for users active in the year before ``cutoff``.

    Returns ``(user_id, churned, churn_probability)``. ``churned`` marks users with no ratings in
    the horizon after the cutoff and is included only for evaluation. To avoid data leakage, the
    logistic regression is trained one horizon earlier, so its features and labels use only data
    from before the cutoff.
    """
    daily_counts = materialize(
        filter_non_null_ids(ratings, "user_id")
        .groupBy("user_id", utc_date("rating_time").alias("day"))
        .agg(F.count("*").alias("ratings"))
    )
    training = materialize(
        _build_labelled_examples(
            daily_counts, add_months(cutoff, -horizon_months), cutoff
        )
    )
    holdout = _build_labelled_examples(
        daily_counts, cutoff, add_months(cutoff, horizon_months)
    )

    num_examples, num_churned = training.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if num_churned in (0, num_examples):
        base_rate = F.lit((num_churned + 1) / (num_examples + 2))
        return holdout.select(
            "user_id", "churned", base_rate.alias("churn_probability")
        )

    labelled = training.select(
        array_to_vector("features"), F.col("churned").cast("double")
    )
    regression = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
    model = regression.fit(labelled.toDF("features", "label"))
    # Score with a column expression to use codegen and avoid shipping the model to the tasks.
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return holdout.select("user_id", "churned", probability.alias("churn_probability"))


def _build_labelled_examples(
    daily_counts: DataFrame, as_of: date, horizon_end: date
) -> DataFrame:
    """Build features and churn labels for users who were recently active on the ``as_of`` date."""
    age_days = F.date_diff(F.lit(as_of), "day")
    is_past = age_days > 0

    def when_past(value: Column) -> Column:
        return F.when(is_past, value)

    features = [
        F.min(when_past(age_days)),
        F.max(when_past(age_days)),
        F.max(when_past(age_days)) - F.min(when_past(age_days)),
        F.sum(when_past(F.col("ratings"))),
        F.count_if(is_past),
        *(
            F.count_if(age_days.between(1, lookback_days))
            for lookback_days in RECENT_DAYS
        ),
    ]
    return (
        daily_counts.filter(F.col("day") < horizon_end)
        .groupBy("user_id")
        .agg(
            F.array(*map(F.log1p, features)).alias("features"),
            F.every(is_past).alias("churned"),
            F.max(when_past(F.col("day"))).alias("last_day"),
        )
        .filter(F.col("last_day") >= add_months(as_of, -ACTIVE_WITHIN_MONTHS))
        .drop("last_day")
    )
