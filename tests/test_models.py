"""Tests that models outperform simple baselines on held-out ratings without data leakage."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelmart.analytics.affinity import get_user_movie_pairs
from reelmart.models.anomalies import score_suspicious_raters
from reelmart.models.churn import predict_churn
from reelmart.models.forecast import forecast_genre_volume
from reelmart.models.genre_inference import infer_genres
from reelmart.models.rating_bias import predict_ratings
from reelmart.models.recommender import recommend_movies
from reelmart.models.segments import cluster_users_by_taste
from reelmart.operators.graphs import detect_audience_communities
from reelmart.queries import discovery, learning
from reelmart.queries.defaults import TRAINING_CUTOFF
from reelmart.queries.sql import shared as s
from reelmart.windows import before
from tests.helpers import (
    assert_same_rows,
    make_movies_df,
    random_baskets,
    ratings_from_baskets,
    make_ratings_df,
    to_sorted_tuples,
)

USER_MOVIE_KEY = ["user_id", "movie_id"]


@pytest.fixture(scope="module")
def split(medium_sql):
    """Split the sample ratings into train (before the cutoff) and test (on or after it) sets."""
    ratings_pdf = medium_sql.execute(
        f"""WITH {s.RATINGS_WITH_IDS_CTE} SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating,
                                  day < DATE '{TRAINING_CUTOFF}' AS is_past FROM known"""
    ).df()
    return ratings_pdf[ratings_pdf.is_past], ratings_pdf[~ratings_pdf.is_past]


@pytest.fixture(scope="module")
def labels(medium_sql):
    query = f"WITH {s.MOVIES_CTE} SELECT movie_id, {s.EXPLODED_DISTINCT_GENRE} AS genre FROM films"
    return medium_sql.execute(query).df()


def test_predicted_ratings_outperform_movie_mean_baseline(spark, medium_dir, split):
    train_pdf, test_pdf = split
    result = (
        learning.predict_ratings(spark, medium_dir)
        .toPandas()
        .sort_values(USER_MOVIE_KEY)
    )
    assert np.allclose(result.actual, test_pdf.groupby(USER_MOVIE_KEY).rating.mean())
    assert result.predicted.between(0.5, 5.0).all()
    movie_means = train_pdf.groupby("movie_id").rating.mean()
    baseline = result.movie_id.map(movie_means).fillna(train_pdf.rating.mean())
    errors = [
        np.linalg.norm(y_pred - result.actual)
        for y_pred in (result.predicted, baseline)
    ]
    assert errors[0] < 0.98 * errors[1]


def test_predictions_ignore_post_cutoff_ratings_and_handle_cold_start(spark):
    train_rows = [(1, 1, 5.0, 0), (2, 2, 1.0, 0), (None, 1, 0.5, 0)]

    def get_predictions(held_out_rating):
        test_rows = [(user, user, held_out_rating, "2024-01-01") for user in (1, 2, 3)]
        rows = to_sorted_tuples(
            predict_ratings(
                make_ratings_df(spark, train_rows + test_rows), TRAINING_CUTOFF, 1
            )
        )
        return [predicted for *_, predicted in rows]

    high_pred, low_pred, cold_start_pred = get_predictions(0.5)
    assert low_pred < cold_start_pred == 3.0 < high_pred
    assert get_predictions(5.0) == [high_pred, low_pred, cold_start_pred]


def test_recommendations_are_personalized_and_outperform_popularity_baseline(
    spark, medium_dir, split
):
    train_pdf, _ = split
    result = (
        learning.recommend_movies(spark, medium_dir).toPandas().sort_values("place")
    )
    seen, held_out = (
        pdf.groupby("user_id").movie_id.agg(set).to_dict() for pdf in split
    )
    recommended = result.groupby("user_id").movie_id.agg(set).to_dict()
    assert recommended.keys() == seen.keys()
    assert all(
        len(movies) == 10 and not movies & seen[user]
        for user, movies in recommended.items()
    )
    assert result.groupby("user_id").score.is_monotonic_decreasing.all()

    popular_movies = (
        train_pdf.groupby("movie_id")
        .user_id.nunique()
        .sort_values(ascending=False)
        .index.tolist()
    )
    baseline = {
        user: set([m for m in popular_movies if m not in seen[user]][:10])
        for user in seen
    }

    def count_hits(movies_by_user):
        return sum(
            bool(movies_by_user[user] & held_out[user])
            for user in held_out.keys() & seen.keys()
        )

    assert count_hits(recommended) > count_hits(baseline)
    assert sum(recommended[user] == baseline[user] for user in seen) < len(seen) / 2


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(15)
    baskets = {
        user: {movie + 40 * rng.choice([user % 3] * 4 + [0, 1, 2]) for movie in movies}
        for user, movies in random_baskets(15, users=200, movies=40, most=25).items()
    }
    ratings_df = ratings_from_baskets(spark, baskets)
    movies = to_sorted_tuples(
        detect_audience_communities(get_user_movie_pairs(ratings_df))
    )
    community_by_movie = {movie: community for movie, community, _ in movies}
    community_counts = Counter(
        community_by_movie[movie] for seen in baskets.values() for movie in seen
    )

    expected = []
    for user, seen in baskets.items():
        user_counts = Counter(community_by_movie[movie] for movie in seen)
        weights = {
            c: user_counts[c] / count + 1 / community_counts.total()
            for c, count in community_counts.items()
        }
        candidates = [
            (m, weights[c] / (len(seen) + 1) * n) for m, c, n in movies if m not in seen
        ]
        top_k = sorted(candidates, key=lambda candidate: (-candidate[1], candidate[0]))[
            :5
        ]
        expected += [
            (user, rank, *candidate) for rank, candidate in enumerate(top_k, 1)
        ]
    assert_same_rows(to_sorted_tuples(recommend_movies(ratings_df, k=5)), expected)


def test_recommendations_are_limited_to_available_candidates(spark):
    baskets = {1: range(13), 2: range(11), 3: [0], 4: [50]}
    result_df = recommend_movies(ratings_from_baskets(spark, baskets))
    user_recs_df = result_df.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id"))
    )
    (_, user1_recs), (_, user2_recs), (_, user3_recs), (_, user4_recs) = (
        to_sorted_tuples(user_recs_df)
    )
    assert (user1_recs, user2_recs, len(user3_recs), user4_recs) == (
        [50],
        [11, 12, 50],
        10,
        list(range(10)),
    )


def test_segments_explain_most_genre_preference_variance(
    spark, medium_dir, split, labels
):
    ratings_pdf = pd.concat(split)
    ratings_pdf = ratings_pdf[ratings_pdf.movie_id.isin(labels.movie_id)]
    ratings_pdf = ratings_pdf[
        ratings_pdf.groupby("user_id").rating.transform("size") >= 10
    ]
    counts = (
        ratings_pdf.merge(labels)
        .groupby(["user_id", "genre"])
        .size()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    users, segments = np.array(
        to_sorted_tuples(learning.user_taste_segments(spark, medium_dir))
    ).T
    assert users.tolist() == counts.index.tolist() and set(segments) == set(range(8))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.95
    within_cluster_sse = ((profiles - centroids[segments]) ** 2).sum()
    assert within_cluster_sse < 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("ratings, expected", [(9, []), (10, [(1, 0)])])
def test_segmentation_handles_zero_or_one_eligible_user(spark, ratings, expected):
    movies_df = make_movies_df(spark, [(1, "a", "X|X|"), (2, "b", "")])
    rows = [(1, 1, 3.0, 0)] * ratings + [(1, 2, 3.0, 0)] + [(None, 1, 3.0, 0)] * 10
    assert (
        to_sorted_tuples(
            cluster_users_by_taste(make_ratings_df(spark, rows), movies_df)
        )
        == expected
    )


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark):
    movies_df = make_movies_df(spark, [(0, "a", "X"), (1, "b", "Y")])
    ratings_df = make_ratings_df(
        spark, [(user, user % 2, 3.0, 0) for user in range(3)] * 10
    )
    (_, first), (_, second), (_, third) = to_sorted_tuples(
        cluster_users_by_taste(ratings_df, movies_df)
    )
    assert first == third != second


def test_churn_model_has_high_auc_and_is_calibrated(spark, medium_dir):
    result = learning.predict_user_churn(spark, medium_dir).toPandas()
    churned = result.churned
    probability = result.churn_probability
    mean_rank = probability.rank()[churned].mean()
    roc_auc = (mean_rank - (churned.sum() + 1) / 2) / sum(~churned)
    assert probability.between(0, 1).all() and roc_auc > 0.8
    assert abs(probability.mean() - churned.mean()) < 0.05


def test_churn_probabilities_ignore_post_cutoff_ratings(odd):
    def get_probabilities(ratings_df):
        return to_sorted_tuples(
            predict_churn(ratings_df, TRAINING_CUTOFF).drop("churned")
        )

    train_df = odd.ratings().where(before("rating_time", TRAINING_CUTOFF))
    assert_same_rows(get_probabilities(odd.ratings()), get_probabilities(train_df))


def test_churn_probability_is_half_without_training_data(spark):
    times = {
        1: ["2023-12-31", "2024-03-31"],
        2: ["2023-12-31", "2024-04-01"],
        3: ["2024-01-01"],
    }
    ratings_df = make_ratings_df(
        spark, [(user, None, 3.0, t) for user in times for t in times[user]]
    )
    assert to_sorted_tuples(predict_churn(ratings_df, TRAINING_CUTOFF)) == [
        (1, False, 0.5),
        (2, True, 0.5),
    ]


def test_inferred_genres_outperform_majority_class_baseline(spark, medium_dir, labels):
    result = learning.infer_movie_genres(spark, medium_dir).toPandas()
    valid_labels = labels[~labels.genre.isin(["", "(unclassified)"])]
    assert (result.has_labels == result.movie_id.isin(valid_labels.movie_id)).all()
    assert result.suggested_genre.isin(valid_labels.genre).all()
    labeled_pdf = result.merge(valid_labels)
    assert (
        labeled_pdf.suggested_genre == labeled_pdf.genre
    ).sum() > 2 * labeled_pdf.genre.value_counts().max()


@pytest.mark.parametrize("own_labels", ["B|Own", None])
def test_genre_inference_does_not_leak_target_labels(spark, own_labels):
    baskets = {1: [1, 2], 2: [1, 2], 3: [3], 4: [3], 5: [3], 6: [4], 7: [4]}
    genres = {1: own_labels, 2: "A", 3: "B", 4: own_labels}
    movies_df = make_movies_df(spark, [(movie, "", genres[movie]) for movie in genres])
    rows = to_sorted_tuples(
        infer_genres(ratings_from_baskets(spark, baskets), movies_df, min_users=2)
    )
    assert rows[0] == (1, bool(own_labels), "A")
    assert rows[3] == (4, bool(own_labels), "B")


def test_forecast_error_is_within_tolerance(spark, medium_dir):
    result = learning.forecast_genre_volume(spark, medium_dir).toPandas()
    assert (result.groupby("genre").size() == 3).all() and (result.forecast >= 0).all()
    assert (result.forecast - result.actual).abs().sum() < 0.2 * result.actual.sum()


def test_forecast_extrapolates_constant_rate_and_ignores_post_cutoff_ratings(spark):
    movies_df = make_movies_df(spark, [(1, "a", "Old"), (2, "b", "New")])
    train_rows = [(1, 1, 3.0, day * 86_400) for day in range(90)]
    test_rows = [(1, movie, 3.0, "1970-04-01") for movie in (1, 1, 2)]
    forecast_df = forecast_genre_volume(
        make_ratings_df(spark, train_rows + test_rows), movies_df, date(1970, 4, 1), 2
    )
    assert_same_rows(
        to_sorted_tuples(forecast_df),
        [("Old", "1970-04", 2, 30.0), ("Old", "1970-05", 0, 31.0)],
    )


def test_forecast_learns_yearly_seasonality(spark):
    days = pd.date_range("2015-01-01", "2022-11-30")
    rows = [
        (1, 1, 3.0, str(day))
        for day in days
        for _ in range(3 if day.month == 12 else 1)
    ]
    movies_df = make_movies_df(spark, [(1, "a", "Festive")])
    forecast_df = forecast_genre_volume(
        make_ratings_df(spark, rows), movies_df, date(2022, 12, 1), 2
    )
    assert [row[-1] for row in to_sorted_tuples(forecast_df)] == pytest.approx(
        [93, 31], rel=0.15
    )


def test_lockstep_accounts_have_high_individual_anomaly_scores(spark, medium_dir):
    scores = (
        learning.score_suspicious_raters(spark, medium_dir)
        .toPandas()
        .set_index("user_id")
    )
    lockstep_accounts = (
        discovery.lockstep_account_groups(spark, medium_dir)
        .where("group_size > 2")
        .toPandas()
    )
    percentiles = scores.score.rank(pct=True)[lockstep_accounts.user_id]
    assert len(lockstep_accounts) > 20 and (percentiles > 0.98).mean() > 0.9


def test_injected_bots_have_highest_anomaly_scores(spark, odd):
    movie_ids = [row.movie_id for row in odd.movies().orderBy("movie_id").take(60)]
    # Two synthetic bots: one rates 60 movies in a minute, the other always gives 0.5 stars.
    burst_rows = [
        (-10, movie, 3.0 + n % 3 / 2, 1_680_000_000 + n)
        for n, movie in enumerate(movie_ids)
    ]
    low_rating_rows = [
        (-11, movie, 0.5, 1_680_000_000 + n * 9000) for n, movie in enumerate(movie_ids)
    ]
    scores_df = score_suspicious_raters(
        odd.ratings().unionByName(make_ratings_df(spark, burst_rows + low_rating_rows))
    )
    top_anomalies = scores_df.orderBy(F.desc("score")).take(2)
    signals = {row.user_id: row.main_signal for row in top_anomalies}
    assert signals.keys() == {-10, -11} and signals[-10] == "peak_per_minute"
