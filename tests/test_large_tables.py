"""Test that task counts scale with input size and that jobs shuffle only the rows they need."""

from functools import partial
from uuid import uuid4

import pytest

from reelmart import session
from reelmart.analytics import (
    affinity,
    genres,
    quality,
    ranking_changes,
    sketches,
    users,
)
from reelmart.models import recommender, segments
from reelmart.operators import graphs, matching, skew
from tests.helpers import (
    assert_same_rows,
    make_movies_df,
    get_physical_plan,
    random_baskets,
    make_ratings_df,
    to_sorted_tuples,
)

TASKS = 11


@pytest.fixture(scope="module")
def ratings(spark):
    baskets = random_baskets(3, users=40, movies=50, most=20)
    rows = [
        (user, movie, 4.5, 60 * movie)
        for user, basket in baskets.items()
        for movie in basket
    ]
    revisions = [(user, movie, 1.0 + movie % 4, 9000) for user, movie, *_ in rows[::4]]
    return make_ratings_df(spark, rows + revisions)


@pytest.fixture(scope="module")
def movies(spark):
    rows = [
        (movie, f"Film {movie}", f"G{movie % 3}|G{movie % 5}") for movie in range(50)
    ]
    return make_movies_df(spark, rows)


def assert_tasks_scale_with_rows(monkeypatch, ratings_df, job, fan_out=1):
    """Assert that lowering ``ROWS_PER_TASK`` scales a stage to ``TASKS`` tasks with the same output."""
    sc = ratings_df.sparkSession.sparkContext
    job_group_id = uuid4().hex
    expected = to_sorted_tuples(job(ratings_df))
    tracker = sc.statusTracker()
    monkeypatch.setattr(
        session, "ROWS_PER_TASK", ratings_df.count() * fan_out / (TASKS - 0.5)
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert_same_rows(to_sorted_tuples(job(ratings_df)), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_infos = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert expected and TASKS in {stage.numTasks for stage in stages if stage}
    assert session.get_shuffle_partitions(ratings_df.sparkSession) == 8


def spy_on_results(monkeypatch, module, func_name) -> list:
    results = []
    original_func = getattr(module, func_name)

    def spy(*args):
        results.append(original_func(*args))
        return results[-1]

    monkeypatch.setattr(module, func_name, spy)
    return results


def test_also_liked_does_not_shuffle_exploded_votes(request, monkeypatch, ratings):
    job = partial(affinity.also_liked, ratings, min_users=2)
    expected = to_sorted_tuples(job())
    request.getfixturevalue("no_broadcast")
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 10)
    recommendation_dfs = spy_on_results(monkeypatch, affinity, "best_unseen")
    assert to_sorted_tuples(job()) == expected != []
    non_skewed_df, _ = recommendation_dfs
    assert (
        "Exchange"
        not in get_physical_plan(non_skewed_df).partition("Generate posexplode")[0]
    )


def test_influence_rank_tasks_scale_with_rows(monkeypatch, many_partitions, ratings):
    assert_tasks_scale_with_rows(
        monkeypatch, ratings, partial(affinity.influence_rank, iterations=1)
    )


def test_next_movie_transitions_tasks_scale_with_rows(
    monkeypatch, many_partitions, ratings
):
    assert_tasks_scale_with_rows(monkeypatch, ratings, affinity.next_movie_transitions)


def test_rating_gap_quantiles_tasks_scale_with_rows(
    monkeypatch, many_partitions, ratings
):
    assert_tasks_scale_with_rows(monkeypatch, ratings, sketches.rating_gap_quantiles)


def test_candidate_generation_joins_rankings_by_page(spark, no_broadcast):
    rankings_df = spark.range(1, 100).selectExpr(
        "'a' AS community", "id AS place", "id AS movie_id", "100 - id AS degree"
    )
    seen_counts = [1, 22, 23, 60, 95]
    schema = "user_id bigint, community string, seen bigint, weight double"
    preferences_df = session.create_local_df(
        spark, [(count, "a", count, 1.0) for count in seen_counts], schema
    )
    candidates_df = recommender._generate_candidates(preferences_df, rankings_df, k=10)
    expected = [
        (user, rank, 100 - rank)
        for user in seen_counts
        for rank in range(1, min(user + 11, 100))
    ]
    assert to_sorted_tuples(candidates_df) == expected
    assert "Generate inline" in get_physical_plan(candidates_df).partition("Join")[0]


def test_genre_weekday_cube_tasks_scale_with_rows(
    monkeypatch, many_partitions, ratings, movies
):
    job = partial(genres.genre_weekday_cube, movies=movies)
    assert_tasks_scale_with_rows(monkeypatch, ratings, job, fan_out=2)


def test_most_singletons_are_filtered_before_bucket_size_join(
    spark, monkeypatch, no_broadcast
):
    entries_df = spark.range(5000).selectExpr(
        "id AS user_id", "if(id < 200, id div 2, id) AS bucket"
    )
    prefilter_results = spy_on_results(monkeypatch, matching, "sift")
    non_singleton_df = matching.drop_singleton_buckets(entries_df, ["bucket"])
    assert to_sorted_tuples(non_singleton_df) == [
        (user // 2, user, 2) for user in range(200)
    ]
    ((join_input_df, _),) = prefilter_results
    assert join_input_df.count() < 600


def test_rating_revisions_tasks_scale_with_rows(monkeypatch, many_partitions, ratings):
    assert_tasks_scale_with_rows(monkeypatch, ratings, users.rating_revisions)


def test_community_assignment_uses_one_shuffle_for_non_skewed_nodes(
    monkeypatch, ratings
):
    assignment_dfs = spy_on_results(monkeypatch, graphs, "_best_communities")
    expected = to_sorted_tuples(affinity.taste_communities(ratings))
    assert (
        get_physical_plan(assignment_dfs[0]).partition("Join")[0].count("Exchange") == 1
    )
    monkeypatch.setattr(graphs, "MAX_ROWS_PER_KEY", 8)
    assert to_sorted_tuples(affinity.taste_communities(ratings)) == expected


def test_profile_columns_tasks_scale_with_rows(monkeypatch, many_partitions, ratings):
    job = partial(quality.profile_columns, "ratings")
    assert_tasks_scale_with_rows(monkeypatch, ratings.drop("rating_time"), job)


def test_genre_profiles_tasks_scale_with_rows(
    monkeypatch, many_partitions, ratings, movies
):
    def explode_genre_profiles(ratings_df):
        return segments.genre_profiles(ratings_df, movies).selectExpr(
            "user_id", "posexplode(profile)"
        )

    assert_tasks_scale_with_rows(
        monkeypatch, ratings, explode_genre_profiles, fan_out=2
    )


def test_one_vote_per_user_tasks_scale_with_rows(
    monkeypatch, many_partitions, ratings, movies
):
    job = partial(ranking_changes.effect_of_one_vote_per_user, movies=movies)
    assert_tasks_scale_with_rows(monkeypatch, ratings, job)
