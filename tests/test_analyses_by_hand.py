"""Test the analytics on small inputs against hand-computed results: ties, nulls and boundaries."""

from datetime import date
from decimal import Decimal

import pytest

from reelmart import schemas
from reelmart.analytics import (
    genres,
    monitoring,
    movies,
    quality,
    ranking_changes,
    users,
)
from reelmart.operators import snapshots
from reelmart.operators.rankings import RankingRules
from reelmart.session import create_local_df
from tests.helpers import (
    assert_same_rows,
    to_epoch_seconds,
    make_feed_df,
    make_movies_df,
    make_ratings_df,
    staged_ratings,
    to_sorted_tuples,
)

# A Sunday, the last second of January (a Tuesday), a Wednesday, and a Saturday.
JAN_1 = "2023-01-01"
JAN_END = "2023-01-31T23:59:59"
FEB_1 = "2023-02-01"
APR_1 = "2023-04-01"

RATINGS = [
    (1, 1, 4.0, JAN_1),
    (2, 2, 4.0, JAN_END),
    (1, 1, 2.0, FEB_1),
    (None, 2, 5.0, FEB_1),
    (2, 9, 1.0, APR_1),
    (3, 1, 3.0, APR_1),
    (3, None, 3.0, APR_1),
]


@pytest.fixture(scope="module")
def ratings(spark):
    return make_ratings_df(spark, RATINGS)


@pytest.fixture(scope="module")
def catalogue(spark):
    return make_movies_df(
        spark, [(1, "One (1999)", "A|B|B"), (2, "Two (2000)", "A"), (3, "New", None)]
    )


def assert_ordered_rows(result_df, expected):
    """Assert that the sorted result rows match ``expected``, converting decimals to floats."""
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in to_sorted_tuples(result_df)
    ]
    assert_same_rows(rows, expected)


def day(iso_string: str) -> date:
    return date.fromisoformat(iso_string[:10])


def test_genre_trends_count_duplicate_genre_token_twice(ratings, catalogue):
    assert_ordered_rows(
        genres.genre_trends(ratings, catalogue).filter("year_month < '2023-04'"),
        [
            ("2023-01", "A", 2, 4.0),
            ("2023-01", "B", 2, 4.0),
            ("2023-02", "A", 2, 3.5),
            ("2023-02", "B", 2, 2.0),
        ],
    )


def test_genre_weekday_cube_does_not_double_count_totals(ratings, catalogue):
    cube_df = genres.genre_weekday_cube(ratings, catalogue).filter(
        "nvl(weekday_no, 3) = 3"
    )
    assert_ordered_rows(
        cube_df,
        [
            (None, None, 5, 3, 3.6),
            (None, 3, 2, 1, 3.5),
            ("A", None, 5, 3, 3.6),
            ("A", 3, 2, 1, 3.5),
            ("B", None, 3, 2, 3.0),
            ("B", 3, 1, 1, 2.0),
        ],
    )


def test_top_movies_per_genre_breaks_ties_by_lowest_id(spark, catalogue):
    rules = RankingRules(movies=1, min_ratings=1)
    ranking_df = genres.top_movies_per_genre(
        make_ratings_df(spark, RATINGS[:2]), catalogue, rules
    )
    assert_ordered_rows(
        ranking_df, [(2023, genre, 1, 1, "One (1999)", 1, 4.0) for genre in "AB"]
    )


def test_weighted_ranking_uses_global_mean_for_unrated_movie(ratings, catalogue):
    ranking_df = movies.weighted_ranking(ratings, catalogue, prior_weight=2).drop(
        "title"
    )
    assert_ordered_rows(
        ranking_df, [(1, 3, (9 + 7.2) / 5, 3), (2, 2, (9 + 7.2) / 4, 1), (3, 0, 3.6, 2)]
    )


def test_ranking_streak_resets_after_unranked_month(ratings, catalogue):
    assert_ordered_rows(
        movies.monthly_rank_movers(ratings, catalogue, min_ratings=1),
        [
            ("2023-01", 1, 4.0, 1, None, None, 1),
            ("2023-01", 2, 4.0, 2, None, None, 1),
            ("2023-02", 1, 2.0, 2, 1, -1, 2),
            ("2023-02", 2, 5.0, 1, 2, 1, 2),
            ("2023-04", 1, 3.0, 1, None, None, 1),
        ],
    )


def test_rolling_mean_covers_30_days_including_current_day(spark):
    rows = [(1, 1, 5.0, JAN_1), (1, 1, 2.0, "2023-01-30"), (1, 1, 1.0, JAN_END)]
    assert_ordered_rows(
        movies.rating_timeline(make_ratings_df(spark, rows)).drop(
            "movie_id", "rating_date"
        ),
        [(1, 1, 5.0, 1, 5.0), (1, 2, 3.5, 2, 3.5), (1, 3, 2.67, 2, 1.5)],
    )


def test_rating_burst_thresholds_are_inclusive(spark):
    counts = {(1, 0): 9, (1, 1): 2, (1, 3): 3, (2, 1): 3, (2, 3): 3, (3, 0): 2}
    rows = [
        (1, movie, 3.0, epoch_day * 86_400)
        for (movie, epoch_day), n in counts.items()
        for _ in range(n)
    ]
    bursts_df = movies.rating_bursts(
        make_ratings_df(spark, rows), min_ratings=3, factor=3, prior_days=2
    )
    assert_ordered_rows(
        bursts_df.drop("rating_date"),
        [(1, 3, 2, 3.0, 3.0), (1, 9, 0, 3.0, None), (2, 3, 0, 3.0, None)],
    )


def test_rating_spread_uses_discrete_quartiles_and_lowest_mode(spark):
    rows = [(1, 1, value, 0) for value in (1.0, 1.0, 4.0, 4.0)] + [(1, 2, 2.5, 0)]
    assert_ordered_rows(
        movies.rating_spread(make_ratings_df(spark, rows), min_ratings=1),
        [(1, 4, 1.0, 1.0, 4.0, 1.0, 3**0.5), (2, 1, 2.5, 2.5, 2.5, 2.5, None)],
    )


def test_release_decade_starts_at_year_ending_in_zero(ratings, catalogue):
    stats_df = movies.release_decade_stats(ratings, catalogue)
    assert_ordered_rows(
        stats_df, [(2023, "1990s", 1, 3, 3.0), (2023, "2000s", 1, 2, 4.5)]
    )


def test_popularity_concentration_80_percent_threshold_is_inclusive(spark):
    rows = [(1, movie, 3.0, 0) for movie in [1] * 6 + [2] * 2 + [3, 4, None]]
    # Gini coefficient: the six pairwise differences between the rating counts sum to 16.
    expected = (1970, 4, 10, 0.6, 2, 16 / (4 * 10))
    assert_ordered_rows(
        movies.popularity_concentration(make_ratings_df(spark, rows)), [expected]
    )


def test_null_user_ids_count_toward_ratings_but_not_active_users(spark):
    engagement_df = users.user_engagement(
        make_ratings_df(spark, [*RATINGS[:4], (None, 1, 3.0, APR_1)])
    )
    assert_ordered_rows(
        engagement_df,
        [("2023-01", 2, 2, 1.0), ("2023-02", 1, 2, 2.0), ("2023-04", 0, 1, None)],
    )


def test_calendar_rollup_counts_distinct_users_per_period(ratings):
    assert_ordered_rows(
        users.calendar_rollup(ratings).filter("grain != 'month'"),
        [
            ("all", "all", 7, 4, 3, 3, 3.14),
            ("quarter", "2023-Q1", 4, 1, 2, 2, 3.75),
            ("quarter", "2023-Q2", 3, 3, 2, 2, 2.33),
            ("year", "2023", 7, 4, 3, 3, 3.14),
        ],
    )


def test_user_profiles_count_known_movies_and_their_genres(ratings, catalogue):
    assert_ordered_rows(
        users.user_profiles(ratings, catalogue),
        [
            (1, 2, 1, 2, to_epoch_seconds(JAN_1), to_epoch_seconds(FEB_1), 3.0, "B"),
            (2, 2, 2, 2, to_epoch_seconds(JAN_END), to_epoch_seconds(APR_1), 2.5, "A"),
            (3, 2, 1, 1, to_epoch_seconds(APR_1), to_epoch_seconds(APR_1), 3.0, "B"),
        ],
    )


def test_cohort_retention_and_user_lifecycle_handle_empty_month(ratings):
    assert_ordered_rows(
        users.cohort_retention(ratings),
        [
            ("2023-01", 0, 2, 2, 1.0),
            ("2023-01", 1, 1, 2, 0.5),
            ("2023-01", 3, 1, 2, 0.5),
            ("2023-04", 0, 1, 1, 1.0),
        ],
    )
    assert_ordered_rows(
        users.user_lifecycle(ratings),
        [
            ("2023-01", 2, 2, 0, 0, 0),
            ("2023-02", 1, 0, 1, 0, 1),
            ("2023-03", 0, 0, 0, 0, 1),
            ("2023-04", 2, 1, 0, 1, 0),
        ],
    )


def test_rolling_active_users_expire_at_window_boundary(spark):
    rows = [
        (user, 1, 3.0, epoch_day * 86_400)
        for user, epoch_day in [(1, 0), (1, 1), (2, 0), (3, 4), (None, 2)]
    ]
    counts = to_sorted_tuples(
        users.rolling_active_users(make_ratings_df(spark, rows), spans=(1, 3))
    )
    assert [row[1:] for row in counts] == [(2, 2), (1, 2), (0, 2), (0, 1), (1, 1)]


def test_rating_with_same_timestamp_is_not_a_revision(spark):
    revisions_df = users.rating_revisions(
        make_ratings_df(spark, [*RATINGS, (3, 1, 5.0, APR_1)])
    )
    assert_ordered_rows(revisions_df, [("2023-02", 1, 0, 1, -2.0)])


def test_exact_duplicates_are_distinguished_from_conflicts(spark):
    rows = [(1, 1, 3.0, 5)] * 2 + [(2, 1, value, 5) for value in (-9.9, 9.9, None)]
    staged_df = staged_ratings(spark, rows + [(None, 1, 3.0, 5)] * 2)
    assert_ordered_rows(
        quality.find_duplicate_ratings(staged_df),
        [(1, 1, 5, 2, 1, 3.0, 3.0), (2, 1, 5, 3, 2, -9.9, 9.9)],
    )


def test_staged_ratings_are_classified_by_first_matching_rule(spark):
    rows = [
        (1, None, None, None),
        (1, None, 5.1, 0),
        (1, None, 5.0, None),
        (None, None, 0.5, 0),
    ]
    staged_df = staged_ratings(
        spark, rows + [(1, movie, 3.0, 0) for movie in (1, 2, 3)]
    )
    movies_df = make_movies_df(
        spark, [(1, "a", None), (1, None, None), (2, None, None)]
    )
    assert_ordered_rows(
        quality.reconcile_layers(staged_df, movies_df),
        [
            ("1970-01", "null_movie", 1, 1),
            ("1970-01", "out_of_range", 1, 0),
            ("1970-01", "reportable", 1, 0),
            ("1970-01", "unknown_movie", 2, 0),
            ("unknown", "null_rating", 1, 0),
            ("unknown", "null_time", 1, 0),
        ],
    )
    ratings_df = make_ratings_df(
        spark, [(1, 1, 3.0, 0), (None, 2, 3.0, 7), (1, 3, 3.0, 8), (1, 3, 3.0, 9)]
    )
    expected_orphans = [(2, "untitled", 1, 0, 7, 7), (3, "unlisted", 2, 1, 8, 9)]
    assert_ordered_rows(quality.orphan_ratings(ratings_df, movies_df), expected_orphans)


def test_profile_columns_uses_length_for_string_min_and_max(spark):
    movies_df = make_movies_df(
        spark, [(5, "", None), (5, "été", None), (None, "ab", None)]
    )
    assert_ordered_rows(
        quality.profile_columns("t", movies_df).drop("table_name"),
        [
            ("genres", 3, 3, 0, None, None),
            ("movie_id", 3, 1, 1, 5, 5),
            ("title", 3, 0, 3, 0, 3),
        ],
    )


def test_title_and_genre_matching_ignores_case_and_extra_whitespace(spark, ratings):
    movies_df = make_movies_df(
        spark, [(1, "An  End", "Noir|"), (3, "an end", "Noir"), (2, "End", " noir")]
    )
    assert_ordered_rows(
        quality.duplicate_titles(ratings, movies_df).drop("title"),
        [(1, 1, 2, 3), (3, 1, 2, 0)],
    )
    variants_df = quality.genre_label_variants(ratings, movies_df)
    assert_ordered_rows(variants_df, [("", None, 1, 3), (" noir", "Noir", 1, 2)])


def test_lateness_thresholds_are_exclusive(spark):
    on_time_event = (1, 1, 1, 3.0, "2023-01-31T22:59:59", JAN_END)
    cross_month_event = (2, 1, 1, 3.0, JAN_END, FEB_1)
    invalid_time_events = [
        (3, 1, 1, 3.0, None, FEB_1),
        (4, 1, 1, 3.0, to_epoch_seconds(FEB_1) + 1, FEB_1),
    ]
    feed_df = make_feed_df(
        spark,
        [on_time_event, cross_month_event, cross_month_event, *invalid_time_events],
    )
    assert_ordered_rows(
        quality.feed_lateness(feed_df),
        [(day(JAN_END), 1, 0, 0, 0, 0, 0, 3600), (day(FEB_1), 3, 1, 1, 1, 0, 1, 1)],
    )
    completeness_df = quality.month_completeness(feed_df, grace_days=(0, 1))
    assert_ordered_rows(
        completeness_df, [("2023-01", 2, 0.5, 1.0), ("2023-02", 1, 1.0, 1.0)]
    )


def test_monthly_digest_growth_is_null_after_empty_month(ratings, catalogue):
    assert_ordered_rows(
        monitoring.monthly_digest(ratings, catalogue),
        [
            ("2023-01", 2, None, 2, 2, 4.0, None, "A"),
            ("2023-02", 2, 0.0, 1, 0, 3.5, None, "A"),
            ("2023-04", 3, None, 2, 1, 2.33, None, "B"),
        ],
    )


def test_volume_anomalies_flag_missing_and_more_than_doubled_loads(spark):
    daily_counts = [40] * 7 + [0, 80, 81, 40]
    rows = [
        (1, 1, 3.0, epoch_day * 86_400)
        for epoch_day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    anomalies_df = monitoring.volume_anomalies(make_ratings_df(spark, rows))
    assert_ordered_rows(
        anomalies_df,
        [(date(1970, 1, 8), 0, 40.0, "drop"), (date(1970, 1, 10), 81, 40.0, "spike")],
    )


def test_rating_drift_is_total_variation_distance(spark):
    drift_df = monitoring.rating_drift(
        make_ratings_df(spark, [*RATINGS, (1, 1, 4.0, FEB_1)]), months=1
    )
    assert_ordered_rows(
        drift_df,
        [("2023-01", 2, 0, None), ("2023-02", 3, 2, 2 / 3), ("2023-04", 3, 0, None)],
    )


def test_ranking_changes_reflect_late_ratings_and_deduplication(spark):
    movies_df = make_movies_df(spark, [(1, "a", None), (2, "b", None)])
    ratings_df = make_ratings_df(
        spark, [(1, 1, 4.0, JAN_1)] * 5 + [(n, 2, 4.0, JAN_1) for n in range(5)]
    )

    def select_top_report(changes_df):
        return changes_df.filter("report LIKE 'top%'").drop(
            "year_month", "report", "name"
        )

    late_df = make_ratings_df(spark, [(9, 2, 4.5, JAN_END)])
    late_changes_df = ranking_changes.effect_of_late_ratings(
        ratings_df, late_df, movies_df
    )
    assert_ordered_rows(
        select_top_report(late_changes_df), [(1, 1, 2, "moved"), (2, 2, 1, "moved")]
    )
    dedup_changes_df = ranking_changes.effect_of_one_vote_per_user(
        ratings_df, movies_df
    )
    assert_ordered_rows(
        select_top_report(dedup_changes_df), [(1, 1, None, "left"), (2, 2, 1, "moved")]
    )


def test_snapshots_are_cleaned_before_diff_and_apply_from_snapshot_date(spark, ratings):
    old_date, new_date = date(2023, 1, 15), day(FEB_1)
    rows = [
        (1, "a", "Old", old_date),
        (2, "b", None, old_date),
        (3, "c", "", old_date),
        (4, "d", "", old_date),
    ]
    rows += [
        (1, "a", "New", new_date),
        (2, "b", "", new_date),
        (3, " c ", "", new_date),
    ]
    snapshots_df = create_local_df(
        spark, [*rows, (4, None, "", new_date)], schemas.MOVIE_SNAPSHOTS
    )
    changes_df = snapshots.diff_snapshots(snapshots_df).select(
        "movie_id", "change_type"
    )
    assert_ordered_rows(changes_df, [(1, "changed"), (2, "changed"), (4, "removed")])
    counts_df = snapshots.count_genre_ratings_as_of(ratings, snapshots_df)
    assert_ordered_rows(
        counts_df, [("2023-01", "Old", 1), ("2023-02", "New", 1), ("2023-04", "New", 1)]
    )
