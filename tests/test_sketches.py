"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelmart.analytics import sketches
from reelmart.queries import estimates
from reelmart.queries.sql import shared as s
from tests.helpers import make_movies_df, to_sorted_tuples

GENRE_USERS_SQL = f"""
    WITH {s.RATINGS_WITH_IDS_CTE}, {s.MOVIES_CTE}
    SELECT user_id, year_month, {s.EXPLODED_DISTINCT_GENRE} AS genre
    FROM known JOIN films USING (movie_id)"""


def test_genre_audience_by_period(spark, odd_dir, odd_sql):
    period_expr = "unnest([year_month, year_month[1:4], 'all']) AS period"
    exact_counts = odd_sql.execute(
        f"""SELECT genre, period, count(DISTINCT user_id)
            FROM (SELECT *, {period_expr} FROM ({GENRE_USERS_SQL})) GROUP BY ALL"""
    ).fetchall()
    assert to_sorted_tuples(estimates.approx_genre_audience(spark, odd_dir)) == [
        (genre, period, pytest.approx(user_count, rel=0.05, abs=2))
        for genre, period, user_count in sorted(exact_counts)
    ]


def test_audience_overlap_for_all_genre_pairs(spark, odd_dir, odd_sql):
    result = odd_sql.execute(
        f"SELECT genre, list(user_id) FROM ({GENRE_USERS_SQL}) GROUP BY genre"
    )
    users_by_genre = {genre: set(ids) for genre, ids in result.fetchall()}
    # A sketch is exact while the distinct user count is within its capacity.
    assert to_sorted_tuples(estimates.approx_audience_overlap(spark, odd_dir)) == [
        (
            a,
            b,
            len(users_by_genre[a] | users_by_genre[b]),
            len(users_by_genre[a] & users_by_genre[b]),
        )
        for a, b in combinations(sorted(users_by_genre), 2)
    ]


def test_audience_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    """Users 0 to 199,999 rate genre A, and users 150,000 to 349,999 rate genre B."""
    ratings_df = spark.range(400_000).selectExpr(
        "id div 200000 AS movie_id",
        "id - id div 200000 * 50000 AS user_id",
        "timestamp_seconds(id % 3 * 2700000) AS rating_time",
    )
    movies_df = make_movies_df(spark, [(0, "a", "A"), (1, "b", "B|B")])
    sketches_df = sketches.genre_audience_sketches(ratings_df, movies_df)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000
    all_time_df = sketches.genre_audience(sketches_df).filter(F.col("period") == "all")
    assert to_sorted_tuples(all_time_df) == [
        (genre, "all", pytest.approx(200_000, rel=0.03)) for genre in "AB"
    ]
    assert to_sorted_tuples(sketches.audience_overlap(ratings_df, movies_df)) == [
        (
            "A",
            "B",
            pytest.approx(350_000, rel=0.03),
            pytest.approx(50_000, abs=0.03 * 350_000),
        )
    ]


def test_gap_quantiles_are_within_rank_error_bounds(spark, odd_dir, odd_sql):
    result = odd_sql.execute(f"""WITH {s.CLEAN_RATINGS_CTE}
            SELECT year(day), list(gap ORDER BY gap)
            FROM (SELECT day, rating_timestamp - lag(rating_timestamp)
                                  OVER (PARTITION BY user_id ORDER BY rating_timestamp) AS gap
                  FROM (SELECT DISTINCT user_id, rating_timestamp, day FROM clean)
                  WHERE user_id IS NOT NULL)
            WHERE gap IS NOT NULL GROUP BY ALL""")
    gaps_by_year = dict(result.fetchall())
    rows = to_sorted_tuples(estimates.approx_rating_gap_quantiles(spark, odd_dir))
    assert [row[:2] for row in rows] == [
        (y, p) for y in sorted(gaps_by_year) for p in (25, 50, 75, 90, 99)
    ]
    for year, percentile, count, gap in rows:
        assert count == len(gaps_by_year[year]) and gap in gaps_by_year[year]
        assert bisect_left(gaps_by_year[year], gap) <= (percentile + 0.5) / 100 * count
        assert bisect_right(gaps_by_year[year], gap) >= (percentile - 0.5) / 100 * count


def test_heavy_hitters_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    counts = {-1: 100_000, -2: 1500, -3: 1199}
    movie_ids_df = spark.range(300_000 - sum(counts.values())).toDF("movie_id")
    for movie, count in {**counts, None: 9000}.items():
        movie_ids_df = movie_ids_df.union(spark.range(count).select(F.lit(movie)))
    ratings_df = movie_ids_df.withColumn("rating_time", F.timestamp_seconds(F.lit(0)))
    assert to_sorted_tuples(sketches.most_rated_movies(ratings_df)) == [
        (1970, movie, pytest.approx(counts[movie], abs=300), 300_000)
        for movie in (-2, -1)
    ]
