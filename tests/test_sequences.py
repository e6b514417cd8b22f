"""Tests for consecutive rating pairs and sessionization of user histories."""

import random
from itertools import pairwise

import pytest

from reelmart.analytics.users import rating_sessions
from reelmart.operators import skew
from reelmart.operators.sequences import get_consecutive_pairs
from tests.helpers import make_ratings_df, to_sorted_tuples


@pytest.mark.parametrize("max_rows", [1000, 150, 1], ids=["no", "one", "every"])
def test_consecutive_pairs_do_not_depend_on_hot_key_threshold(
    spark, many_partitions, monkeypatch, max_rows
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", max_rows)
    rng = random.Random(7)
    rows = [
        (rng.choice([0, 0, 1, 2]), m, 3.0, rng.randrange(200) * 21_600)
        for m in range(300)
    ]
    history = sorted(rows, key=lambda row: (row[0], row[3], row[1]))
    expected = [
        (prev[0], prev[1], curr[1])
        for prev, curr in pairwise(history)
        if prev[0] == curr[0]
    ]
    revisions = [
        (user, movie, 1.0, timestamp + 50_000)
        for user, movie, _, timestamp in rows[::5]
    ]
    ignored_rows = [*revisions, *rows[::7], (None, 1, 3.0, 0), (0, None, 3.0, 0)]
    pairs_df = get_consecutive_pairs(
        make_ratings_df(spark, rows + ignored_rows), "movie_id"
    )
    assert to_sorted_tuples(pairs_df) == sorted(expected)


def test_gap_equal_to_timeout_continues_session(spark):
    timestamps = [85_000, 86_800, 86_800, 88_600, 90_401]
    ratings_df = make_ratings_df(
        spark, [(1, None, 3.0, ts) for ts in timestamps] + [(None, 1, 3.0, 89_000)]
    )
    assert to_sorted_tuples(rating_sessions(ratings_df).drop("avg_rating")) == [
        (1, 1, 85_000, 88_600, 4),
        (1, 2, 90_401, 90_401, 1),
    ]
