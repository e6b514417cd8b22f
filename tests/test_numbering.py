"""Tests for gap-free row numbering, distributed ranking and key validation."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators import keys
from reelmart.operators.numbering import (
    number_stored_rows,
    numbered_scan,
    rank_rows,
    get_top_k_rows,
)
from reelmart.scratch import materialize
from reelmart.session import create_local_df, temporary_settings
from tests.helpers import get_physical_plan, to_sorted_tuples


@pytest.fixture
def scores(spark):
    """Return scores with many ties, skewed so that one group holds most rows."""
    rng = random.Random(4)
    rows = [(rng.choice("aaaabc"), rng.randrange(9), item) for item in range(400)]
    return create_local_df(spark, rows, "chart string, score int, item int")


@pytest.mark.parametrize("files", [1, 7])
def test_duplicate_rows_get_unique_consecutive_numbers(spark, files):
    materialized_df = materialize(
        spark.range(50, numPartitions=files).select(F.lit("x").alias("value"))
    )
    assert to_sorted_tuples(number_stored_rows(materialized_df, "n", first=11)) == [
        (n, "x") for n in range(11, 61)
    ]


def test_row_numbers_do_not_depend_on_file_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20_000, numPartitions=2).write.option(
        "parquet.block.size", 8192
    ).parquet(path)
    unsplit_rows = to_sorted_tuples(number_stored_rows(spark.read.parquet(path), "n"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert spark.read.parquet(path).rdd.getNumPartitions() > 4
        assert (
            to_sorted_tuples(number_stored_rows(spark.read.parquet(path), "n"))
            == unsplit_rows
        )
    assert [n for n, _ in unsplit_rows] == list(range(1, 20_001))


@pytest.mark.parametrize("per", [[], ["chart"]])
def test_distributed_ranks_match_window_row_number(many_partitions, scores, per):
    order_by = [F.desc("score"), "item"]
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    assert to_sorted_tuples(rank_rows(scores, order_by, per)) == to_sorted_tuples(
        scores.withColumn("place", row_number)
    )


def test_ranks_do_not_depend_on_max_records_per_file(spark):
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        assert to_sorted_tuples(rank_rows(spark.range(1, 21), ["id"])) == [
            (n, n) for n in range(1, 21)
        ]


def test_top_k_limit_is_applied_before_shuffle(scores):
    pre_shuffle_plan = get_physical_plan(
        get_top_k_rows(scores, ["item"], 3, ["chart"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "TakeOrderedAndProject" in get_physical_plan(
        get_top_k_rows(scores, ["item"], 3)
    )


@pytest.mark.parametrize(
    "extra, expected",
    [
        ([], []),
        ([63], [(63, 2)]),
        ([None], [(None, 1)]),
        ([-1, -1, 128], [(-1, 3), (128, 2)]),
    ],
)
def test_bitmap_key_check_matches_count_based_check(spark, extra, expected):
    df = create_local_df(spark, [(n,) for n in [*range(-70, 200), *extra]], "id bigint")
    assert to_sorted_tuples(keys.find_primary_key_violations(df, "id")) == expected
    assert to_sorted_tuples(keys.profile_keys(df.toDF("key"), [])) == [
        (270 + len(extra), -70, 199, not expected)
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_filtered_scan_is_numbered_without_materializing_a_copy(spark, threshold):
    filtered_df = materialize(spark.range(90, numPartitions=7)).filter(
        "id % 3 = 0 AND id > 29"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        with numbered_scan(filtered_df, "n") as numbered_df:
            row_numbers, ids = zip(*to_sorted_tuples(numbered_df))
    assert list(row_numbers) == list(range(1, 21)) and sorted(ids) == list(
        range(30, 90, 3)
    )


def test_unique_constraint_allows_nulls(spark):
    df = create_local_df(spark, [(None,), (None,), (1,), (2,), (2,)], "id bigint")
    assert to_sorted_tuples(keys.find_unique_violations(df, "id")) == [(2, 2)]
