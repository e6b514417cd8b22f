"""Tests that skew joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from reelmart.operators.skew import RepeatedJoin, RoutedJoin, join_lookup
from tests.helpers import get_physical_plan, to_sorted_tuples

NUM_ROWS = 24_000


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows share one hot key and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 4).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1000, 2).select(
        F.col("id").cast("int").alias("key"), F.col("id") * 2
    )


def largest_share_of_hot_key(joined_df):
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 4)
    )
    counts = [count for _, count in partition_counts_df.collect()]
    return max(counts) / sum(counts)


def test_small_lookup_is_broadcast_without_shuffle(rows, lookup):
    plan = get_physical_plan(join_lookup(rows, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(no_broadcast, rows, lookup, how):
    joined_df = join_lookup(rows, lookup, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        rows.join(lookup, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(
    no_broadcast, many_partitions, rows, lookup
):
    assert largest_share_of_hot_key(rows.join(lookup, "key")) == 1
    assert largest_share_of_hot_key(join_lookup(rows, lookup, "key")) <= 0.5


def test_repeated_join_shuffles_only_lookup_side(
    no_broadcast, many_partitions, rows, lookup
):
    values_df = lookup.withColumn("key", F.col("key").cast("bigint"))
    with RepeatedJoin(rows, "key") as repeated_join:
        assert to_sorted_tuples(repeated_join.join(values_df)) == to_sorted_tuples(
            rows.join(values_df, "key")
        )
        rejoined_df = repeated_join.join(values_df)
        assert (
            "Exchange"
            not in get_physical_plan(rejoined_df).partition("InMemoryTableScan")[0]
        )
        assert largest_share_of_hot_key(rejoined_df) <= 0.5


def test_routed_join_colocates_rows_for_non_skewed_partition_keys(
    spark, no_broadcast, lookup
):
    partition_key_expr = "if(id % 3 = 0, -1, id div 12) AS home"
    df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id % 1000 AS key", partition_key_expr
    )
    values_df = lookup.withColumn("key", F.col("key").cast("bigint"))
    with RoutedJoin(df, "key", "home") as routed_join:
        joined_df = routed_join.join(values_df)
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            df.join(values_df, "key")
        )
        assert (
            "Exchange"
            not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
        )
        partition_keys = [
            key
            for key, _ in set(
                to_sorted_tuples(joined_df.select("home", F.spark_partition_id()))
            )
        ]
    assert partition_keys.count(-1) > 2 and len(partition_keys) < NUM_ROWS / 12 + 20
