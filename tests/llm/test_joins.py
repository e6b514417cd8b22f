"""Test that the optimized joins return the same rows as plain joins while shuffling less data."""

import pytest
from pyspark.sql import functions as F

from reelmart.llm.joins import join_findings, with_aggregates
from reelmart.scratch import materialize
from reelmart.session import temporary_settings
from tests.helpers import get_physical_plan, to_sorted_tuples


def test_aggregates_are_exact_with_one_shuffle_and_no_hot_key_skew(spark, no_broadcast):
    skewed_df = materialize(
        spark.range(9000).selectExpr("if(id % 3 = 0, -1, id % 2500) AS key", "id")
    )
    aggregates_df = skewed_df.groupBy("key").agg(F.min("id"), F.count("*"))
    result_df = with_aggregates(skewed_df, "key", least=F.min("id"), uses=F.count("*"))
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        skewed_df.join(aggregates_df, "key")
    )
    key_partitions = result_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == -1}) > 1


def test_aggregates_on_empty_input_return_no_rows(spark):
    assert with_aggregates(spark.range(0), "id", uses=F.count("*")).count() == 0


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_documents_are_prefiltered_only_when_ids_can_be_broadcast(spark, limit, how):
    docs_df = spark.range(20).selectExpr("id AS doc_id", "string(id) AS text")
    findings_df = spark.range(15, 25).selectExpr("id AS doc_id", "array(id) AS places")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = join_findings(docs_df, findings_df, keep_others=how == "left")
        assert ("Broadcast" in get_physical_plan(joined_df)) == (limit != "-1")
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            docs_df.join(findings_df, "doc_id", how)
        )
