"""Tests for atomic table commits and idempotent loads."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmart.session import create_local_df
from reelmart.sources.load_folders import LoadPartitionedTable
from reelmart.sources.tables import Load, Table
from tests.helpers import get_physical_plan, to_sorted_tuples


def pairs(spark, rows):
    return create_local_df(spark, list(rows), "key string, value int")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_table_can_be_overwritten_from_its_own_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] {1}"))
    previous_df = table.replace(pairs(spark, [("a", 1)]))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert to_sorted_tuples(table.read()) == [("a", 2)]
    assert to_sorted_tuples(previous_df) == [("a", 1)]
    assert len(table.unused_paths()) == 1


def test_uncommitted_and_failed_writes_are_not_visible(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.draft(spark.range(5))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for load in (
        Load("june/1"),
        Load("feed", 0),
        Load("feed", 1),
        Load("june/1"),
        Load("feed", 0),
    ):
        table.append(spark.range(1), load)
    assert to_sorted_tuples(table.read(with_load_name=True)) == [
        (0, "feed"),
        (0, "feed"),
        (0, "june/1"),
    ]
    table.compact()
    table.append(spark.range(1), Load("june/1"))
    assert table.read().count() == 3


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.replace(pairs(spark, [("01", 1), ("02", 2), ("03", 3)]))
    unchanged_files = [path for path in table.read().inputFiles() if "key=01" in path]
    table.replace_partitions(
        pairs(spark, [("02", 20), ("04", 4)]), ["02", "03", "04"], Load("x")
    )
    assert to_sorted_tuples(table.read()) == [("01", 1), ("02", 20), ("04", 4)]
    assert set(unchanged_files) < set(table.read().inputFiles())
    assert [path[-6:] for path in table.unused_paths()] == ["key=02", "key=03"]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.replace(pairs(spark, []))
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.read().count() == 0


def test_reader_sees_latest_version_from_another_writer(spark, tmp_path):
    reader = Table(spark, str(tmp_path))
    writer = Table(spark, str(tmp_path))
    assert not reader.exists()
    for row_counts in ([1], [2, 3]):
        for row_count in row_counts:
            writer.replace(spark.range(row_count))
        assert reader.read().count() == row_counts[-1]


def test_committing_existing_version_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(table.version())


def test_staged_write_is_rejected_after_concurrent_commit(spark, tmp_path):
    slow_writer = Table(spark, str(tmp_path))
    fast_writer = Table(spark, str(tmp_path))
    staged_write = slow_writer.draft(spark.range(3), Load("june"))
    fast_writer.append(spark.range(3), Load("june"))
    with pytest.raises(FileExistsError):
        staged_write.append()
    assert slow_writer.read().count() == 3


def test_read_partitions_lists_only_requested_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.replace(pairs(spark, [("a:1", 1), ("b", 2)]))
    assert table.partitions() == table.partitions_in(table.read()) == ["a:1", "b"]
    pruned_df = table.read_partitions(["a:1", "c"])
    assert (
        to_sorted_tuples(pruned_df) == [("a:1", 1)] and len(pruned_df.inputFiles()) == 1
    )


def test_load_partitioned_append_is_atomic_and_idempotent_without_manifest(
    spark, tmp_path
):
    table = LoadPartitionedTable(spark, str(tmp_path), partition_by="key")
    with pytest.raises(PySparkException):
        failing_df = spark.range(9).selectExpr(
            "'01' AS key", "int(1 / (8 - id)) AS value"
        )
        table.append(failing_df, Load("feed", 0))
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 0):
        table.append(pairs(spark, [("01", batch_id)]), Load("feed", batch_id))
    assert to_sorted_tuples(table.read()) == [("01", 0), ("01", 1), ("01", 2)]
    assert [path.name for path in tmp_path.iterdir() if path.is_file()] == [
        "_schema.json"
    ]
    assert "(1 paths)" in get_physical_plan(table.read())
