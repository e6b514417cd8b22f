"""Test that compaction and erasure minimize rewrites, can be retried, and return superseded paths."""

from datetime import date

import pytest

from reelmart.plans import maintenance
from reelmart.plans.staging import StagingArea
from reelmart.plans.warehouse import Warehouse
from reelmart.session import create_local_df
from reelmart.sources.rating_tables import RatingTable
from reelmart.sources.tables import Load, Table
from tests.helpers import (
    Stop,
    make_movies_df,
    make_ratings_df,
    staged_ratings,
    fail_on_nth_call,
    to_sorted_tuples,
)


def test_compaction_rewrites_only_partitions_with_many_small_files(
    spark, tmp_path, monkeypatch
):
    table = RatingTable(spark, str(tmp_path))
    for batch_id, rating_date in enumerate(
        ["2024-01-05", "2024-02-05", "2024-02-05", "2024-02-06"]
    ):
        table.append(
            make_ratings_df(spark, [(1, 1, 3.0, rating_date)]), Load("daily", batch_id)
        )
    rows_before = to_sorted_tuples(table.read())
    files_before = set(table.read().inputFiles())
    fail_on_nth_call(monkeypatch, Table, "commit")
    with pytest.raises(Stop):
        maintenance.compact_partitions(table)
    assert set(table.read().inputFiles()) == files_before

    superseded_dirs = maintenance.compact_partitions(table)
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert (
        "2024-01" in unchanged_file
        and to_sorted_tuples(table.read()) == rows_before
        and len(superseded_dirs) == 4
    )
    assert [
        row[1] for row in to_sorted_tuples(maintenance.get_partition_sizes(table))
    ] == [1, 1]
    version = table.version()
    assert (
        maintenance.compact_partitions(table) == superseded_dirs
        and table.version() == version
    )


def test_erased_rows_remain_only_in_superseded_directories(
    spark, tmp_path, monkeypatch
):
    rows = [(1, 1, 3.0, "2024-01-05"), (1, 1, 9.9, None), (1, 1, 3.0, "2024-02-05")]
    staged_df = staged_ratings(
        spark, [*rows, (2, 1, 3.0, "2024-02-05"), (None, 1, 3.0, "2024-03-05")]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    staging = StagingArea(spark, f"{tmp_path}/staging")
    warehouse.refresh(
        make_movies_df(spark, []), staging.ratings.replace(staged_df), strict=False
    )
    fact_table = warehouse.fact_ratings
    retained_rows = to_sorted_tuples(
        fact_table.read().filter("user_id IS DISTINCT FROM 1")
    )
    march_files = fact_table.read_partitions(["2024-03"]).inputFiles()
    users_df = create_local_df(spark, [(1,), (1,), (7,), (None,)], "user_id bigint")

    fail_on_nth_call(monkeypatch, Table, "commit", call=4)
    with pytest.raises(Stop):
        maintenance.erase_users(warehouse, users_df)
    superseded_dirs = maintenance.erase_users(warehouse, users_df)
    assert maintenance.erase_users(warehouse, users_df) == superseded_dirs

    assert to_sorted_tuples(fact_table.read()) == retained_rows and set(
        march_files
    ) < set(fact_table.read().inputFiles())
    assert fact_table.version().notes == {"last_rating_id": 4}
    expected_dates = [(date(2024, 2, 5),), (date(2024, 3, 5),)]
    assert to_sorted_tuples(warehouse.dim_date.read().select("date")) == expected_dates
    remaining_files = [
        str(f)
        for f in tmp_path.rglob("*.parquet")
        if not str(f).startswith(tuple(superseded_dirs))
    ]
    assert to_sorted_tuples(
        spark.read.schema("user_id bigint").parquet(*remaining_files).distinct()
    ) == [(None,), (2,)]
