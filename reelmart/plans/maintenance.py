"""Table maintenance jobs: small-file compaction and user data erasure.

Both jobs publish new files and return the superseded directories. These are no longer visible to
readers but remain in storage until the caller deletes them, because the library never deletes
data in a caller-supplied location.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators import star
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.skew import join_lookup
from reelmart.plans.incremental import CurrentRatings
from reelmart.plans.staging import StagingArea
from reelmart.plans.warehouse import Warehouse
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.filesystem import escape_glob
from reelmart.sources.tables import Load, Table

TARGET_FILE_BYTES = 128 << 20

_ERASURE_LOAD = Load("erasure")


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the small files left in the published tables by incremental loads."""
    tables = warehouse.published().values()
    for table in tables:
        if table.partition_by:
            compact_partitions(table, target_bytes)
        elif len(table.version().writes) > 1:
            table.compact()
    return [path for table in tables for path in table.unused_paths()]


def compact_partitions(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite partitions whose average file size is under a quarter of ``target_bytes``.

    Other partitions are untouched, so a second run is a no-op. An interrupted run leaves the table
    unchanged. Small files inflate the size estimate, so a partition may need multiple passes.
    """
    while target_counts := {
        partition_value: max(round(size_bytes / target_bytes), 1)
        for partition_value, num_files, size_bytes in get_partition_sizes(
            table
        ).collect()
        if num_files > math.ceil(4 * size_bytes / target_bytes)
    }:
        *offsets, total_files = accumulate(target_counts.values(), initial=0)
        offset, file_count = (
            F.map_from_arrays(F.lit([*target_counts]), F.lit([*values]))[
                F.col(table.partition_by)
            ]
            for values in (offsets, target_counts.values())
        )
        df = table.read_partitions(target_counts)
        file_id = offset + F.pmod(
            F.hash(*df.columns, F.spark_partition_id()), file_count
        )
        draft = table.draft(
            df.repartitionById(total_files, file_id), Load("compacted"), clustered=True
        )
        draft.replace_partitions(target_counts)
    return table.unused_paths()


def get_partition_sizes(table: Table) -> DataFrame:
    """Return each partition's value, ``files`` and ``bytes``, using only the file listing."""
    paths = [
        escape_glob(f"{table.path}/{name}")
        for name in table.published_version().folders
    ]
    partition_value = F.regexp_extract("path", r"=([^/=]*)/[^/]*$", 1).alias(
        table.partition_by
    )
    return (
        table.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        .groupBy(partition_value)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Delete all warehouse rows whose ``user_id`` is in ``users``, which can be of any size.

    Remaining rows keep their values and keys, and dates with no ratings left are dropped from the
    date dimension. Only affected partitions are rewritten, so the job is idempotent and a retry
    completes an interrupted run.

    Erasure is complete only once the returned directories are deleted. It does not cover source
    files, quarantined lines, generated reports or streaming directories.
    """
    spark, root = warehouse.spark, warehouse.root
    tables = [
        StagingArea(spark, f"{root}/staging").ratings,
        warehouse.clean_ratings,
        warehouse.reporting_master,
        CurrentRatings(spark, f"{root}/analytics/current_ratings").table,
        warehouse.fact_ratings,
        warehouse.dim_user,
    ]
    tables = [table for table in tables if table.exists()]
    with scratch_scope():
        users = materialize(
            filter_non_null_ids(users, "user_id").select("user_id").distinct()
        )
        for table in tables:
            _drop_rows(table, users)
        dates = warehouse.dim_date.read().select("date")
        unused_dates = dates.join(
            star.get_distinct_dates(warehouse.ratings()), "date", "left_anti"
        )
        _drop_rows(warehouse.dim_date, materialize(unused_dates))
    return [
        path for table in (*tables, warehouse.dim_date) for path in table.unused_paths()
    ]


def _drop_rows(table: Table, keys: DataFrame) -> None:
    def exclude_keys(df: DataFrame) -> DataFrame:
        return join_lookup(df, keys, keys.columns, "left_anti").select(df.columns)

    rows_to_delete = join_lookup(table.read(), keys, keys.columns, "left_semi")
    if not table.partition_by:
        if not rows_to_delete.isEmpty():
            table.draft(exclude_keys(table.read()), _ERASURE_LOAD).replace_files()
    elif partitions := table.partitions_in(rows_to_delete):
        table.draft(
            exclude_keys(table.read_partitions(partitions)), _ERASURE_LOAD
        ).replace_partitions(partitions)
