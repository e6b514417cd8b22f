"""Consecutive row numbers and ranks, without moving a table or group into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.skew import join_lookup
from reelmart.scratch import materialize
from reelmart.session import temporary_settings

SortOrder = Sequence[Column | str]

# Broadcasting an offset costs 16 bytes per file and avoids shuffling that file. This headroom over
# the default broadcast threshold allows ten million files to be numbered without a shuffle.
OFFSET_HEADROOM = 16

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def number_stored_rows(
    scan_df: DataFrame,
    name: str,
    first: int = 1,
    per: Sequence[str] = (),
    file_order: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of an unfiltered Parquet scan from ``first``, without shuffling them.

    A row's number is its index in its file plus the row count of all preceding files. Both depend
    only on the stored files, so numbering is deterministic across task retries. With ``per``,
    numbering restarts in each group, whose rows must be contiguous within every file. Files are
    ordered by the ``file_order`` columns, which must be constant within a file.
    """
    file_hash = F.xxhash64("_metadata.file_path").alias("_file")
    indexed = scan_df.select("*", file_hash, F.col("_metadata.row_index").alias("_row"))
    file_stats = indexed.groupBy(*per, *file_order, "_file").agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first_row")
    )
    file_window = Window.partitionBy(*per).orderBy(*file_order, "_file")
    offset = (
        first + F.sum("_rows").over(file_window) - F.col("_rows") - F.col("_first_row")
    )
    offsets = file_stats.select(*per, "_file", offset.alias("_shift"))
    return join_lookup(
        indexed, offsets, [*per, "_file"], headroom=OFFSET_HEADROOM
    ).select((F.col("_row") + F.col("_shift")).alias(name), *scan_df.columns)


@contextmanager
def numbered_scan(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Number the rows of a filtered file scan from 1, without materializing or shuffling them.

    A row's number is its position in its partition plus the row count of all preceding partitions.
    File splits normally depend on the number of executors, so they are pinned inside the ``with``
    block. The DataFrame must be written before the block exits.
    """
    spark = rows.sparkSession
    min_partitions = spark.conf.get(
        _MIN_PARTITIONS_CONF, str(spark.sparkContext.defaultParallelism)
    )
    row_id = F.monotonically_increasing_id().alias("_row")
    with temporary_settings(spark, {_MIN_PARTITIONS_CONF: min_partitions}):
        indexed = rows.select("*", F.spark_partition_id().alias("_task"), row_id)
        offset = F.sum(F.count("*")).over(Window.orderBy("_task")) - F.max("_row")
        offsets = indexed.groupBy("_task").agg(offset.alias("_shift"))
        yield join_lookup(indexed, offsets, "_task", headroom=OFFSET_HEADROOM).select(
            (F.col("_row") + F.col("_shift")).alias(name), *rows.columns
        )


def rank_rows(
    rows: DataFrame, order_by: SortOrder, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based rank in each group's total order, using a distributed sort."""
    sorted_df = (
        rows.repartitionByRange(*per, *order_by)
        .sortWithinPartitions(*per, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    ranked = number_stored_rows(
        materialize(sorted_df), "place", per=per, file_order=["_range"]
    )
    return ranked.select(*rows.columns, "place")


def get_top_k_rows(
    rows: DataFrame, order_by: SortOrder, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank as ``place``.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    if not per:
        rows = rows.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)
