"""SparkSession configuration and execution helpers."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance tuning only: these settings do not change results.
RUNTIME_SETTINGS = {
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ratings compress so well that even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # The driver lists ten years of monthly partitions faster than a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# Grouping or sorting this many ratings uses at most a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000
_SHUFFLE_BYTES_PER_TASK = 8 << 20

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def start_session(
    app_name: str = "reelmart", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and memory come from ``spark-submit`` or ``options``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One load has more stages than the default codegen cache holds, forcing recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(options or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` without overriding values already set on the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for the given row count.

    Spark sizes partitions by compressed bytes, but a rating is twenty times larger in a hash table.
    With the default settings, partitions would grow with the table until tasks spill to disk.
    """
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    min_partitions = int(
        spark.conf.get(_MIN_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism))
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        _MIN_PARTITIONS_KEY: max(min_partitions, num_tasks),
        _ADVISORY_PARTITION_SIZE_KEY: min(
            parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)),
            _SHUFFLE_BYTES_PER_TASK,
        ),
        "spark.sql.shuffle.partitions": max(get_shuffle_partitions(spark), num_tasks),
    }
    with temporary_settings(
        spark, {key: str(value) for key, value in settings.items()}
    ):
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers don't leave executors idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
