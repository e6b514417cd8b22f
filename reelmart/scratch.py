"""Materialize intermediate results to shared storage so they survive executor loss.

Results are written to uniquely named directories under ``spark.checkpoint.dir``. These are the
only directories the library ever deletes, either at the end of a ``scratch_scope`` or when the
application exits.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import bounded_tasks, is_local, temporary_settings
from reelmart.sources.filesystem import Location, escape_glob

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scoped_folders", default=None
)

# A materialized step is never recomputed, so its shuffle files need not wait for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors, without creating the directory."""
    folder = Location(
        spark, f"{_get_shared_root(spark)}/reelmart-{label}-{uuid.uuid4().hex}"
    )
    scope = _scoped_folders.get()
    if scope is None:
        folder.filesystem.deleteOnExit(folder.hadoop_path)
    else:
        scope.append(folder)
    return folder.path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage, ensures later actions see the same rows, and gives the optimizer
    accurate size statistics. The result is bound to ``spark``, which defaults to ``df``'s session.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(df, scratch_folder(spark, "step"), spark)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate data.

    One of the job's arguments must be a DataFrame.
    """

    @functools.wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = _find_first_dataframe(*args, *kwargs.values()).sparkSession
        result_path = scratch_folder(spark, "result")
        with scratch_scope(), temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _write_and_read_back(job(*args, **kwargs), result_path, spark)

    return wrapper


def with_bounded_tasks(
    fan_out: int = 1,
) -> Callable[[Callable], Callable[..., DataFrame]]:
    """Apply ``keeps_only_result`` with ``bounded_tasks`` sized for the job's first DataFrame.

    That DataFrame is counted before the job runs. ``fan_out`` estimates how many rows the job
    produces per input row and only affects performance.
    """

    def decorator(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def wrapper(*args, **kwargs) -> DataFrame:
            input_df = _find_first_dataframe(*args, *kwargs.values())
            with bounded_tasks(input_df.sparkSession, input_df.count() * fan_out):
                return keeps_only_result(job)(*args, **kwargs)

        return wrapper

    return decorator


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    DataFrames backed by those directories can't be used afterwards, so use this for work that
    ends in a table write, such as a streaming micro-batch.
    """
    folders: list[Location] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.filesystem.delete(folder.hadoop_path, True)


def _find_first_dataframe(*args: object) -> DataFrame:
    return next(arg for arg in args if isinstance(arg, DataFrame))


def _write_and_read_back(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    # Write one file per task, regardless of session config, to preserve row order per partition.
    df.write.option("maxRecordsPerFile", 0).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    local_root = Location(spark, _create_local_root())
    local_root.filesystem.deleteOnExit(local_root.hadoop_path)
    return local_root.path


@functools.cache
def _create_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='reelmart-')}"
