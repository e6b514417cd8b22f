"""Helpers for applying Python functions to Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.arrays import lengths_to_offsets, run_bounds

# The intermediate arrays for a slice take tens of times its size in memory.
SLICE_SIZE = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Any]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields column arrays matching ``schema``."""
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "8m")
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                arrays = [
                    _as_type(column, dtype)
                    for column, dtype in zip(columns, arrow_schema.types)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    size_column: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` once per slice produced by ``slices``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_slice in slices(batches, size_column, size):
            yield from func(batch_slice)

    return map_batches(df, process_partition, schema)


def bucket_count(spark: SparkSession, num_items: float, items_per_bucket: int) -> int:
    """Return a bucket count that keeps buckets small and gives each task several of them."""
    return max(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(num_items / items_per_bucket),
    )


def map_buckets(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but group by ``bucket`` and call ``func`` once per group."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_bucket(bucket):
        (batch,) = bucket.combine_chunks().to_batches()
        results = (
            list(map(_as_type, columns, arrow_schema.types)) for columns in func(batch)
        )
        return pa.Table.from_batches(
            [pa.record_batch(arrays, schema=arrow_schema) for arrays in results],
            arrow_schema,
        )

    return df.groupBy("bucket").applyInArrow(process_bucket, spark_schema)


def slices(
    batches: Iterable[pa.RecordBatch], size_column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``size`` bytes or list elements in ``size_column``."""
    for batch in batches:
        column = batch[size_column]
        length_func = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_func(column).fill_null(0).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_bounds(row_offsets // size)):
            yield batch.slice(start, end - start)


class PerWorker:
    """An object built lazily, once per Python worker, and reused across the tasks of a job.

    The arguments are broadcast, so their size must be bounded.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def _as_type(column: Any, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
