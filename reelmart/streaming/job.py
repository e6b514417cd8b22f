"""Shared checkpointing, state store and exactly-once merge logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.cleaning import rename_to_fact_columns, clean_ratings
from reelmart.scratch import materialize, scratch_scope
from reelmart.session import configure, is_local, create_local_df, temporary_settings
from reelmart.sources.filesystem import Location
from reelmart.sources.tables import Load

# Deduplication state grows with the feed, so keep it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def aggregate_with_state(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply a stateful aggregation by key. Requires the update output mode.

    Each micro-batch emits one row per updated key, with cumulative aggregates and an ``is_new``
    flag. Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a
    retry storm does not overload one task. In a stream, ``current_timestamp`` is the batch
    timestamp, so a key is new if it has been seen with only one timestamp.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*key_cols).agg(is_new, *aggregates)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event once, in its first micro-batch. Assumes redeliveries are exact duplicates."""
    return aggregate_with_state(events, events.columns).filter("is_new").drop("is_new")


class StreamJob(ABC):
    """Base class for streaming jobs that merge micro-batches into tables under ``root``.

    There is no watermark: ratings can arrive years late and redeliveries at any time, and none may
    be dropped or double-counted. On restart, Spark replays the unfinished batch with the same ID,
    and each table skips batches it has already committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, clean and deduplicate the feed."""
        return deduplicate_events(rename_to_fact_columns(clean_ratings(stream)))

    def store_batch(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch, since its stateful operators must run exactly once."""
        return materialize(batch, self.spark)

    @abstractmethod
    def merge(self, batch: DataFrame, load: Load) -> None:
        """Merge one micro-batch into the target tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently committed output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"5 minutes"``), else availableNow."""
        root_entries = Location(self.spark, self.root).names()
        if root_entries and "checkpoint" not in root_entries:
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise FileNotFoundError(
                f"{self.root} has tables but no checkpoint; use a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._process)
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, self._state_settings()):
            return writer.start(
                outputMode="update", checkpointLocation=f"{self.root}/checkpoint"
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the result."""
        self.start(stream).awaitTermination()
        if Location(self.spark, self.root).names() == ["checkpoint"]:
            # No data has arrived yet, so create the tables from an empty batch.
            schema = self.prepare(stream).schema.toNullable().toDDL()
            self._merge_batch(create_local_df(self.spark, [], schema), Load("empty"))
        return self.result()

    def _state_settings(self) -> dict[str, str]:
        """Return the state store settings, preferring any values already set on the session."""
        defaults = dict(STATE_SETTINGS)
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and Spark never coalesces small ones.
            num_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(num_cores)
        return {key: self.spark.conf.get(key, value) for key, value in defaults.items()}

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._merge_batch(batch, Load("stream", batch_id))

    def _merge_batch(self, batch: DataFrame, load: Load) -> None:
        with scratch_scope():
            self.merge(self.store_batch(batch), load)
