"""Joins and per-key operations for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.scratch import materialize
from reelmart.session import get_shuffle_partitions, temporary_settings

# Keys above this fraction of the rows are salted, so there are at most 200 hot keys.
HOT_SHARE = 0.005

# Maximum row count at which a key may still be processed by a single task.
MAX_ROWS_PER_KEY = 20_000

_SALT_COLUMN = "_salt"
_BLOCK_COLUMN = "_block"

# Allows two tables co-partitioned by block to be joined on block and key without a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    headroom: int = 1,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key, using an inner or left-type join.

    The lookup is broadcast if its size is within ``headroom`` times the session's broadcast
    threshold. If its estimate exceeds that, it is materialized first to get its actual size.
    If it is still too large, hot keys are salted across all tasks and their lookup rows replicated.
    Salting scans the key columns of ``df`` an extra time, so ``df`` should be cheap to compute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup, can_broadcast = prepare_lookup(lookup, headroom)
    if can_broadcast:
        return df.join(F.broadcast(lookup), join_keys, how)
    salter = _KeySalter(df, join_keys)
    return (
        salter.scatter(df)
        .join(salter.replicate(lookup), [*join_keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def prepare_lookup(lookup: DataFrame, headroom: int = 1) -> tuple[DataFrame, bool]:
    """Return ``(lookup, can_broadcast)``, materializing the lookup if its estimate is too large."""
    max_bytes = lookup.sparkSession._jconf.autoBroadcastJoinThreshold() * headroom
    if _estimate_size_bytes(lookup) <= max_bytes:
        return lookup, True
    materialized = materialize(lookup)
    return materialized, _estimate_size_bytes(materialized) <= max_bytes


def is_hot_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate for keys above ``HOT_SHARE`` of the rows. False positives are possible."""
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in key))
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_SHARE).first()[0]
    )
    return key_hash.isin(hot_hashes)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows (``None`` if no key is hot).

    A key is hot if it exceeds ``MAX_ROWS_PER_KEY``. Regular rows are repartitioned by key, so all
    per-key aggregations and windows share one shuffle. Hot rows are not repartitioned by key.
    The key must not be null.
    """
    hot_keys = _find_hot_keys(df, key)
    if hot_keys is None:
        return df.repartition(key), None
    regular_df = join_lookup(df, hot_keys, key, "left_anti")
    return regular_df.repartition(key), join_lookup(df, hot_keys, key, "left_semi")


def co_split_hot_keys(
    df: DataFrame, other_df: DataFrame, key: str
) -> list[list[DataFrame]]:
    """Split two DataFrames like ``split_hot_keys``; return the regular pair, then any hot pair.

    Hot keys are determined from ``df`` only. The regular rows of both DataFrames are
    co-partitioned, so their union can be aggregated per key without another shuffle.
    """
    hot_keys = _find_hot_keys(df, key)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if hot_keys is None:
        return [[side.repartition(num_partitions, key) for side in (df, other_df)]]
    return [
        [
            join_lookup(side, hot_keys, key, "left_anti").repartition(
                num_partitions, key
            )
            for side in (df, other_df)
        ],
        [join_lookup(side, hot_keys, key, "left_semi") for side in (df, other_df)],
    ]


class RepeatedJoin:
    """Joins a materialized DataFrame to an updated lookup with the same keys on each iteration.

    If the first lookup is small enough, every lookup is broadcast and the DataFrame is never
    shuffled. Otherwise it is salted, shuffled, sorted and cached once, and each iteration shuffles
    only the lookup. Lost cache blocks are recomputed from storage.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows = df
        self._key = key
        self._is_planned = False
        self._salting: _KeySalter | None = None

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._salting:
            self._rows.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        if not self._is_planned:
            lookup, can_broadcast = prepare_lookup(lookup)
            if not can_broadcast:
                self._pin_rows()
            self._is_planned = True
        if not self._salting:
            return self._rows.join(F.broadcast(lookup), self._key)
        return self._rows.join(
            self._salting.replicate(lookup), [self._key, _SALT_COLUMN]
        ).drop(_SALT_COLUMN)

    def _pin_rows(self) -> None:
        self._salting = _KeySalter(self._rows, [self._key])
        self._rows = (
            self._salting.scatter(self._rows)
            .repartition(
                get_shuffle_partitions(self._rows.sparkSession), self._key, _SALT_COLUMN
            )
            .sortWithinPartitions(self._key, _SALT_COLUMN)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Populate the cache: the optimizer only sees a cached plan's partitioning once computed.
        self._rows.count()


class RoutedJoin:
    """Variant of ``RepeatedJoin`` for jobs that aggregate the result by another column, ``home``.

    Rows are partitioned into blocks by ``home`` and cached. Each lookup row is replicated once to
    every block containing its key. Map-side aggregation then produces complete sums before the
    shuffle, except for hot ``home`` values.
    """

    def __init__(self, df: DataFrame, key: str, home: str):
        self._rows, self._key, self._home = df, key, home
        self._blocks = get_shuffle_partitions(df.sparkSession)
        self._is_planned = False
        self._routes: DataFrame | None = None
        self._held = ExitStack()

    def __enter__(self) -> RoutedJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def join(self, lookup: DataFrame) -> DataFrame:
        if not self._is_planned:
            lookup, can_broadcast = prepare_lookup(lookup)
            if not can_broadcast:
                self._pin_rows()
            self._is_planned = True
        if self._routes is None:
            return self._rows.join(F.broadcast(lookup), self._key)
        replicated = self._routes.join(lookup, self._key).withColumn(
            _BLOCK_COLUMN, F.explode(_BLOCK_COLUMN)
        )
        copartitioned = replicated.repartitionById(self._blocks, _BLOCK_COLUMN).hint(
            "merge"
        )
        return self._rows.join(copartitioned, [self._key, _BLOCK_COLUMN]).drop(
            _BLOCK_COLUMN
        )

    def _pin_rows(self) -> None:
        self._held.enter_context(
            temporary_settings(self._rows.sparkSession, _COPARTITIONED_JOIN_CONF)
        )
        salted = _KeySalter(self._rows, [self._home]).scatter(self._rows)
        block_id = F.pmod(F.hash(self._home, _SALT_COLUMN), F.lit(self._blocks))
        with_block_id = salted.withColumn(_BLOCK_COLUMN, block_id).drop(_SALT_COLUMN)
        self._rows = self._cache(
            with_block_id.repartitionById(self._blocks, _BLOCK_COLUMN)
        )
        key_blocks = (
            self._rows.select(self._key, _BLOCK_COLUMN)
            .distinct()
            .repartition(self._blocks, self._key)
        )
        block_ids = F.collect_list(_BLOCK_COLUMN).alias(_BLOCK_COLUMN)
        self._routes = self._cache(key_blocks.groupBy(self._key).agg(block_ids))

    def _cache(self, df: DataFrame) -> DataFrame:
        cached = df.sortWithinPartitions(self._key, _BLOCK_COLUMN).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._held.callback(cached.unpersist)
        cached.count()
        return cached


class _KeySalter:
    """Salts a DataFrame's hot keys, which are detected in one pass with bounded memory."""

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._is_hot = is_hot_key(df, key)
        self._salts = get_shuffle_partitions(df.sparkSession)

    def scatter(self, df: DataFrame) -> DataFrame:
        # Salt by input partition id: it spreads even duplicate rows and is stable on task retry.
        salt = F.when(self._is_hot, F.spark_partition_id() % self._salts).otherwise(0)
        return df.withColumn(_SALT_COLUMN, salt)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        max_salt = F.when(self._is_hot, self._salts - 1).otherwise(0)
        return lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    hot_keys = (
        df.groupBy(key).count().filter(F.col("count") > MAX_ROWS_PER_KEY).select(key)
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which Spark uses to plan broadcasts."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
