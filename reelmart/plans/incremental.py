"""Incremental merges of new ratings into existing tables.

Each merge is identified by its ``Load``. A table applies a load only once, so merges are idempotent
and can be retried after an interruption. A merge reads and overwrites only the affected partitions.
The streaming jobs use these merges for their micro-batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import utc_date
from reelmart.functions.numbers import (
    RATING_TYPE,
    mean_rating,
    rating_precedence,
    integer_divide,
)
from reelmart.operators import star
from reelmart.operators.cleaning import (
    clean_events,
    is_clean_rating,
    filter_non_null_ids,
)
from reelmart.operators.periods import collect_months, movie_month_totals
from reelmart.operators.sieve import sift
from reelmart.operators.skew import is_hot_key
from reelmart.operators.stacking import union_by_name
from reelmart.plans.warehouse import Warehouse
from reelmart.scratch import materialize, scratch_scope
from reelmart.session import bounded_tasks, run_concurrently, temporary_settings
from reelmart.sources.tables import Load, Table
from reelmart.windows import ReportWindow, time_in_windows

_USER_MOVIE_KEY = ["user_id", "movie_id"]

# Most loads rewrite all current ratings, so better compression saves I/O on each of them.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def iter_monthly_loads(feed: DataFrame) -> Iterator[tuple[Load, DataFrame]]:
    """Yield a load and its clean events for each UTC arrival month in the feed, oldest first.

    A table applies each month only once, so pass only complete months.
    """
    for month in collect_months(
        feed.filter(is_clean_rating()), utc_date("received_at")
    ):
        yield Load(month.year_month), clean_events(
            feed.filter(time_in_windows("received_at", [month]))
        )


def append_ratings(warehouse: Warehouse, ratings: DataFrame, load: Load) -> None:
    """Append clean ratings to the fact table with the next ids, and insert new users and dates.

    The fact table is committed last, so it never references a missing dimension member.
    """
    if warehouse.fact_ratings.contains(load):
        return
    last_id = warehouse.fact_ratings.version().notes.get("last_rating_id", 0)
    with scratch_scope():
        new_ratings = materialize(ratings.select(*star.RATING_COLUMNS))
        fact_draft, row_count, *_ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.draft_fact(new_ratings, last_id + 1, load),
            new_ratings.count,
            lambda: _insert_new(
                warehouse.dim_user,
                star.build_user_dimension(new_ratings),
                "user_id",
                load,
            ),
            lambda: _insert_new(
                warehouse.dim_date, star.build_date_dimension(new_ratings), "date", load
            ),
        )
    fact_draft.append(last_rating_id=last_id + row_count)


def get_appended_months(warehouse: Warehouse) -> list[ReportWindow]:
    """Return the months from ``iter_monthly_loads`` already loaded into the fact table."""
    load_names = warehouse.fact_ratings.version().loads
    return [
        ReportWindow.month(name)
        for name in load_names
        if re.fullmatch(r"\d{4}-\d\d", name)
    ]


def summarize_loads(warehouse: Warehouse) -> DataFrame:
    """Summarize the fact and dimension rows added by each load since the last compaction."""
    tables_by_key = {
        "rating_id": warehouse.fact_ratings,
        "user_id": warehouse.dim_user,
        "date_id": warehouse.dim_date,
    }
    inserted_keys = union_by_name(
        table.read(with_load_name=True).select("load_name", key)
        for key, table in tables_by_key.items()
    )
    return inserted_keys.groupBy("load_name").agg(
        F.count("rating_id").alias("num_rows"),
        F.min("rating_id").alias("first_rating_id"),
        F.max("rating_id").alias("last_rating_id"),
        F.count("user_id").alias("new_users"),
        F.count("date_id").alias("new_dates"),
    )


def hash_bucket(table: Table, key: str, buckets: int) -> tuple[Column, int]:
    """Return the key's ``bucket`` column and the bucket count. Existing tables keep their count."""
    buckets = table.version().notes.get("buckets", buckets)
    return (
        F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(buckets)).alias("bucket"),
        buckets,
    )


class CurrentRatings:
    """Table of the latest rating and the first rating time for each user and movie.

    Timestamp ties are broken by the higher rating, so the result is independent of load order.
    Users are hashed into ``buckets``; choose enough that each is cheap to rewrite. Existing
    user-movie pairs absent from a load are copied to the bucket's new files without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.table = Table(
            spark, path, partition_by="bucket", sort_by=["user_id", "rating_time"]
        )
        self._bucket, self._buckets = hash_bucket(self.table, "user_id", buckets)

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def merge(self, ratings: DataFrame, load: Load) -> None:
        if self.table.contains(load):
            return
        updates = filter_non_null_ids(ratings, *_USER_MOVIE_KEY).select(
            *star.RATING_COLUMNS, F.col("rating_time").alias("first_time"), self._bucket
        )
        with scratch_scope():
            affected_partitions, existing_count = [], 0
            matched = unchanged = updates.limit(0)
            if self.table.exists():
                updates = materialize(updates)
                affected_partitions = self.table.partitions_in(updates)
                existing = self.table.read_partitions(affected_partitions)
                (matched, unchanged), existing_count = (
                    sift(existing, updates, _USER_MOVIE_KEY),
                    existing.count(),
                )
            # Range partitioning spreads a hot user across tasks; only hot pairs need pre-aggregating.
            is_hot = is_hot_key(updates, _USER_MOVIE_KEY)
            versions = union_by_name(
                [
                    updates.filter(~is_hot),
                    _latest_ratings(updates.filter(is_hot)),
                    matched,
                ]
            )
            merged = _latest_ratings(
                versions.repartitionByRange("bucket", *_USER_MOVIE_KEY)
            )
            spark = self.table.spark
            row_count = existing_count + updates.count()
            with bounded_tasks(spark, row_count), temporary_settings(
                spark, _ZSTD_COMPRESSION_CONF
            ):
                draft = self.table.draft(
                    merged.unionByName(unchanged), load, clustered=True
                )
        draft.replace_partitions(affected_partitions, buckets=self._buckets)


class RunningTotals:
    """Incrementally maintained sums per key, partitioned by the first key column."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.table = Table(spark, path, partition_by=key[0])
        self._key = list(key)

    def add(self, increments: DataFrame, load: Load, **metadata: int) -> None:
        """Add ``increments`` to the stored totals. All non-key columns are summed."""
        measure_dtypes = increments.drop(*self._key).dtypes
        sums = [F.sum(name).cast(dtype).alias(name) for name, dtype in measure_dtypes]

        def sum_by_key(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self._key).agg(*sums)

        merge_partitions(self.table, increments, sum_by_key, load, **metadata)


class MovieMonthTotals(RunningTotals):
    """Monthly per-movie totals, used to compute rankings without rescanning the ratings."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["year_month", "movie_id"])

    def merge(self, ratings: DataFrame, load: Load) -> None:
        self.add(movie_month_totals(ratings), load)

    def with_means(self) -> DataFrame:
        return self.table.read().withColumn("avg_rating", mean_rating())


def merge_partitions(
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    load: Load,
    **metadata: int,
) -> None:
    """Overwrite the partitions in ``rows`` with ``merge_fn`` applied to their old and new rows."""
    if table.contains(load):
        return
    affected_partitions = []
    if table.exists():
        affected_partitions = table.partitions_in(rows)
        rows = rows.unionByName(table.read_partitions(affected_partitions))
    table.draft(merge_fn(rows), load).replace_partitions(
        affected_partitions, **metadata
    )


def _latest_ratings(rows: DataFrame) -> DataFrame:
    max_precedence = F.max(rating_precedence())
    rating_tenths = F.pmod(max_precedence, F.lit(100))
    return rows.groupBy("bucket", *_USER_MOVIE_KEY).agg(
        (rating_tenths / 10).cast(RATING_TYPE).alias("rating"),
        F.timestamp_micros(integer_divide(max_precedence - rating_tenths, 100)).alias(
            "rating_time"
        ),
        F.min("first_time").alias("first_time"),
    )


def _insert_new(dimension: Table, members: DataFrame, key: str, load: Load) -> None:
    if dimension.exists():
        members = members.join(dimension.read().select(key), key, "left_anti")
    dimension.append(members, load)
