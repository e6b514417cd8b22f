"""Sync the movie dimension and its history with dated full snapshots of the catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.cleaning import filter_titled_movies
from reelmart.operators.snapshots import (
    VERSION_COLUMNS,
    merge_versions,
    collect_snapshot_dates,
    build_snapshot_intervals,
)
from reelmart.session import create_local_df
from reelmart.sources.tables import Load, Table

LOAD_LOG_SCHEMA = (
    "snapshot_date date, staged_rows bigint, clean_rows bigint, repeated_ids bigint, "
    "accepted boolean, live_snapshot date, live_rows bigint"
)

_SNAPSHOTS = "snapshots"
_OPEN_ENDED = "never"


def validate_and_load_snapshots(
    snapshots: DataFrame, dimension: Table, load_log: Table
) -> DataFrame:
    """Overwrite ``dimension`` with each new snapshot in date order and return the full load log.

    A snapshot with duplicate movie ids is rejected entirely, leaving the previous table in place.
    Snapshots up to the last logged date are skipped, so reloading them is a no-op.
    """
    last_entry = (
        load_log.read_or_empty(LOAD_LOG_SCHEMA).orderBy(F.desc("snapshot_date")).first()
    )
    live_state = (
        (last_entry.live_snapshot, last_entry.live_rows) if last_entry else (None, 0)
    )
    if last_entry:
        snapshots = snapshots.filter(F.col("snapshot_date") > last_entry.snapshot_date)

    entries = []
    for audit in sorted(_audit_snapshots(snapshots).collect()):
        accepted = audit.repeated_ids == 0
        if accepted:
            load = Load(_SNAPSHOTS, audit.snapshot_date.toordinal())
            if not dimension.contains(load):
                movies = filter_titled_movies(
                    snapshots.filter(F.col("snapshot_date") == audit.snapshot_date)
                )
                dimension.replace(movies.drop("snapshot_date"), load)
            live_state = (audit.snapshot_date, audit.clean_rows)
        entries.append((*audit, accepted, *live_state))
    if entries:
        entries_df = create_local_df(
            snapshots.sparkSession, entries, LOAD_LOG_SCHEMA
        ).coalesce(1)
        load_log.append(entries_df, Load(_SNAPSHOTS, entries[-1][0].toordinal()))
    return load_log.read_or_empty(LOAD_LOG_SCHEMA)


class MovieHistory:
    """SCD Type 2 dimension holding every version of each movie with its validity interval."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="ended")

    def read(self) -> DataFrame:
        return self.table.read().drop("ended")

    def merge(self, snapshots: DataFrame) -> None:
        """Merge all snapshots newer than the history's high-water mark in one pass.

        Versions are partitioned by end date, so previously closed versions are never rewritten.
        """
        high_water_mark = date.fromordinal(
            self.table.version().loads.get(_SNAPSHOTS, 1)
        )
        snapshots = snapshots.filter(
            F.col("snapshot_date") > F.lit(str(high_water_mark))
        )
        dates = collect_snapshot_dates(snapshots)
        if not dates and self.table.exists():
            return
        intervals = build_snapshot_intervals(snapshots, dates).select(*VERSION_COLUMNS)
        if self.table.exists():
            current = self.table.read_partitions([_OPEN_ENDED]).select(*VERSION_COLUMNS)
            intervals = intervals.unionByName(
                current.withColumn("valid_to", F.lit(dates[0]))
            )
        partition_value = F.coalesce(
            F.col("valid_to").cast("string"), F.lit(_OPEN_ENDED)
        )
        versions = merge_versions(intervals).withColumn("ended", partition_value)
        load = Load(_SNAPSHOTS, max(dates, default=date.min).toordinal())
        self.table.replace_partitions(versions, [_OPEN_ENDED], load)


def _audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Count the staged rows, clean rows and duplicate ids in each snapshot."""
    is_clean = F.col("movie_id").isNotNull() & F.col("title").isNotNull()
    return (
        snapshots.groupBy("snapshot_date", "movie_id")
        .agg(F.count("*").alias("staged"), F.count_if(is_clean).alias("clean"))
        .groupBy("snapshot_date")
        .agg(
            F.sum("staged").alias("staged_rows"),
            F.sum("clean").alias("clean_rows"),
            F.count_if(F.col("clean") > 1).alias("repeated_ids"),
        )
    )
