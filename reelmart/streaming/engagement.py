"""Streaming jobs that maintain user sessions and daily engagement metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import month_label, utc_date
from reelmart.operators.cleaning import (
    rename_to_fact_columns,
    clean_ratings,
    filter_non_null_ids,
)
from reelmart.operators.periods import collect_months
from reelmart.operators.sequences import (
    SESSION_GAP_SECONDS,
    aggregate_activity_spans,
    merge_spans,
)
from reelmart.operators.stacking import union_by_name
from reelmart.plans.incremental import RunningTotals
from reelmart.sources.tables import Load, Table
from reelmart.streaming.job import StreamJob, aggregate_with_state


class UserSessions(StreamJob):
    """Sessionizes ratings per user. A late rating can extend an existing session or merge two.

    Sessions are partitioned by their start and end months, so the partitions a micro-batch may
    affect can be determined from directory names alone.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, root)
        self.gap_seconds = gap_seconds
        self.sessions = Table(spark, f"{root}/sessions", partition_by="months")

    def merge(self, batch: DataFrame, load: Load) -> None:
        spans = aggregate_activity_spans(batch, self.gap_seconds)
        partitions = []
        if self.sessions.exists():
            partitions = self._partitions_in_reach(batch)
            spans = spans.unionByName(
                self.sessions.read_partitions(partitions).drop("months")
            )
        bounds = (
            month_label(utc_date(column)) for column in ("start_time", "end_time")
        )
        merged = merge_spans(spans, self.gap_seconds).withColumn(
            "months", F.concat_ws("_", *bounds)
        )
        self.sessions.replace_partitions(merged.drop("session_no"), partitions, load)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "user_id", "start_time", "end_time", "num_ratings"
        )

    def _partitions_in_reach(self, batch: DataFrame) -> list[str]:
        epoch = F.unix_seconds("rating_time")
        gap = self.gap_seconds
        date_bounds = (
            utc_date(F.timestamp_seconds(epoch + offset)) for offset in (-gap, gap)
        )
        days = batch.select(F.explode(F.sequence(*date_bounds)).alias("day"))
        months = [month.year_month for month in collect_months(days, F.col("day"))]
        bounds = (partition.split("_") for partition in self.sessions.partitions())
        return [
            f"{start}_{end}"
            for start, end in bounds
            if any(start <= m <= end for m in months)
        ]


class DailyEngagement(StreamJob):
    """Maintains exact daily counts of ratings, active users and first-seen users.

    The state store tracks each event, each user-day visit, and each user's set of active dates,
    which is bounded by the number of calendar days. Each micro-batch applies deltas for new keys
    only. If a late rating predates a user's first-seen date, that count moves to the earlier date.
    """

    FIGURES = ("num_ratings", "active_users", "first_seen_users")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.days = RunningTotals(spark, f"{root}/days", ["year", "activity_date"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = rename_to_fact_columns(clean_ratings(stream)).withColumn(
            "date", utc_date("rating_time")
        )
        # Update mode allows only one streaming aggregation, so the three key types share its state.
        keyed_events = events.selectExpr(
            "date",
            """stack(
                3,
                'event', event_id, NULL, date,
                'visit', NULL, user_id, date,
                'user', NULL, user_id, NULL
            ) AS (kind, event_id, user_id, day)""",
        ).filter("kind = 'event' OR user_id IS NOT NULL")
        active_days = F.collect_set(
            F.when(F.col("kind") == "user", F.col("date"))
        ).alias("days")
        return aggregate_with_state(
            keyed_events, ["kind", "event_id", "user_id", "day"], active_days
        )

    def merge(self, batch: DataFrame, load: Load) -> None:
        events, visits = (
            batch.filter(f"is_new AND kind = '{kind}'") for kind in ("event", "visit")
        )
        new_days = visits.groupBy("user_id").agg(
            F.collect_list("day").alias("new_days")
        )
        users = batch.filter("kind = 'user'").join(new_days, "user_id")
        previous_first_seen = F.array_min(F.array_except("days", "new_days"))
        deltas = [
            self._count(events, F.col("day"), num_ratings=1),
            self._count(visits, F.col("day"), active_users=1),
            self._count(users, F.array_min("days"), first_seen_users=1),
            self._count(users, previous_first_seen, first_seen_users=-1),
        ]
        self.days.add(
            union_by_name(deltas).withColumn("year", F.year("activity_date")), load
        )

    def result(self) -> DataFrame:
        return self.days.table.read().drop("year")

    def _count(self, df: DataFrame, day: Column, **deltas: int) -> DataFrame:
        metrics = [
            F.lit(deltas.get(name, 0)).cast("bigint").alias(name)
            for name in self.FIGURES
        ]
        return filter_non_null_ids(
            df.select(day.alias("activity_date"), *metrics), "activity_date"
        )
