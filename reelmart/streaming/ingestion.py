"""Append-only streaming ingestion of rating files and the live event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import RATING_SUM_TYPE, rating_totals
from reelmart.operators import parsing
from reelmart.operators.cleaning import clean_ratings, is_clean_rating
from reelmart.operators.star import RATING_COLUMNS, join_movies, with_year_month
from reelmart.plans.staging import store_parsed_ratings
from reelmart.scratch import materialize
from reelmart.session import run_concurrently
from reelmart.sources.load_folders import LoadPartitionedTable
from reelmart.sources.tables import Load
from reelmart.streaming.job import StreamJob


class RatingFileLoader(StreamJob):
    """Appends clean ratings from incoming CSV files and quarantines malformed lines.

    The input is either ``stream_text`` over a landing directory or a stream of numbered lines.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clean_ratings = LoadPartitionedTable(spark, f"{root}/clean_ratings")
        self.quarantine = LoadPartitionedTable(spark, f"{root}/quarantine")
        self.file_counts = LoadPartitionedTable(spark, f"{root}/file_counts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def store_batch(self, batch: DataFrame) -> DataFrame:
        return store_parsed_ratings(self.spark, batch)

    def merge(self, batch: DataFrame, load: Load) -> None:
        valid_ratings = clean_ratings(parsing.filter_well_formed_ratings(batch))
        run_concurrently(
            self.spark,
            lambda: self.clean_ratings.append(valid_ratings, load),
            lambda: self.quarantine.append(parsing.malformed_lines(batch), load),
            lambda: self.file_counts.append(_count_lines_by_file(batch), load),
        )

    def result(self) -> DataFrame:
        """Return each file's clean, dropped and malformed line counts and sum of clean ratings."""
        dropped_count = F.col("lines") - F.col("num_ratings") - F.col("malformed")
        return (
            self.file_counts.read()
            .groupBy("file_id")
            .agg(
                F.sum("num_ratings").alias("clean_rows"),
                F.sum(dropped_count).alias("dropped_rows"),
                F.sum("malformed").alias("malformed_lines"),
                F.coalesce(F.sum("rating_sum"), F.lit(0))
                .cast(RATING_SUM_TYPE)
                .alias("rating_sum"),
            )
        )


class FeedToMaster(StreamJob):
    """Appends clean events for known movies, with title and genres, to a denormalized table."""

    def __init__(self, spark: SparkSession, root: str, movies: DataFrame):
        super().__init__(spark, root)
        self.movies = materialize(movies)
        self.master = LoadPartitionedTable(
            spark, f"{root}/reporting_master", partition_by="year_month"
        )

    def merge(self, batch: DataFrame, load: Load) -> None:
        columns = ["event_id", *RATING_COLUMNS, "title", "genres"]
        enriched_df = with_year_month(join_movies(batch, self.movies).select(columns))
        rebalanced_df = enriched_df.hint("rebalance", "year_month")
        self.master.append(
            rebalanced_df.sortWithinPartitions("year_month", "movie_id"), load
        )

    def result(self) -> DataFrame:
        return self.master.read().drop("year_month")


def _count_lines_by_file(parsed_lines: DataFrame) -> DataFrame:
    is_clean = F.col("reason").isNull() & is_clean_rating()
    return (
        parsed_lines.withColumn("rating", F.when(is_clean, F.col("rating")))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("reason").alias("malformed"),
            *rating_totals(),
        )
    )
