"""Ingest source files into the raw layer and the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import parsing
from reelmart.scratch import scratch_scope
from reelmart.session import run_concurrently
from reelmart.sources.archives import unpack
from reelmart.sources.tables import Table
from reelmart.sources.text_lines import materialize_numbered_lines


class StagingArea:
    """Staging tables. Each load overwrites its target tables, so loads are idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.archive_members = Table(spark, f"{folder}/archive_members")
        self.unreadable_archives = Table(spark, f"{folder}/unreadable_archives")
        self.movies = Table(spark, f"{folder}/movies")
        self.ratings = Table(spark, f"{folder}/ratings")
        self.rating_lines = Table(spark, f"{folder}/rating_lines")
        self.failed_files = Table(spark, f"{folder}/failed_files")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def extract_archives(self, archives: DataFrame) -> DataFrame:
        """Store the lines of archived movie and rating files, and record unreadable archives."""
        with scratch_scope():
            unpacked = unpack(archives)
            lines, _ = run_concurrently(
                self.spark,
                lambda: self.archive_members.replace(unpacked.lines()),
                lambda: self.unreadable_archives.replace(unpacked.unreadable()),
            )
        return lines

    def load_movies(self, lines: DataFrame) -> DataFrame:
        """Parse catalogue files using their headers and stage them without cleaning."""
        with scratch_scope():
            return self.movies.replace(parsing.parse_movie_lines(lines))

    def load_ratings(self, lines: DataFrame) -> DataFrame:
        """Stage rating files, rejecting any file with a malformed line to ``failed_files``."""
        with scratch_scope():
            parsed = store_parsed_ratings(self.spark, lines)
            failed_files = self.failed_files.replace(parsing.failed_files(parsed))
            return self.ratings.replace(
                parsing.exclude_failed_files(parsed, failed_files)
            )

    def load_numbered_ratings(self, lines: DataFrame) -> DataFrame:
        """Stage pre-numbered lines like ``load_ratings``, but with one write instead of two.

        All parsed lines are staged in ``rating_lines``; failed files are filtered out on read.
        """
        parsed = self.rating_lines.replace(
            parsing.parse_rating_lines(lines.filter("line_no > 1"))
        )
        failed_files = self.failed_files.replace(parsing.failed_files(parsed))
        return parsing.exclude_failed_files(parsed, failed_files)

    def load_ratings_leniently(self, lines: DataFrame) -> DataFrame:
        """Stage well-formed lines and write malformed lines to ``quarantine``."""
        with scratch_scope():
            parsed = store_parsed_ratings(self.spark, lines)
            staged, _ = run_concurrently(
                self.spark,
                lambda: self.ratings.replace(
                    parsing.filter_well_formed_ratings(parsed)
                ),
                lambda: self.quarantine.replace(parsing.malformed_lines(parsed)),
            )
        return staged


def store_parsed_ratings(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Parse and materialize scanned or numbered lines, skipping each file's header line."""
    return materialize_numbered_lines(parsing.parse_rating_lines(lines), spark).filter(
        F.col("line_no") > 1
    )
