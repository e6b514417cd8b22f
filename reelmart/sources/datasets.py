"""Movie and rating data sources for jobs and analyses."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.functions.dates import utc_date
from reelmart.operators.cleaning import (
    rename_to_fact_columns,
    clean_events,
    clean_movies,
    clean_ratings,
)
from reelmart.operators.star import RATING_COLUMNS
from reelmart.session import configure
from reelmart.sources.filesystem import Location
from reelmart.sources.tables import Table
from reelmart.windows import ReportWindow, epoch_in_windows, time_in_windows

TABLE_SCHEMAS = {
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS,
    "rating_feed": schemas.RATING_FEED,
    "movie_snapshots": schemas.MOVIE_SNAPSHOTS,
    "movie_csv_lines": schemas.FILE_LINES,
    "rating_csv_lines": schemas.FILE_LINES,
    "export_archives": schemas.ARCHIVES,
    "report_runs": schemas.REPORT_RUNS,
    "report_ledger": schemas.REPORT_LEDGER,
}


class RatingSource(ABC):
    """A source of cleaned movies and ratings, backed by a warehouse or by staged tables."""

    @abstractmethod
    def movies(self) -> DataFrame:
        """Return ``(movie_id, title, genres)``, one row per movie."""

    @abstractmethod
    def ratings(self, windows: Sequence[ReportWindow] | None = None) -> DataFrame:
        """Return ``(user_id, movie_id, rating, rating_time)``, filtered to ``windows`` if given."""

    def first_month(self) -> ReportWindow | None:
        """Return the month of the earliest rating, or None if there are no ratings."""
        (earliest_date,) = self.ratings().agg(utc_date(F.min("rating_time"))).first()
        return ReportWindow.month_of(earliest_date) if earliest_date else None


class StagedData(RatingSource):
    """A staging directory of raw tables.

    Each table is read from a Parquet file or directory named ``<table>.parquet``, falling back to
    the table ``<table>`` written by the CSV loaders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        if Location(self.spark, self.path(name)).exists():
            return self.spark.read.schema(schema).parquet(self.path(name))
        return Table(self.spark, f"{self.folder}/{name}").read().select(*schema.names)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_parquet(
            self.spark, self.path(name), TABLE_SCHEMAS[name], files_per_batch
        )

    def movies(self) -> DataFrame:
        return clean_movies(self.table("movies"))

    def ratings(self, windows: Sequence[ReportWindow] | None = None) -> DataFrame:
        staged_df = self.table("ratings")
        if windows is not None:
            staged_df = staged_df.filter(epoch_in_windows("rating_timestamp", windows))
        return rename_to_fact_columns(clean_ratings(staged_df))


@dataclass(frozen=True)
class SourceWithFeed(RatingSource):
    """The union of a base source and the cleaned events from a feed.

    ``loaded`` lists the arrival-time windows whose events are already in the base source.
    """

    source: RatingSource
    feed: DataFrame
    loaded: Sequence[ReportWindow] = ()

    def movies(self) -> DataFrame:
        return self.source.movies()

    def ratings(self, windows: Sequence[ReportWindow] | None = None) -> DataFrame:
        return self.source.ratings(windows).unionByName(self.pending(windows))

    def pending(self, windows: Sequence[ReportWindow] | None = None) -> DataFrame:
        """Return the cleaned feed events not yet loaded into the base source."""
        events_df = self.feed.filter(~time_in_windows("received_at", self.loaded))
        if windows is not None:
            events_df = events_df.filter(epoch_in_windows("rating_timestamp", windows))
        return clean_events(events_df).select(*RATING_COLUMNS)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or glob, so wrap the file name in a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)
