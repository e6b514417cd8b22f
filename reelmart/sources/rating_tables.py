"""Rating tables clustered for lookups by time and by movie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.star import with_year_month
from reelmart.sources.tables import Table
from reelmart.windows import ReportWindow, month_overlaps_windows, time_in_windows


class RatingTable(Table):
    """A table partitioned by the month of ``time_column`` and sorted by movie, in place of indexes.

    Time range queries use partition pruning. Rows within each file are sorted by ``movie_id``, so
    movie lookups can skip row groups and pages using Parquet statistics.
    """

    def __init__(
        self, spark: SparkSession, path: str, time_column: str = "rating_time"
    ):
        super().__init__(spark, path, partition_by="year_month", sort_by=["movie_id"])
        self.time = time_column

    def fetch(
        self, windows: Sequence[ReportWindow] | None = None, movie_id: int | None = None
    ) -> DataFrame:
        """Return rows without the partition column, optionally filtered by window and movie."""
        df = self.read()
        if windows is not None:
            df = df.filter(
                month_overlaps_windows("year_month", windows)
                & time_in_windows(self.time, windows)
            )
        if movie_id is not None:
            df = df.filter(F.col("movie_id") == movie_id)
        return df.drop("year_month")

    def months(self) -> list[ReportWindow]:
        """Return the non-empty months in order, using only partition metadata."""
        self.published_version()
        return [ReportWindow.month(year_month) for year_month in self.partitions()]

    def cluster(self, df: DataFrame) -> DataFrame:
        return super().cluster(with_year_month(df, self.time))
