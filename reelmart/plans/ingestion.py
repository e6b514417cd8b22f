"""End-to-end ingestion of delivered archives or CSV files into a published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import RATING_SUM_TYPE, rating_totals
from reelmart.operators import cleaning, keys, star
from reelmart.operators.skew import join_lookup
from reelmart.operators.stacking import union_by_name
from reelmart.plans.reporting import Reports, write_reports
from reelmart.plans.staging import StagingArea
from reelmart.plans.warehouse import Warehouse
from reelmart.scratch import scratch_scope
from reelmart.session import run_concurrently, configure
from reelmart.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    UnpackedArchives,
    read_archives,
    unpack,
)
from reelmart.sources.tables import Table
from reelmart.sources.text_lines import read_lines, scan_lines
from reelmart.windows import ReportWindow

_ARCHIVE_KEY = ["archive_id"]


class DeliveryError(ValueError):
    """Raised when a delivered export cannot be loaded."""


class ArchiveWarehouse:
    """One star schema per delivered archive, in shared tables with an ``archive_id`` column.

    Each step processes all archives together, so the number of Spark jobs does not grow with the
    number of archives, and an invalid archive only results in a status row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.staging = StagingArea(spark, f"{root}/staging")
        self.clean_movies = Table(spark, f"{root}/clean/movies", sort_by=_ARCHIVE_KEY)
        self.clean_ratings = Table(spark, f"{root}/clean/ratings", sort_by=_ARCHIVE_KEY)
        self.dim_movie = Table(spark, f"{root}/dim/dim_movie")
        self.dim_user = Table(spark, f"{root}/dim/dim_user", sort_by=_ARCHIVE_KEY)
        self.dim_date = Table(spark, f"{root}/dim/dim_date", sort_by=_ARCHIVE_KEY)
        self.fact_ratings = Table(spark, f"{root}/fact/fact_ratings")
        self.archive_status = Table(spark, f"{root}/audit/archive_status")

    def ingest(self, archives: DataFrame) -> None:
        """Overwrite all tables. The star schema includes only archives with status ``loaded``."""
        with scratch_scope():
            unpacked = unpack(archives)
            movies, ratings = run_concurrently(
                self.spark,
                lambda: self._load_movies(_read_member_lines(unpacked, MOVIES_MEMBER)),
                lambda: self._load_ratings(
                    _read_member_lines(unpacked, RATINGS_MEMBER)
                ),
            )
            status_draft = self.archive_status.draft(
                self._statuses(unpacked, movies, ratings)
            )
            accepted_ids = (
                status_draft.read()
                .filter(F.col("status") == "loaded")
                .select("archive_id")
            )

            def filter_accepted(df: DataFrame) -> DataFrame:
                return join_lookup(df, accepted_ids, "archive_id", "left_semi")

            drafts = run_concurrently(
                self.spark,
                lambda: self.dim_movie.draft(filter_accepted(movies)),
                lambda: self.dim_user.draft(
                    star.build_user_dimension(filter_accepted(ratings), _ARCHIVE_KEY)
                ),
                lambda: self.dim_date.draft(
                    star.build_date_dimension(filter_accepted(ratings), _ARCHIVE_KEY)
                ),
                lambda: self.fact_ratings.draft(
                    filter_accepted(star.fact_rows(ratings, per=_ARCHIVE_KEY))
                ),
            )
        for draft in [*drafts, status_draft]:
            draft.publish()

    def summary(self) -> DataFrame:
        """Return each archive's status and, if loaded, its published row counts and rating totals."""
        dimensions = {
            "num_movies": self.dim_movie,
            "num_users": self.dim_user,
            "num_dates": self.dim_date,
        }
        member_flags = [
            table.read().select("archive_id", F.lit(True).alias(name))
            for name, table in dimensions.items()
        ]
        ratings = self.fact_ratings.read().select("archive_id", "rating")
        totals = (
            union_by_name([*member_flags, ratings])
            .groupBy("archive_id")
            .agg(*(F.count(name).alias(name) for name in dimensions), *rating_totals())
        )
        metrics = {
            name: F.when(F.col("status") == "loaded", F.coalesce(name, F.lit(0)))
            for name in totals.columns[1:]
        }
        metrics["rating_sum"] = metrics["rating_sum"].cast(RATING_SUM_TYPE)
        return (
            self.archive_status.read()
            .join(totals, "archive_id", "left")
            .withColumns(metrics)
        )

    def _load_movies(self, lines: DataFrame) -> DataFrame:
        staged = _with_archive_id(self.staging.load_movies(lines))
        return self.clean_movies.replace(cleaning.filter_titled_movies(staged))

    def _load_ratings(self, lines: DataFrame) -> DataFrame:
        staged = _with_archive_id(self.staging.load_numbered_ratings(lines))
        return self.clean_ratings.replace(cleaning.clean_ratings(staged))

    def _statuses(
        self, unpacked: UnpackedArchives, movies: DataFrame, ratings: DataFrame
    ) -> DataFrame:
        """Return ``(archive_id, status)`` with each archive's first failed check, or ``loaded``."""
        archives_by_status = {
            "unreadable": unpacked.unreadable(),
            "missing_member": unpacked.lacking([MOVIES_MEMBER, RATINGS_MEMBER]),
            "malformed_rating": _with_archive_id(self.staging.failed_files.read()),
            "repeated_movie_id": keys.find_unique_violations(
                movies, "movie_id", _ARCHIVE_KEY
            ),
            "null_user_id": keys.find_null_violations(ratings, "user_id", _ARCHIVE_KEY),
            "loaded": unpacked.archive_ids(),
        }
        ranked = union_by_name(
            archives.select("archive_id", F.lit(rank).alias("rank"))
            for rank, archives in enumerate(archives_by_status.values())
        )
        status = F.get(F.lit(list(archives_by_status)), F.min("rank"))
        return ranked.groupBy("archive_id").agg(status.alias("status"))


def ingest_archives(spark: SparkSession, archives_path: str, root: str) -> DataFrame:
    """Ingest the ZIPs at ``archives_path`` into the warehouse at ``root`` and return its summary."""
    warehouse = ArchiveWarehouse(spark, root)
    warehouse.ingest(read_archives(spark, archives_path))
    return warehouse.summary()


def ingest_delivery(
    spark: SparkSession, archive_path: str, root: str, strict: bool = True
) -> DataFrame:
    """Refresh the warehouse at ``root`` from one site's monthly ZIP export.

    A large export may be a directory of ZIPs, which are treated as parts of one dataset. If any is
    unreadable or has a malformed rating, or the export has no movies file or no ratings file, this
    raises ``DeliveryError`` and leaves the warehouse unchanged.
    """
    staging = StagingArea(spark, f"{root}/staging")
    warehouse = Warehouse(spark, root)
    with scratch_scope():
        unpacked = unpack(read_archives(spark, archive_path))
        if unreadable := unpacked.unreadable().first():
            raise DeliveryError(
                f"{unreadable.archive_id} is unreadable: {unreadable.error}"
            )
        if missing := [
            m for m in (MOVIES_MEMBER, RATINGS_MEMBER) if not unpacked.holds(m)
        ]:
            raise DeliveryError(f"{archive_path} holds no {' and no '.join(missing)}")
        movies, ratings = run_concurrently(
            spark,
            lambda: staging.load_movies(_read_member_lines(unpacked, MOVIES_MEMBER)),
            lambda: staging.load_ratings(_read_member_lines(unpacked, RATINGS_MEMBER)),
        )
    if failed_file := staging.failed_files.read().first():
        raise DeliveryError(
            f"{RATINGS_MEMBER} of {failed_file.file_id} has a bad {failed_file.first_reason} "
            f"in line {failed_file.first_line_no}"
        )
    return warehouse.refresh(movies, ratings, strict)


def csv_to_reports(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output_dir: str,
    window: ReportWindow,
) -> Reports:
    """Stage CSV files, build the warehouse and write a window's rankings under ``output_dir``.

    Rating files with malformed lines are skipped and listed in ``staging/failed_files``. Rows
    that violate a key constraint are listed in ``audit/key_violations``.
    """
    staging = StagingArea(spark, f"{output_dir}/staging")
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope():
        movies, ratings = run_concurrently(
            spark,
            lambda: staging.load_movies(read_lines(spark, movies_path)),
            lambda: staging.load_ratings(scan_lines(spark, ratings_path)),
        )
    warehouse.refresh(movies, ratings, strict=False)
    return write_reports(warehouse, [window], f"{output_dir}/reports")


def _read_member_lines(unpacked: UnpackedArchives, member: str) -> DataFrame:
    return unpacked.lines(member).withColumnRenamed("archive_id", "file_id")


def _with_archive_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("file_id", "archive_id")
