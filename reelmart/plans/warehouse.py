"""The warehouse: a clean layer, three dimensions, a fact table and a denormalized reporting table.

Refreshes follow write-audit-publish: they write drafts, validate their keys, then publish. A strict
refresh fails on a key violation and leaves the existing tables unchanged. A lenient refresh rejects
the violating rows and continues. Both modes record violations in the ``audit`` layer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import cleaning, keys, star
from reelmart.operators.numbering import numbered_scan
from reelmart.operators.skew import prepare_lookup
from reelmart.operators.stacking import union_by_name
from reelmart.scratch import materialize, scratch_scope
from reelmart.session import run_concurrently, configure, create_local_df
from reelmart.sources.datasets import RatingSource, StagedData
from reelmart.sources.rating_tables import RatingTable
from reelmart.sources.tables import PendingWrite, Load, Table
from reelmart.windows import ReportWindow

# Primary key of each table written by a full refresh.
PRIMARY_KEYS = {
    "clean_movies": "movie_id",
    "clean_ratings": None,
    "dim_movie": "movie_id",
    "dim_user": "user_id",
    "dim_date": "date_id",
    "fact_ratings": "rating_id",
}

SUMMARY_SCHEMA = "table_name string, num_rows bigint, min_key bigint, max_key bigint, key_violations bigint"


class Warehouse(RatingSource):
    """Warehouse tables, each stored at ``<layer>/<table>`` under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root
        self.clean_movies = Table(spark, f"{root}/clean/movies")
        self.clean_ratings = RatingTable(
            spark, f"{root}/clean/ratings", "rating_timestamp"
        )
        self.dim_movie = Table(spark, f"{root}/dim/dim_movie")
        self.dim_user = Table(spark, f"{root}/dim/dim_user")
        self.dim_date = Table(spark, f"{root}/dim/dim_date")
        self.fact_ratings = RatingTable(spark, f"{root}/fact/fact_ratings")
        self.reporting_master = RatingTable(spark, f"{root}/analytics/reporting_master")
        self.key_violations = Table(spark, f"{root}/audit/key_violations")
        self.catalogue_log = Table(spark, f"{root}/audit/catalogue_log")
        self.key_verdicts = Table(spark, f"{root}/audit/key_verdicts")
        self.set_aside_movies = Table(spark, f"{root}/audit/set_aside_movies")
        self.ratings_without_user = Table(spark, f"{root}/audit/ratings_without_user")

    def movies(self) -> DataFrame:
        return self.dim_movie.read()

    def ratings(self, windows: Sequence[ReportWindow] | None = None) -> DataFrame:
        return self.fact_ratings.fetch(windows).select(*star.RATING_COLUMNS)

    def first_month(self) -> ReportWindow | None:
        return min(self.fact_ratings.months(), default=None)

    def published(self) -> dict[str, Table]:
        """Return the consumer-facing tables that currently exist, keyed by name."""
        tables = {
            name: getattr(self, name) for name in [*PRIMARY_KEYS, "reporting_master"]
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def tables(self, pending: DataFrame | None = None) -> dict[str, DataFrame]:
        """Return the published tables as DataFrames, keyed by both name and ``<layer>.<table>``.

        ``pending`` holds clean ratings that have not been appended yet. They are unioned into the
        fact table with a null ``rating_id``, and their users and dates into the dimensions.
        """
        published = self.published()
        dfs = {name: table.read() for name, table in published.items()}
        if pending is not None:
            dfs["fact_ratings"] = union_by_name(
                [dfs["fact_ratings"], star.with_year_month(pending)]
            )
            dfs["dim_user"] = union_by_name(
                [dfs["dim_user"], star.build_user_dimension(pending)]
            ).distinct()
            dfs["dim_date"] = union_by_name(
                [dfs["dim_date"], star.build_date_dimension(pending)]
            ).distinct()
        aliases = {
            ".".join(table.path.split("/")[-2:]): name
            for name, table in published.items()
        }
        return dfs | {
            qualified_name: dfs[name] for qualified_name, name in aliases.items()
        }

    def check_inputs(self, movies: DataFrame, ratings: DataFrame) -> DataFrame:
        """Record violations that would fail a strict refresh; return pass/fail for both keys."""
        violations = self.key_violations.replace(
            find_input_violations(movies, ratings, "dim_movie")
        )
        return self.key_verdicts.replace(
            _summarize_key_checks(violations, ["dim_movie", "dim_user"])
        )

    def refresh(
        self, movies: DataFrame, ratings: DataFrame, strict: bool = True
    ) -> DataFrame:
        """Rebuild the clean layer, dimensions and fact table from the two staging tables.

        Returns a ``SUMMARY_SCHEMA`` DataFrame with each table's row count, key range and number of
        input rows that violated its key.
        """
        with scratch_scope():
            drafts, input_violations = self._draft_all(movies, ratings)
            if strict:
                keys.require_no_violations(input_violations)
            # Deduplication keeps one row per duplicate key, so don't count that row as rejected.
            num_rejected = F.sum(
                F.col("num_rows") - (F.col("violation") == "repeated").cast("int")
            )
            (key_stats, draft_violations), rejected_counts = run_concurrently(
                self.spark,
                lambda: _check_keys(drafts),
                lambda: dict(
                    input_violations.groupBy("table_name").agg(num_rejected).collect()
                ),
            )
            if draft_violations is not None:
                self.key_violations.replace(
                    input_violations.unionByName(draft_violations)
                )
                keys.require_no_violations(draft_violations)
        fact_draft = drafts.pop("fact_ratings")
        num_ratings = key_stats["fact_ratings"][0]
        for draft in drafts.values():
            draft.publish()
        fact_draft.publish(last_rating_id=num_ratings)
        key_stats["clean_ratings"] = num_ratings, None, None
        summary = [
            (name, *key_stats[name], rejected_counts.get(name, 0))
            for name in PRIMARY_KEYS
        ]
        return create_local_df(self.spark, summary, SUMMARY_SCHEMA)

    def refresh_clean_ratings(self, ratings: DataFrame) -> DataFrame:
        self._draft_clean_ratings(ratings).publish()
        return self.clean_ratings.fetch()

    def refresh_dim_movie(self, movies: DataFrame) -> DataFrame:
        """Rebuild the movie dimension and record the rows rejected for a duplicate id."""
        draft, _ = run_concurrently(
            self.spark,
            lambda: self.dim_movie.draft(cleaning.clean_movies(movies)),
            lambda: self.set_aside_movies.replace(cleaning.set_aside_movies(movies)),
        )
        return _publish_checked("dim_movie", draft)

    def refresh_dim_user(self, clean_ratings: DataFrame) -> DataFrame:
        """Rebuild the user dimension and record the clean ratings with a null ``user_id``."""
        draft, _ = run_concurrently(
            self.spark,
            lambda: self.dim_user.draft(star.build_user_dimension(clean_ratings)),
            lambda: self.ratings_without_user.replace(
                clean_ratings.filter(F.col("user_id").isNull())
            ),
        )
        return _publish_checked("dim_user", draft)

    def refresh_dim_date(self, clean_ratings: DataFrame) -> DataFrame:
        return _publish_checked(
            "dim_date", self.dim_date.draft(star.build_date_dimension(clean_ratings))
        )

    def refresh_fact(self, clean_ratings: DataFrame) -> DataFrame:
        """Rebuild the fact table from clean ratings read directly from files, without a shuffle."""
        with scratch_scope(), numbered_scan(
            cleaning.rename_to_fact_columns(clean_ratings), "rating_id"
        ) as df:
            draft = self.fact_ratings.draft(df)
        draft.publish(last_rating_id=_get_checked_row_count("fact_ratings", draft))
        return self.fact_ratings.fetch()

    def refresh_reporting_master(self, fact: DataFrame, movies: DataFrame) -> DataFrame:
        """Rebuild the denormalized table from any warehouse's fact table and movie dimension.

        If the movies can be broadcast, they are joined last to avoid shuffling their string
        columns. A stored fact table, already partitioned by ``year_month``, then needs no shuffle.
        """
        table = self.reporting_master
        with scratch_scope():
            movie_lookup, can_broadcast = prepare_lookup(star.with_release_year(movies))
            if can_broadcast:
                clustered_fact = (
                    fact if "year_month" in fact.columns else table.cluster(fact)
                )
                df = star.join_movies(clustered_fact, movie_lookup).select(
                    *star.MASTER_COLUMNS, "year_month"
                )
            else:
                df = star.join_movies(fact, movie_lookup).select(*star.MASTER_COLUMNS)
            table.draft(df, clustered=can_broadcast).publish()
        return table.fetch()

    def draft_fact(
        self, stored_ratings: DataFrame, first_id: int, load: Load
    ) -> PendingWrite:
        return self.fact_ratings.draft(star.fact_rows(stored_ratings, first_id), load)

    def _draft_clean_ratings(self, ratings: DataFrame) -> PendingWrite:
        staged = ratings.select("user_id", "movie_id", "rating", "rating_timestamp")
        return self.clean_ratings.draft(cleaning.clean_ratings(staged))

    def _draft_all(
        self, movies: DataFrame, ratings: DataFrame
    ) -> tuple[dict[str, PendingWrite], DataFrame]:
        """Write a draft of each table and return the drafts with the stored input violations.

        The staged ratings are read and shuffled once, for the clean layer; the fact table reuses
        that partitioning.
        """
        movies_draft, ratings_draft = run_concurrently(
            self.spark,
            lambda: self.clean_movies.draft(cleaning.clean_movies(movies)),
            lambda: self._draft_clean_ratings(ratings),
        )
        clean_ratings = ratings_draft.read()
        dim_movie, (dim_user, violations), dim_date, fact = run_concurrently(
            self.spark,
            lambda: self.dim_movie.draft(movies_draft.read()),
            lambda: self._draft_users(movies, clean_ratings),
            lambda: self.dim_date.draft(star.build_date_dimension(clean_ratings)),
            lambda: self.fact_ratings.draft(
                star.fact_rows(clean_ratings), clustered=True
            ),
        )
        drafts = [movies_draft, ratings_draft, dim_movie, dim_user, dim_date, fact]
        return dict(zip(PRIMARY_KEYS, drafts)), violations

    def _draft_users(self, movies: DataFrame, clean_ratings: DataFrame) -> list:
        """Draft the user dimension and record input violations, sharing one count by user."""
        user_counts = materialize(
            clean_ratings.groupBy("user_id").agg(F.count("*").alias("num_rows"))
        )
        violations = _describe_input_violations(
            movies, user_counts.filter("user_id IS NULL"), "clean_movies"
        )
        return run_concurrently(
            self.spark,
            lambda: self.dim_user.draft(
                cleaning.filter_non_null_ids(user_counts, "user_id").drop("num_rows")
            ),
            lambda: self.key_violations.replace(violations),
        )


def build_warehouse(
    spark: SparkSession, staging_dir: str, root: str, strict: bool = True
) -> DataFrame:
    """Refresh the warehouse at ``root`` from ``staging_dir`` and return its summary."""
    staged = StagedData(spark, staging_dir)
    warehouse = Warehouse(spark, root)
    return warehouse.refresh(staged.table("movies"), staged.table("ratings"), strict)


def find_input_violations(
    movies: DataFrame, ratings: DataFrame, movie_table: str = "clean_movies"
) -> DataFrame:
    """Find key violations that remain after cleaning: duplicate movie ids and null user ids."""
    null_users = keys.find_null_violations(cleaning.clean_ratings(ratings), "user_id")
    return _describe_input_violations(movies, null_users, movie_table)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("num_rows"))
        for name, df in tables.items()
    )


def _summarize_key_checks(violations: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return ``pass`` or ``fail`` and the violating row count for each table's primary key."""
    violation_counts = violations.agg(
        *(
            F.sum(F.when(F.col("table_name") == t, F.col("num_rows"))).alias(t)
            for t in tables
        )
    )
    return (
        violation_counts.unpivot([], list(tables), "table_name", "num_rows")
        .fillna(0)
        .withColumn("verdict", F.when(F.col("num_rows") > 0, "fail").otherwise("pass"))
    )


def _describe_input_violations(
    movies: DataFrame, null_users: DataFrame, movie_table: str
) -> DataFrame:
    duplicates = keys.find_unique_violations(
        cleaning.filter_titled_movies(movies), "movie_id"
    )
    return keys.describe_violations(duplicates, movie_table, "movie_id").unionByName(
        keys.describe_violations(null_users, "dim_user", "user_id")
    )


def _check_keys(
    drafts: Mapping[str, PendingWrite],
) -> tuple[dict[str, tuple], DataFrame | None]:
    """Return each table's row count and minimum and maximum key, along with any key violations.

    Validates the primary keys and the unique ``dim_date.date`` column in a single pass. Per-value
    counts are computed only for keys that fail validation.
    """
    key_columns = [(name, PRIMARY_KEYS[name]) for name in drafts if PRIMARY_KEYS[name]]
    if "dim_date" in drafts:
        key_columns.append(("dim_date", "date"))
    key_values = union_by_name(
        drafts[name]
        .read()
        .select(F.lit(name), F.lit(key), F.unix_date(key) if key == "date" else key)
        .toDF("table", "column", "key")
        for name, key in key_columns
    )
    key_stats = dict.fromkeys(drafts, (0, None, None))
    violation_dfs = []
    for name, key, *stats, is_valid in keys.profile_keys(
        key_values, ["table", "column"]
    ).collect():
        if key == PRIMARY_KEYS[name]:
            key_stats[name] = tuple(stats)
        if not is_valid:
            violations = keys.find_primary_key_violations(drafts[name].read(), key)
            violation_dfs.append(keys.describe_violations(violations, name, key))
    return key_stats, union_by_name(violation_dfs) if violation_dfs else None


def _get_checked_row_count(table_name: str, draft: PendingWrite) -> int:
    key_stats, violations = _check_keys({table_name: draft})
    if violations is not None:
        keys.require_no_violations(violations)
    return key_stats[table_name][0]


def _publish_checked(table_name: str, draft: PendingWrite) -> DataFrame:
    _get_checked_row_count(table_name, draft)
    draft.publish()
    return draft.read()
