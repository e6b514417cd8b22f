"""Incremental processing queries over monthly feed loads and monthly catalogue snapshots."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.numbers import RATING_SUM_TYPE
from reelmart.operators import snapshots
from reelmart.operators.stacking import union_by_name
from reelmart.plans import catalogue, incremental, maintenance
from reelmart.plans.staging import StagingArea
from reelmart.plans.warehouse import Warehouse, count_table_rows
from reelmart.queries.defaults import INACTIVE_SINCE
from reelmart.scratch import materialize, scratch_folder
from reelmart.session import create_local_df
from reelmart.sources.datasets import StagedData
from reelmart.sources.tables import INITIAL_LOAD, Load
from reelmart.windows import before


def append_feed_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load to the fact table and its dimensions, and summarize what it added."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    for load, ratings in _iter_export_and_feed_loads(spark, data_dir):
        incremental.append_ratings(warehouse, ratings, load)
    return incremental.summarize_loads(warehouse)


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed incrementally and return the current rating for each user and movie."""
    current_ratings = incremental.CurrentRatings(
        spark, scratch_folder(spark, "current-ratings")
    )
    for load, ratings in _iter_export_and_feed_loads(spark, data_dir):
        current_ratings.merge(ratings, load)
    return current_ratings.read()


def merge_movie_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed incrementally and return the totals for each movie and month."""
    totals = incremental.MovieMonthTotals(spark, scratch_folder(spark, "totals"))
    for load, ratings in _iter_export_and_feed_loads(spark, data_dir):
        totals.merge(ratings, load)
    return totals.with_means()


def refresh_movies_with_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each catalogue snapshot without duplicate ids, and report which is live after each."""
    movie_snapshots = StagedData(spark, data_dir).table("movie_snapshots")
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return catalogue.validate_and_load_snapshots(
        movie_snapshots, warehouse.dim_movie, warehouse.catalogue_log
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies added, removed or changed between consecutive catalogue snapshots."""
    return snapshots.diff_snapshots(
        StagedData(spark, data_dir).table("movie_snapshots")
    )


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each movie with its validity period (SCD Type 2)."""
    history = catalogue.MovieHistory(spark, scratch_folder(spark, "movie-history"))
    history.merge(StagedData(spark, data_dir).table("movie_snapshots"))
    return history.read()


def genre_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per month and genre, using the catalogue as of each rating's date."""
    data = StagedData(spark, data_dir)
    return snapshots.count_genre_ratings_as_of(
        data.ratings(), data.table("movie_snapshots")
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase long-inactive users from a warehouse and return table metrics before and after."""
    data = StagedData(spark, data_dir)
    root = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, root)
    staged = StagingArea(spark, f"{root}/staging").ratings
    empty_movies = create_local_df(spark, [], schemas.MOVIES)
    warehouse.refresh(empty_movies, staged.replace(data.table("ratings")), strict=False)
    names = ["clean_ratings", "fact_ratings", "dim_user", "dim_date"]
    tables = {"staging_ratings": staged} | {
        name: warehouse.published()[name] for name in names
    }
    counts_before = materialize(
        count_table_rows({name: table.read() for name, table in tables.items()})
    )

    last_activity = (
        data.ratings().groupBy("user_id").agg(F.max("rating_time").alias("latest"))
    )
    maintenance.erase_users(
        warehouse, last_activity.filter(before("latest", INACTIVE_SINCE))
    )
    metrics_after = union_by_name(
        _summarize_table(name, table.read()) for name, table in tables.items()
    )
    return counts_before.toDF("table_name", "rows_before").join(
        metrics_after, "table_name"
    )


def _summarize_table(table_name: str, df: DataFrame) -> DataFrame:
    agg_exprs = [
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("rows_after"),
    ]
    if "user_id" in df.columns:
        agg_exprs.append(F.count_distinct("user_id").alias("users_after"))
    if "rating" in df.columns:
        rating_sum = F.coalesce(F.sum(F.col("rating").cast(RATING_SUM_TYPE)), F.lit(0))
        agg_exprs.append(rating_sum.cast(RATING_SUM_TYPE).alias("rating_sum_after"))
    return df.agg(*agg_exprs)


def _iter_export_and_feed_loads(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[Load, DataFrame]]:
    data = StagedData(spark, data_dir)
    yield INITIAL_LOAD, data.ratings()
    yield from incremental.iter_monthly_loads(data.table("rating_feed"))
