"""Test that streaming results match batch results regardless of ordering, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmart.queries.sql import streams as sql
from reelmart.sources.datasets import StagedData
from reelmart.sources.load_folders import LoadPartitionedTable
from reelmart.sources.tables import Load, Table
from reelmart.sources.text_lines import stream_text
from reelmart.streaming.charts import CurrentMovieScores, MonthlyReports, TrendingMovies
from reelmart.streaming.engagement import DailyEngagement, UserSessions
from reelmart.streaming.ingestion import FeedToMaster, RatingFileLoader
from tests.helpers import (
    to_epoch_seconds,
    make_feed_df,
    make_ratings_df,
    to_decimal_rating,
    fail_on_nth_call,
    to_sorted_tuples,
    unreadable,
)

# Job class -> (input table, number of tables written per micro-batch, equivalent batch SQL).
JOBS = {
    RatingFileLoader: ("rating_csv_lines", 3, sql.STREAM_CSV_TO_CLEAN),
    FeedToMaster: ("rating_feed", 1, sql.STREAM_FEED_TO_MASTER),
    MonthlyReports: ("rating_feed", 2, sql.STREAM_MONTHLY_REPORTS),
    TrendingMovies: ("rating_feed", 2, sql.STREAM_TRENDING_MOVIES),
    CurrentMovieScores: ("rating_feed", 1, sql.STREAM_CURRENT_MOVIE_SCORES),
    UserSessions: ("rating_feed", 1, sql.STREAM_USER_SESSIONS),
    DailyEngagement: ("rating_feed", 1, sql.STREAM_DAILY_ENGAGEMENT),
}


def split_into_random_batches(path: str, num_batches: int):
    """Split rows into random batches so that duplicates and late events span batches."""
    table = pq.read_table(path)
    indices = random.Random(6).sample(range(table.num_rows), table.num_rows)
    return [
        table.take(indices[batch_index::num_batches])
        for batch_index in range(num_batches)
    ]


@pytest.mark.parametrize("kind", JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, odd, odd_sql, tmp_path, monkeypatch, kind
):
    table_name, tables_per_batch, batch_sql = JOBS[kind]
    source = StagedData(spark, str(tmp_path))
    landing_dir = Path(source.path(table_name))
    landing_dir.mkdir()

    def run_job():
        extra_args = [odd.movies()] if kind in (FeedToMaster, MonthlyReports) else []
        job = kind(spark, str(tmp_path / "job"), *extra_args)
        return job.catch_up(source.stream(table_name, files_per_batch=1))

    expected = odd_sql.sql(batch_sql).to_arrow_table()
    initial_df = run_job()
    assert initial_df.columns == expected.column_names and initial_df.isEmpty()

    first_batch, second_batch, third_batch = split_into_random_batches(
        odd.path(table_name), 3
    )
    pq.write_table(first_batch, landing_dir / "1.parquet")
    pq.write_table(second_batch, landing_dir / "2.parquet")
    # Fail the second micro-batch after it has been committed to every table except the last.
    is_append_only = kind in (RatingFileLoader, FeedToMaster)
    patch_target = (
        (LoadPartitionedTable, "append") if is_append_only else (Table, "commit")
    )
    fail_on_nth_call(monkeypatch, *patch_target, call=2 * tables_per_batch)
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_job()
    pq.write_table(third_batch, landing_dir / "3.parquet")

    assert to_sorted_tuples(run_job()) == to_sorted_tuples(expected)


def test_late_rating_merges_sessions_across_months_and_skips_unaffected_partitions(
    spark, tmp_path
):
    job = UserSessions(spark, str(tmp_path))
    event_times = ["2023-05-05", "2024-01-31T23:20:00", "2024-02-01T00:20:00"]
    job.merge(
        make_ratings_df(spark, [(1, 1, 3.0, time) for time in event_times]),
        Load("stream", 0),
    )
    with unreadable(tmp_path.rglob("months=2023-05_2023-05/*.parquet")):
        for batch_id, time in enumerate(
            ["2024-01-31T23:50:00", "2024-02-01T00:50:00"], 1
        ):
            job.merge(
                make_ratings_df(spark, [(1, 1, 3.0, time)]), Load("stream", batch_id)
            )
    assert [row[1:] for row in to_sorted_tuples(job.result())] == [
        (to_epoch_seconds(event_times[0]), to_epoch_seconds(event_times[0]), 1),
        (to_epoch_seconds(event_times[1]), to_epoch_seconds("2024-02-01T00:50:00"), 4),
    ]


def test_duplicate_events_are_pre_aggregated_before_state_store(spark, tmp_path):
    duplicates_df = make_feed_df(
        spark, [(1, 1, 1, 4.0, "2024-01-01", "2024-01-01")] * 500
    )
    job = UserSessions(spark, str(tmp_path / "job"))
    for _ in range(2):
        duplicates_df.write.mode("append").parquet(f"{tmp_path}/rating_feed.parquet")
        query = job.start(StagedData(spark, str(tmp_path)).stream("rating_feed"))
        query.awaitTermination()
        assert [row.num_ratings for row in job.result().collect()] == [1]
    assert "partial_min" in query._jsq.explainInternal(False).partition("Exchange")[2]


def test_stream_rejects_existing_tables_without_checkpoint(spark, odd, tmp_path):
    (tmp_path / "sessions").mkdir()
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        UserSessions(spark, str(tmp_path)).start(odd.stream("rating_feed"))


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RatingFileLoader(spark, str(tmp_path / "job"))
    # The line "oops" is intentionally malformed.
    files = {"a.csv": "h\n1,1,4.0,5\noops\n1,1,0.0,5\n", "b.csv": "h\r\n,,0.45,5"}
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())
        counts_df = job.catch_up(stream_text(spark, str(landing_dir)))
    assert [row[1:] for row in to_sorted_tuples(counts_df)] == [
        (1, 1, 1, to_decimal_rating(4.0)),
        (1, 0, 0, to_decimal_rating(0.5)),
    ]
    assert [row[1:] for row in to_sorted_tuples(job.quarantine.read())] == [
        (3, "oops", "field_count")
    ]
    assert job.clean_ratings.read().count() == 2


def test_scores_are_updated_without_python_stateful_operator(spark, tmp_path):
    source = StagedData(spark, str(tmp_path))
    job = CurrentMovieScores(spark, f"{tmp_path}/job")
    first_batch = [(1, 1, 7, 1.0, 100), (2, 2, 7, 2.0, 100)]
    second_batch = [first_batch[0], (3, 1, 7, 4.0, 200), (4, 2, 7, 5.0, 50)]
    for events, expected_mean in ((first_batch, 1.5), (second_batch, 3.0)):
        feed_df = make_feed_df(spark, [(*event, "2024-01-01") for event in events])
        feed_df.write.mode("append").parquet(source.path("rating_feed"))
        query = job.start(source.stream("rating_feed"))
        query.awaitTermination()
        assert to_sorted_tuples(job.result()) == [
            (7, 2, to_decimal_rating(expected_mean))
        ]
        assert [op.operatorName for op in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
