"""Explicit input schemas. The library never infers a schema from data."""

MOVIES = "movie_id bigint, title string, genres string"

RATINGS = (
    "user_id bigint, movie_id bigint, rating decimal(2,1), rating_timestamp bigint"
)

RATING_FEED = f"event_id bigint, {RATINGS}, received_at timestamp"

MOVIE_SNAPSHOTS = f"{MOVIES}, snapshot_date date"

FILE_LINES = "file_id bigint, line_no bigint, line_text string"

ARCHIVES = "archive_id bigint, file_name string, zip_bytes binary"

REPORT_RUNS = "run_id bigint, started_at timestamp, start_date string, end_date string, interrupted boolean"

REPORT_LEDGER = "year_month string, reported_at timestamp"
