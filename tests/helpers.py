"""Test data builders and helpers for comparing results."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.operators.cleaning import rename_to_fact_columns, clean_ratings
from reelmart.session import create_local_df
from reelmart.sources.datasets import RatingSource
from reelmart.windows import ReportWindow, time_in_windows


class Stop(Exception):
    """Raised to simulate a crash at a chosen point in a job."""


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_seconds(time: str | int | None) -> int | None:
    return int(parse_utc(time).timestamp()) if isinstance(time, str) else time


def to_decimal_rating(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_movies_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, schemas.MOVIES)


def staged_ratings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build staged ratings from ``(user, movie, rating, time)``; time is epoch seconds or ISO text."""
    typed_rows = [
        (user, movie, to_decimal_rating(rating), to_epoch_seconds(time))
        for user, movie, rating, time in rows
    ]
    return create_local_df(spark, typed_rows, schemas.RATINGS)


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return rename_to_fact_columns(clean_ratings(staged_ratings(spark, rows)))


def make_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a rating feed from ``(event, user, movie, rating, time, received)`` tuples."""
    typed_rows = [
        (
            *ids,
            to_decimal_rating(rating),
            to_epoch_seconds(time),
            parse_utc(received_at),
        )
        for *ids, rating, time, received_at in rows
    ]
    return create_local_df(spark, typed_rows, schemas.RATING_FEED)


def make_lines_df(spark: SparkSession, files: Mapping[int, Sequence[str]]) -> DataFrame:
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_local_df(spark, rows[::-1], schemas.FILE_LINES)


def make_zip_bytes(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def random_baskets(
    seed: int, users: int, movies: int, most: int
) -> dict[int, set[int]]:
    """Generate a set of up to ``most`` movies per user, skewed towards low movie ids."""
    rng = random.Random(seed)
    weights = [1 / (movie + 1) for movie in range(movies)]
    return {
        user: set(rng.choices(range(movies), weights, k=rng.randint(1, most)))
        for user in range(users)
    }


def ratings_from_baskets(
    spark: SparkSession, baskets: Mapping[int, Iterable[int]]
) -> DataFrame:
    """Rate every basket movie 4.5, adding duplicate and null-id rows that must not affect results."""
    rows = [
        (user, movie, 4.5, 0) for user, movies in baskets.items() for movie in movies
    ]
    return make_ratings_df(
        spark, [*rows, *rows[::3], (None, 0, 4.5, 0), (0, None, 4.5, 0)]
    )


@dataclass
class DataFrameRatingSource(RatingSource):
    """A ``RatingSource`` backed by movie and rating DataFrames."""

    movie_rows: DataFrame
    rating_rows: DataFrame

    def movies(self) -> DataFrame:
        return self.movie_rows

    def ratings(self, windows: Sequence[ReportWindow] | None = None) -> DataFrame:
        if windows is None:
            return self.rating_rows
        return self.rating_rows.filter(time_in_windows("rating_time", windows))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("s"), safe=False).cast("int64")
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal, within a small tolerance for floats."""
    assert actual == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"damaged")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def fail_on_nth_call(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, call: int = 1
) -> None:
    """Patch ``target.name`` to raise ``Stop`` on call number ``call``; other calls run normally."""
    original = getattr(target, name)
    call_counter = iter(range(1, 10**6))

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)
