"""Test reading and writing relational tables using an embedded, in-process database."""

import pytest
from reelmart.sources.database import IncompleteLoadError, session_database
from tests.helpers import to_sorted_tuples


@pytest.fixture
def database(spark):
    with session_database(spark) as embedded_db:
        yield embedded_db


def test_load_raises_on_row_count_mismatch(spark, database, monkeypatch):
    df = spark.range(3)
    monkeypatch.setattr(df, "count", lambda: 2)
    with pytest.raises(IncompleteLoadError):
        database.replace_table("numbers", df)
    with pytest.raises(IncompleteLoadError):
        database.append_rows("numbers", df)


def test_append_preserves_existing_rows(spark, database):
    database.replace_table("numbers", spark.range(2))
    database.append_rows("numbers", spark.range(1, 3))
    assert to_sorted_tuples(database.read_table("numbers", "id", 0, 2)) == [
        (0,),
        (1,),
        (1,),
        (2,),
    ]
