"""Tests for analyst-defined SQL reports."""

from datetime import date
from pathlib import Path

import pytest

from reelmart.plans.ledger import Ledger
from reelmart.plans.reporting import report_next_month
from reelmart.plans.sql_reports import (
    NamedReports,
    ReportError,
    read_report_definitions,
)
from reelmart.plans.warehouse import Warehouse
from reelmart.session import create_local_df
from reelmart.windows import ReportWindow
from tests.helpers import (
    make_movies_df,
    make_ratings_df,
    staged_ratings,
    to_sorted_tuples,
    unreadable,
)

MARCH = ReportWindow.month("2023-03")

DAILY_COUNTS_SQL = """
    SELECT to_date(rating_time) AS day, count(*) AS `ratings, all`
    FROM fact_ratings WHERE rating_time >= :start AND rating_time < :end
    GROUP BY day ORDER BY day DESC;
"""


def open_tables(session):
    timestamps = [
        "2023-02-28T23:59:59",
        "2023-03-01",
        "2023-03-31T23:59:59",
        "2023-04-01",
    ]
    return {
        "fact_ratings": make_ratings_df(session, [(1, 1, 3.0, ts) for ts in timestamps])
    }


def test_report_runs_in_utc_and_does_not_leak_temp_views(spark, tmp_path):
    (file,) = NamedReports({"days": DAILY_COUNTS_SQL}, open_tables).write(
        spark, [MARCH], str(tmp_path)
    )
    assert file == f"{tmp_path}/days_2023-03-01.csv"
    assert Path(file).read_text() == 'day,"ratings, all"\n2023-03-31,1\n2023-03-01,1\n'
    assert "fact_ratings" not in [
        row.viewName for row in spark.sql("SHOW VIEWS").collect()
    ]


def test_invalid_report_prevents_all_writes(spark, tmp_path):
    reports = {"days": DAILY_COUNTS_SQL, "broken": "SELECT missing FROM fact_ratings"}
    with pytest.raises(ReportError, match="report broken failed"):
        NamedReports(reports, open_tables).write(spark, [MARCH], str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_path_traversal_in_report_name_is_rejected():
    with pytest.raises(ValueError, match="file names"):
        NamedReports({"../days": DAILY_COUNTS_SQL}, open_tables)


def test_definitions_are_named_by_file_or_by_marker(spark, tmp_path):
    (tmp_path / "one.sql").write_text("SELECT 1\n")
    (tmp_path / "more.sql").write_text(
        "-- name: two\nSELECT 2;\n\n-- name: three\nSELECT 3"
    )
    (tmp_path / "notes.txt").write_text("not a report")
    expected = {"one": "SELECT 1", "two": "SELECT 2;", "three": "SELECT 3"}
    assert read_report_definitions(spark, str(tmp_path)) == expected


def test_named_reports_follow_cursor_and_prune_month_partitions(spark, tmp_path):
    warehouse_root = str(tmp_path / "house")
    output_dir = tmp_path / "reports"
    warehouse = Warehouse(spark, warehouse_root)
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ratings_df = staged_ratings(
        spark, [(1, 1, 3.0, "2023-03-05"), (2, 1, 3.0, "2023-04-05")]
    )
    warehouse.refresh(make_movies_df(spark, [(1, "a", "X")]), ratings_df)
    reports = {
        "users": """
            SELECT 'fact.fact_ratings' AS source, FACT.`fact_ratings`.user_id -- it's one column
            FROM fact.fact_ratings WHERE year_month BETWEEN :start_month AND :end_month""",
        "titles": lambda tables, window: tables["dim.dim_movie"].select("title"),
    }

    def run_reports(definitions):
        named_reports = NamedReports(
            definitions, lambda session: Warehouse(session, warehouse_root).tables()
        )
        return report_next_month(
            warehouse, ledger, str(output_dir), date(2023, 6, 1), named=named_reports
        )

    with pytest.raises(ReportError) as exc_info:
        run_reports(reports | {"ratio": "SELECT 1 / (user_id - 1) FROM dim.dim_user"})
    assert exc_info.value.report == "ratio" and ledger.cursor() is None
    with unreadable(tmp_path.rglob("year_month=2023-04/*.parquet")):
        files = run_reports(reports).files
    assert ledger.cursor() == MARCH and sorted(files) == sorted(
        map(str, output_dir.iterdir())
    )
    assert [Path(file).read_text() for file in files[4:]] == [
        "source,user_id\nfact.fact_ratings,1\n",
        "title\na\n",
    ]
