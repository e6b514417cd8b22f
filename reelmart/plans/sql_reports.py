"""Named, analyst-defined reports that run without changes to job code."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.filesystem import Location
from reelmart.sources.report_files import write_report
from reelmart.windows import ReportWindow

Tables = Mapping[str, DataFrame]
ReportDefinition = str | Callable[[Tables, ReportWindow], DataFrame]

_SAFE_NAME_PATTERN = re.compile(r"\w[\w.-]*")
_STRING_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)


class ReportError(RuntimeError):
    """Raised when a named report fails. ``report`` holds its name."""

    def __init__(self, report: str, cause: Exception):
        super().__init__(
            f"the report {report} failed: {str(cause).strip().splitlines()[0]}"
        )
        self.report = report


@dataclass(frozen=True)
class NamedReports:
    """Named reports, each defined as Spark SQL or as a function of the tables and the window.

    SQL queries reference the tables from ``open_tables`` by name, which may be layer-qualified, as
    in ``fact.fact_ratings``. The window's dates are bound to ``:start`` and ``:end`` (exclusive),
    and its first and last month to ``:start_month`` and ``:end_month``. Filter ``year_month`` on
    the month parameters to get partition pruning; the tables are never pre-filtered.

    Reports run in an isolated UTC session, so they neither depend on the caller's time zone nor
    affect the caller's temporary views.
    """

    definitions: Mapping[str, ReportDefinition]
    open_tables: Callable[[SparkSession], Tables]

    def __post_init__(self) -> None:
        if invalid_names := [
            name for name in self.definitions if not _SAFE_NAME_PATTERN.fullmatch(name)
        ]:
            raise ValueError(
                f"report names must be usable as file names: {invalid_names}"
            )

    def write(
        self, spark: SparkSession, windows: Sequence[ReportWindow], folder: str
    ) -> list[str]:
        """Write ``<name>_<window>.csv`` for each window and report, or raise ``ReportError``."""
        session, paths = _create_utc_session(spark), []
        tables = self.open_tables(session)
        for name, table in tables.items():
            table.createTempView(f"`{name}`")
        for window in windows:
            # Analyse every report before writing, so that a typo cannot leave partial output.
            results = {
                name: self._plan(session, tables, name, window)
                for name in self.definitions
            }
            for name, result in results.items():
                with _wrap_report_errors(name):
                    paths.append(
                        write_report(result, f"{folder}/{name}_{window.name}.csv")
                    )
        return paths

    def _plan(
        self, session: SparkSession, tables: Tables, name: str, window: ReportWindow
    ) -> DataFrame:
        definition = self.definitions[name]
        date_params = {"start": window.start, "end": window.end}
        month_params = {
            "start_month": window.year_month,
            "end_month": window.last_year_month,
        }
        with _wrap_report_errors(name):
            if callable(definition):
                return definition(tables, window)
            return session.sql(
                _quote_layered_names(definition, tables),
                args=date_params | month_params,
            )


def read_report_definitions(spark: SparkSession, location: str) -> dict[str, str]:
    """Read SQL queries, keyed by report name, from a ``.sql`` file or a directory of them.

    Each file defines one report named after the file, unless markers such as
    ``-- name: busiest_days`` split it into several.
    """
    source = Location(spark, location)
    files = (
        [source]
        if source.is_file()
        else [source.child(name) for name in source.names()]
    )
    reports = {}
    for file in (file for file in files if file.path.endswith(".sql")):
        leading_text, *sections = re.split(
            r"(?m)^[ \t]*-- name:(.*)$", file.read_text()
        )
        stem = file.path.rpartition("/")[2].removesuffix(".sql")
        definitions = (
            zip(sections[::2], sections[1::2]) if sections else [(stem, leading_text)]
        )
        reports.update((name.strip(), text.strip()) for name, text in definitions)
    if not reports:
        raise FileNotFoundError(f"no .sql files at {location}")
    return reports


@contextmanager
def _wrap_report_errors(report: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise ReportError(report, error) from error


def _quote_layered_names(text: str, table_names: Iterable[str]) -> str:
    """Quote each ``layer.table`` as a single identifier, since temporary views have no database."""
    qualified_names = {name.lower() for name in table_names if "." in name}

    def quote_match(match: re.Match) -> str:
        name = match[0].replace("`", "").lower()
        return f"`{name}`" if name in qualified_names else match[0]

    identifier = r"(?:\w+|`[^`]*`)"
    return re.sub(
        rf"(?s){_STRING_OR_COMMENT_PATTERN}|{identifier}(?:\.{identifier})?",
        quote_match,
        text,
    )


def _create_utc_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session
