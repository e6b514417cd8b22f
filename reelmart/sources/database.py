"""Read and write relational database tables over parallel JDBC connections."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from reelmart.session import is_local

# Session settings with this prefix are JDBC options, such as url, user and password.
SETTINGS_PREFIX = "spark.reelmart.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"

LOAD_ATTEMPTS = 3

# Concurrent inserts into one Derby table are several times slower than serial inserts, so tasks
# wait for a table lock. Logging is disabled so Derby leaves no log file in the working directory.
_DERBY_BOOT_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageCacheSize": "20000",
    "derby.stream.error.method": "java.io.Writer.nullWriter",
}

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"

log = logging.getLogger(__name__)


class NoDatabaseError(RuntimeError):
    """Raised when the session has no JDBC URL configured."""


class IncompleteLoadError(RuntimeError):
    """Raised when a table's row count after a load differs from the expected count."""


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL, Spark JDBC options and a parallel connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Recreate a table with the schema of ``df`` and insert its rows in batches.

        Each task commits once, so a failed task leaves no partial writes. Losing an executor just
        after a commit can duplicate rows; the row count check detects this and the load is retried.
        """
        expected_count = df.count()
        for _ in range(LOAD_ATTEMPTS):
            actual_count = self._write(name, df, "overwrite")
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", name, actual_count, expected_count
            )
        raise IncompleteLoadError(
            f"{name} holds {actual_count} rows instead of {expected_count}"
        )

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table in batches.

        Appends are not idempotent, so a row count mismatch raises an error without retrying.
        """
        expected_count = self._count(name) + df.count()
        if (actual_count := self._write(name, df, "append")) != expected_count:
            raise IncompleteLoadError(
                f"{name} holds {actual_count} rows instead of {expected_count}"
            )

    def read_table(
        self, name: str, partition_column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        """Read a table range-partitioned on an integer column, with predicate pushdown.

        The bounds only set the partition stride: nulls and out-of-range values are still read.
        """
        return self._reader(
            dbtable=name,
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=max(lower_bound, upper_bound),
            numPartitions=self.connections,
        ).load()

    def _write(self, name: str, df: DataFrame, mode: str) -> int:
        """Write ``df`` and return the table's resulting row count."""
        options = {
            "batchsize": 10_000,
            **self.options,
            "numPartitions": self.connections,
        }
        df.write.save(format="jdbc", mode=mode, url=self.url, dbtable=name, **options)
        return self._count(name)

    def _count(self, name: str) -> int:
        return self._reader(query=f"SELECT COUNT(*) AS n FROM {name}").load().first()[0]

    def _reader(self, **options: object) -> DataFrameReader:
        options = {"fetchsize": 10_000, **self.options, **options}
        return self.spark.read.format("jdbc").options(url=self.url, **options)


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's ``spark.reelmart.jdbc.*`` settings."""
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" not in options:
        raise NoDatabaseError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    url = options.pop("url")
    connections = options.pop("numPartitions", Database.connections)
    return Database(spark, url, options, int(connections))


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a new, empty one in local mode.

    The fallback is an embedded in-memory Derby database that opens no port and is dropped when
    the block exits. It is not accessible to executors in other processes.
    """
    if spark.conf.get(URL_SETTING, None) or not is_local(spark):
        yield get_configured_database(spark)
        return
    java = spark._jvm.java
    url = f"jdbc:derby:memory:reelmart_{uuid.uuid4().hex}"
    with _default_system_properties(spark, _DERBY_BOOT_PROPERTIES):
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


@contextmanager
def _default_system_properties(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to JVM system properties that are not already set."""
    system = spark._jvm.java.lang.System
    unset_keys = [key for key in defaults if system.getProperty(key) is None]
    try:
        for key in unset_keys:
            system.setProperty(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            system.clearProperty(key)
