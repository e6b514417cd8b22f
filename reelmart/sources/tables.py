"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new write completes, and retrying an
append creates duplicates. Instead, each write goes to a new directory, and a small manifest,
written last, lists the table's directories and committed loads::

    <table>/load_name=<load>/write_id=<id>/[year_month=<month>/]part-*.parquet
    <table>/_versions/0000000007.json

A job that fails at any point therefore leaves the previous version readable, and a retried load
is detected. Each table supports one writer at a time. Nothing is deleted: ``unused_paths`` lists
what a retention policy may remove.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.session import create_local_df, get_shuffle_partitions
from reelmart.sources.filesystem import Location, escape_glob

# With fewer buckets, several large monthly partitions would often hash to the same task.
_MIN_WRITE_BUCKETS = 96

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """Idempotency key for a unit of input that a table ingests at most once.

    Micro-batches of a stream share a name and have increasing sequence numbers.
    """

    name: str
    sequence: int = 0


INITIAL_LOAD = Load("initial")


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def writes(self) -> list[str]:
        """The write directories this version references, without partition subdirectories."""
        return sorted({"/".join(path.split("/")[:2]) for path in self.folders})


@dataclass(frozen=True)
class PendingWrite:
    """A staged write that can be validated before it becomes visible to readers.

    It can only be committed on top of version ``base``. If another writer has committed first,
    the commit raises ``FileExistsError``.
    """

    table: Table
    base: Version
    load: Load
    schema: dict[str, Any]
    folders: list[str]

    def read(self) -> DataFrame:
        return self.table.scan(self.folders, self.schema)

    def publish(self, **metadata: Any) -> None:
        """Overwrite the table with the staged rows."""
        self._commit(Version(), metadata)

    def append(self, **metadata: Any) -> None:
        """Append the staged rows to the table."""
        self._commit(self.base, metadata)

    def replace_partitions(
        self, partition_values: Iterable[str], **metadata: Any
    ) -> None:
        """Overwrite the given partitions with the staged rows, retaining all other partitions."""
        replaced = {f"{self.table.partition_by}={value}" for value in partition_values}
        retained = [
            path
            for path in self.base.folders
            if path.rsplit("/", 1)[-1] not in replaced
        ]
        self._commit(replace(self.base, folders=retained), metadata)

    def replace_files(self) -> None:
        """Overwrite the table with the staged rows, preserving its load history."""
        self._commit(replace(self.base, folders=[]), {})

    def _commit(self, retained: Version, metadata: Mapping[str, Any]) -> None:
        loads = {**retained.loads, self.load.name: self.load.sequence}
        folders = retained.folders + self.folders
        self.table.commit(
            Version(
                self.base.number + 1,
                self.schema,
                folders,
                loads,
                {**retained.notes, **metadata},
            )
        )


class Table:
    """A versioned Parquet table, optionally partitioned by one column and sorted within files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.sort_by = tuple(sort_by)
        self._latest = Version()

    def version(self) -> Version:
        """Return the latest version. Numbers are contiguous, so manifests are listed only once."""
        number = self._latest.number or self._last_listed_number()
        while self._version_file(number + 1).exists():
            number += 1
        if number != self._latest.number:
            self._latest = Version(**json.loads(self._version_file(number).read_text()))
        return self._latest

    def published_version(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return version

    def exists(self) -> bool:
        return self.version().number > 0

    def contains(self, load: Load) -> bool:
        return self.version().loads.get(load.name, -1) >= load.sequence

    def read(self, with_load_name: bool = False) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later commits."""
        version = self.published_version()
        return self.scan(version.folders, version.schema, with_load_name)

    def partitions(self) -> list[str]:
        """Return the sorted partition values without scanning any data."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.version().folders}
        )

    def partitions_in(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        partitions_df = df.select(F.col(self.partition_by).cast("string")).distinct()
        return sorted(value for (value,) in partitions_df.collect())

    def read_partitions(self, partition_values: Iterable[str]) -> DataFrame:
        """Read the given partitions of the current version, pruning others before file listing."""
        version = self.published_version()
        selected = set(partition_values)
        return self.scan(
            [f for f in version.folders if _parse_partition_value(f) in selected],
            version.schema,
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def replace(self, df: DataFrame, load: Load = INITIAL_LOAD) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        pending_write = self.draft(df, load)
        pending_write.publish()
        return pending_write.read()

    def append(self, df: DataFrame, load: Load) -> None:
        """Append ``df`` unless ``load`` has already been committed."""
        if not self.contains(load):
            self.draft(df, load).append()

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[str], load: Load
    ) -> None:
        """Overwrite the given partitions unless ``load`` has already been committed."""
        if not self.contains(load):
            self.draft(df, load).replace_partitions(partition_values)

    def compact(self) -> None:
        """Compact many small loads into a single write, preserving the load history."""
        self.draft(self.read(), Load("compacted")).replace_files()

    def unused_paths(self) -> list[str]:
        """List superseded and uncommitted directories. Call only while no job is writing."""
        version = self.version()
        root = Location(self.spark, self.path)
        load_dirs = [name for name in root.names() if name.startswith("load_name=")]
        data_dirs = [
            f"{load}/{write}"
            for load in load_dirs
            for write in root.child(load).names()
        ]
        for write in version.writes:
            data_dirs += [
                f"{write}/{name}" for name in root.child(write).names() if "=" in name
            ]
        unused_dirs = set(data_dirs) - {*version.writes, *version.folders}
        return [f"{self.path}/{folder}" for folder in sorted(unused_dirs)]

    def cluster(self, df: DataFrame) -> DataFrame:
        """Cluster rows by the partition column so that no task writes to many directories."""
        # Unlike repartition, rebalance splits a skewed partition across many tasks.
        num_buckets = max(get_shuffle_partitions(self.spark), _MIN_WRITE_BUCKETS)
        return df.hint("rebalance", num_buckets, self.partition_by)

    def draft(
        self, df: DataFrame, load: Load = INITIAL_LOAD, clustered: bool = False
    ) -> PendingWrite:
        """Stage a write without committing it.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by partition column.
        """
        base = self.version()
        folder = f"load_name={quote(load.name, safe='')}/write_id={uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols and not clustered:
            df = self.cluster(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.partitionBy(*partition_cols).parquet(target)
        folders = [folder]
        if partition_cols:
            folders = [
                f"{folder}/{n}"
                for n in Location(self.spark, target).names()
                if "=" in n
            ]
        return PendingWrite(self, base, load, df.schema.jsonValue(), folders)

    def scan(
        self,
        folders: Sequence[str],
        schema: dict[str, Any],
        with_load_name: bool = False,
    ) -> DataFrame:
        """Read the given table directories with an explicit schema."""
        struct = StructType.fromJson(schema)
        columns = struct.names + (["load_name"] if with_load_name else [])
        reader = self.spark.read.schema(
            struct.add("load_name", "string").add("write_id", "string")
        )
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return reader.option("basePath", self.path).parquet(*paths).select(*columns)

    def commit(self, version: Version) -> None:
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))
        self._latest = version
        log.info("published version %d of %s", version.number, self.path)

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{number:010d}.json")

    def _last_listed_number(self) -> int:
        names = Location(self.spark, f"{self.path}/_versions").names()
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
