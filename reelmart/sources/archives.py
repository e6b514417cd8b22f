"""Read text members of ZIP archives as numbered lines.

Compressed members are not splittable, so each archive is decompressed by a single task. That task
only emits blocks of complete lines, which are repartitioned across the cluster before being split
and parsed.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.operators.skew import join_lookup
from reelmart.operators.stacking import union_by_name
from reelmart.scratch import materialize
from reelmart.session import create_local_df

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVIES_MEMBER = "movies.csv"
RATINGS_MEMBER = "ratings.csv"

# Keep blocks small because Parquet is read in batches of 4,096 rows.
BLOCK_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20

# Spark loads a file as one value, which uses several times its size in memory and is capped at 2 GiB.
# Larger archives are streamed by path instead. Mounted file systems use a much lower threshold.
MAX_LOADED_BYTES = 2**31 - 1
MAX_LOADED_MOUNTED_BYTES = 16 << 20

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_UNREADABLE_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """Raised when a storage read fails. This fails the task, as the archive may still be valid."""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ZIP files as ``(archive_id, zip_bytes)``, using each file's path as its id.

    ``zip_bytes`` is null for large files, which ``unpack`` streams from storage instead. A path
    ending in ``.parquet`` is read as a table of archives that already have ids.
    """
    if path.rstrip("/").endswith(".parquet"):
        archives_df = spark.read.schema(schemas.ARCHIVES).parquet(path)
        return archives_df.select(
            "archive_id", F.coalesce("zip_bytes", F.lit(b"")).alias("zip_bytes")
        )
    files_df = spark.read.format("binaryFile").load(path)
    is_mounted = F.col("_metadata.file_path").startswith("file:")
    size_limit = F.when(is_mounted, MAX_LOADED_MOUNTED_BYTES).otherwise(
        MAX_LOADED_BYTES
    )
    is_large = F.col("_metadata.file_size") > size_limit
    small_files_df = files_df.where(~is_large).select("path", "content")
    dfs = [
        small_files_df,
        files_df.where(is_large).select("path"),
        _list_empty_files(files_df),
    ]
    return union_by_name(dfs).toDF("archive_id", "zip_bytes")


@dataclass(frozen=True)
class UnpackedArchives:
    """Materialized text blocks, plus one status row per archive with a null ``member``."""

    blocks: DataFrame

    def unreadable(self) -> DataFrame:
        """Return ``(archive_id, error)`` for archives that are corrupt or not ZIP files."""
        return self.blocks.where(F.col("error").isNotNull()).select(
            "archive_id", "error"
        )

    def holds(self, member: str) -> bool:
        return not self.blocks.where(F.col("member") == member).isEmpty()

    def archive_ids(self) -> DataFrame:
        return self.blocks.where(F.col("member").isNull()).select("archive_id")

    def lacking(self, required_members: Sequence[str]) -> DataFrame:
        """Return the ids of archives that are missing any required member."""
        found_count = F.count_if(
            F.col("member").isin(*required_members) & (F.col("first_line") == 1)
        )
        counts_df = self.blocks.groupBy("archive_id").agg(found_count.alias("found"))
        return counts_df.where(F.col("found") < len(required_members)).select(
            "archive_id"
        )

    def lines(self, member: str | None = None) -> DataFrame:
        """Return ``(archive_id, member, line_no, line_text)`` for the readable archives."""
        blocks_df = (
            self.blocks.where(F.col("member") == member) if member else self.blocks
        )
        unreadable_df = self.unreadable().select("archive_id")
        return (
            join_lookup(blocks_df, unreadable_df, "archive_id", "left_anti")
            .select(
                "*", F.posexplode(F.split("text", "\n")).alias("offset", "line_text")
            )
            .withColumn("line_no", F.col("first_line") + F.col("offset"))
            .select("archive_id", "member", "line_no", "line_text")
        )


def unpack(
    archives_df: DataFrame,
    suffixes: Sequence[str] = (MOVIES_MEMBER, RATINGS_MEMBER),
    block_bytes: int = BLOCK_BYTES,
) -> UnpackedArchives:
    """Extract the members whose paths end in one of ``suffixes``.

    Members are identified by basename. If an archive has duplicates, only the first is extracted.
    """
    id_type = dict(archives_df.dtypes)["archive_id"]
    schema = StructType.fromDDL(
        f"archive_id {id_type}, member string, first_line bigint, text string, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive_id, content in zip(
                batch["archive_id"].to_pylist(), batch["zip_bytes"]
            ):
                with (
                    io.BytesIO(content.as_py())
                    if content.is_valid
                    else _open_seekable(archive_id)
                ) as file:
                    for row in _read_archive_rows(
                        _ArchiveReader(file), tuple(suffixes), block_bytes
                    ):
                        yield {"archive_id": archive_id, **row}

    blocks_df = archives_df.select("archive_id", "zip_bytes").mapInArrow(
        lambda batches: _to_record_batches(extract_rows(batches), arrow_schema), schema
    )
    return UnpackedArchives(
        materialize(blocks_df.hint("rebalance", "archive_id", "first_line"))
    )


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    """Return ``(path, content)`` for zero-byte files, which Spark lists but emits no rows for."""
    rows = [
        (unquote(uri).replace(":///", ":/", 1), b"") for uri in files_df.inputFiles()
    ]
    listed_df = create_local_df(
        files_df.sparkSession, rows, "path string, content binary"
    )
    return listed_df.join(files_df.select("path"), "path", "left_anti")


class _ArchiveReader(io.IOBase):
    """A file wrapper that distinguishes storage failures from archive corruption.

    Seek offsets come from the archive and may be invalid, so they are bounds-checked here. Any
    error from the underlying file can then be treated as a storage failure.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._position = 0

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position lies before the start of the archive")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self._position
        if remaining <= 0:
            return b""
        try:
            self._file.seek(self._position)
            data = self._file.read(remaining if size < 0 else min(size, remaining))
        except _UNREADABLE_ARCHIVE_ERRORS as error:
            raise StorageError(str(error)) from error
        self._position += len(data)
        return data


def _open_seekable(path: str) -> BinaryIO:
    """Open a file for random access, given its path as listed by Spark."""
    if path.startswith("file:"):
        return open(path.removeprefix("file:"), "rb")
    filesystem, file_path = fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://"), safe=":/@")
    )
    return filesystem.open_input_file(file_path)


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("text", "")) + 1
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _read_archive_rows(
    file: _ArchiveReader, suffixes: tuple[str, ...], block_bytes: int
) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(file) as archive:
            entries_by_name: dict[str, zipfile.ZipInfo] = {}
            for entry in archive.infolist():
                if entry.filename.endswith(suffixes):
                    entries_by_name.setdefault(entry.filename.rpartition("/")[2], entry)
            for member, entry in entries_by_name.items():
                with archive.open(entry) as stream:
                    for block in _read_line_blocks(stream, block_bytes):
                        yield {"member": member, **block}
    except _UNREADABLE_ARCHIVE_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}
    else:
        yield {}


def _read_line_blocks(stream: io.BufferedIOBase, block_bytes: int) -> Iterator[dict]:
    """Yield blocks of complete, LF-separated lines. An empty member yields one block with no text."""
    next_line = 1
    while block := stream.read(block_bytes) + stream.readline():
        text = (
            block.replace(b"\r\n", b"\n").removesuffix(b"\n").decode("utf-8", "replace")
        )
        yield {"first_line": next_line, "text": text}
        next_line += text.count("\n") + 1
    if next_line == 1:
        yield {"first_line": 1}
