"""Small-file I/O and directory listing on any file system accessible to Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


class Location:
    """A path and the Hadoop file system resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self.filesystem.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.filesystem.isFile(self.hadoop_path)

    def size(self) -> int:
        return self.filesystem.getFileStatus(self.hadoop_path).getLen()

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"another writer has published {target.path}")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.filesystem.listStatus(self.hadoop_path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_text(self) -> str:
        with closing(self.filesystem.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def parts(self) -> list[Location]:
        """Return the Spark part files in this directory, ordered by partition id."""
        names = [name for name in self.names() if name.startswith("part-")]
        return [
            self.child(name)
            for name in sorted(names, key=lambda n: int(n.split("-")[1]))
        ]

    def write_text(self, text: str, files_to_append: Iterable[Location] = ()) -> None:
        """Create or overwrite the file with ``text``, then the bytes of ``files_to_append``."""
        filesystem = self.filesystem
        if filesystem.getUri().getScheme() == "file":
            # Use the raw file system to avoid writing a hidden checksum file next to each file.
            filesystem = filesystem.getRawFileSystem()
        with closing(filesystem.create(self.hadoop_path, True)) as stream:
            stream.write(text.encode("utf-8"))
            for file in files_to_append:
                with closing(file.filesystem.open(file.hadoop_path)) as source:
                    source.transferTo(stream)

    def publish_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.unfinished")
        temp_file.write_text(text)
        temp_file.rename_to(self)
