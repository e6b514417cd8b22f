"""Read and write whole binary files using Spark's built-in data sources.

Spark's commit protocol commits only one attempt per task, so executor failures cause no missing or
duplicate files. Any storage that Spark supports can be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.filesystem import Location, escape_glob

# Each file is held entirely in memory on both write and read.
FILE_BYTES = 32 << 20


def write_files(
    contents: DataFrame, folder: str, extension: str, trailer: bytes
) -> None:
    """Write each binary ``content`` plus the ASCII ``trailer`` to its own file in a new folder."""
    # The text writer outputs a string's bytes unchanged, followed by the line separator.
    contents.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, compression="none", lineSep=trailer.decode("ascii"))
    location = Location(contents.sparkSession, folder)
    for name in location.names():
        part_file = location.child(name)
        # Spark's first task writes a file even if its partition is empty.
        if name.endswith(".txt") and part_file.size():
            part_file.rename_to(location.child(name.removesuffix(".txt") + extension))


def read_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read the files in ``folder`` with the given extension as ``(file, content)`` rows."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{extension}")
    file_name = F.col("_metadata.file_name").alias("file")
    return reader.load(escape_glob(folder)).select(file_name, "content")
