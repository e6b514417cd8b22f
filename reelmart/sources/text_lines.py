"""Read text files as ``(file_id, line_no, line_text)``, splitting large files across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.csv_text import has_unclosed_quote
from reelmart.operators.numbering import OFFSET_HEADROOM, rank_rows
from reelmart.operators.skew import join_lookup
from reelmart.scratch import materialize


class UnclosedQuoteError(ValueError):
    """Raised when a CSV file ends inside a quoted field."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from any path that ``scan_lines`` accepts."""
    lines = scan_lines(spark, path)
    return lines if "line_no" in lines.columns else materialize_numbered_lines(lines)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files like ``read_lines``, with support for multiline quoted fields.

    A record's lines are concatenated, keeping the first line number and the original line breaks.
    A line with an odd number of quotes opens a record, and the next such line closes it. Only these
    boundary lines are sorted and only multiline records are shuffled, so files remain splittable.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines = materialize_numbered_lines(
        _select_with_split_metadata(text_df, F.col("value"))
    )
    boundaries = materialize(
        lines.filter(has_unclosed_quote(F.col("line_text"))).drop("line_text")
    )
    record_ranges = materialize(
        rank_rows(boundaries, ["line_no"], per=["file_id"])
        .groupBy("file_id", F.ceil(F.col("place") / 2).alias("record"))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    )
    if unclosed := record_ranges.filter("first = last").first():
        raise UnclosedQuoteError(
            f"{unclosed.file_id} leaves a quote open in line {unclosed.last}"
        )
    record_lookup = record_ranges.select(
        "file_id", "first", F.explode(F.sequence("first", "last"))
    )
    record_lookup = record_lookup.toDF("file_id", "first", "line_no")
    tagged_lines = join_lookup(
        lines, materialize(record_lookup), ["file_id", "line_no"], "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    single_line_records = tagged_lines.filter("first IS NULL").drop("first")
    multiline_groups = tagged_lines.filter("first IS NOT NULL").groupBy(
        "file_id", "first"
    )
    records = single_line_records.union(
        multiline_groups.agg(F.concat_ws("\n", sorted_lines))
    )
    return records.withColumn("line_text", _strip_carriage_return("line_text"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan UTF-8 lines from a file, directory or glob, for ``materialize_numbered_lines``.

    ``file_id`` is the file's path. A path ending in ``.parquet`` is assumed to contain lines
    that are already numbered.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.FILE_LINES).parquet(path)
    return _select_with_split_metadata(
        spark.read.text(path, lineSep="\n"), _strip_carriage_return("value")
    )


def stream_text(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files arriving in a directory, with the same schema as ``scan_lines``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_with_split_metadata(
        reader.text(input_dir, lineSep="\n"), _strip_carriage_return("value")
    )


def materialize_numbered_lines(
    scanned_lines: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize scanned lines with a 1-based ``line_no`` per file.

    A task reads a split in order, so a line's number is its position in the split plus the line
    count of the file's earlier splits. Only one row per split is shuffled. The input may be parsed
    upstream to avoid storing the raw text, but must not be filtered or shuffled.
    """
    if "line_no" in scanned_lines.columns:
        return materialize(scanned_lines, spark)
    lines = materialize(
        scanned_lines.withColumn("position", F.monotonically_increasing_id()), spark
    )
    split_stats = lines.groupBy("file_id", "split_start").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    split_key = F.xxhash64("file_id", "split_start").alias("split")
    offset = (cumulative_lines - F.col("last_position")).alias("shift")
    split_offsets = materialize(split_stats.select(split_key, offset))
    return (
        join_lookup(
            lines.select("*", split_key),
            split_offsets,
            "split",
            headroom=OFFSET_HEADROOM,
        )
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .select(
            "file_id", "line_no", *scanned_lines.drop("file_id", "split_start").columns
        )
    )


def _strip_carriage_return(column: str) -> Column:
    line = F.col(column)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _select_with_split_metadata(text_df: DataFrame, line: Column) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        line.alias("line_text"),
    )
