"""Parse numbered CSV lines into typed rows.

Input rows are ``(file_id, line_no, line_text)`` in any order and partitioning, so a file of any
size can be parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.csv_text import field_text, has_unclosed_quote, split_fields
from reelmart.functions.numbers import RATING_TYPE, parse_integer, parse_rating
from reelmart.operators.cleaning import STAGED_COLUMN_MAPPING, rename_columns
from reelmart.operators.skew import join_lookup

# Source column names of a movie catalogue file.
MOVIE_COLUMNS = ("movieId", "title", "genres")

# Rating fields in positional order, each mapped to its data type and validating parser.
RATING_FIELDS = {
    "user_id": ("bigint", parse_integer),
    "movie_id": ("bigint", parse_integer),
    "rating": (RATING_TYPE, parse_rating),
    "rating_timestamp": ("bigint", parse_integer),
}

# Fast path: nearly all lines match this pattern and can be cast without per-field validation.
_PLAIN_RATING_LINE_PATTERN = r"\A[0-9]++,[0-9]++,[0-9]\.[0-9],[0-9]++\z"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``(file_id, movie_id, title, genres)`` using each file's header.

    Missing columns, empty fields and non-integer ids become null. Text values are unchanged.
    """
    header = F.regexp_replace("line_text", _BYTE_ORDER_MARK, "")
    column_positions = (
        lines.filter(F.col("line_no") == 1)
        .select("file_id", F.transform(split_fields(header), field_text).alias("names"))
        .select(
            "file_id", *(_position(name).alias(f"{name}_at") for name in MOVIE_COLUMNS)
        )
    )
    records = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    fields = {
        name: F.try_element_at("fields", F.col(f"{name}_at")) for name in MOVIE_COLUMNS
    }
    return (
        join_lookup(records, column_positions, "file_id")
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(
            "file_id",
            *(field_text(field).alias(name) for name, field in fields.items()),
        )
        .transform(rename_columns)
        .withColumn("movie_id", parse_integer(F.col("movie_id")))
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse the four rating fields of each line by position and add them as columns.

    ``reason`` is null for a well-formed line. For a malformed line it is ``field_count`` or the
    name of the first invalid field. ``line_text`` is retained only for malformed lines.
    """
    line = F.col("line_text")
    is_plain = F.col("is_plain")
    text_cols, typed_cols = {}, {}
    for index, (name, (data_type, parse)) in enumerate(RATING_FIELDS.items()):
        field = F.get("fields", index)
        text = F.col(f"{name}_text")
        text_cols[f"{name}_text"] = F.when(is_plain, field).otherwise(field_text(field))
        typed_cols[name] = F.when(is_plain, text.try_cast(data_type)).otherwise(
            parse(text)
        )
    has_wrong_field_count = (
        F.size("fields") != len(RATING_FIELDS)
    ) | has_unclosed_quote(line)
    reason = F.when(has_wrong_field_count, "field_count")
    for name in RATING_FIELDS:
        reason = reason.when(
            F.col(name).isNull() & F.col(f"{name}_text").isNotNull(), name
        )
    return (
        lines.withColumn("fields", split_fields(line))
        .withColumn("is_plain", line.rlike(_PLAIN_RATING_LINE_PATTERN))
        .withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .withColumn("line_text", F.when(F.col("reason").isNotNull(), line))
        .drop("fields", "is_plain", *text_cols)
    )


def filter_well_formed_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("file_id", *RATING_FIELDS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line_text", "reason"
    )


def failed_files(parsed: DataFrame) -> DataFrame:
    """Return each failed file's malformed line count and first error's line number and reason."""
    return (
        malformed_lines(parsed)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("malformed_lines"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("reason", "line_no").alias("first_reason"),
        )
    )


def exclude_failed_files(parsed: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the well-formed ratings from files not listed in ``failures``."""
    ratings = filter_well_formed_ratings(parsed)
    return join_lookup(ratings, failures.select("file_id"), "file_id", "left_anti")


def _position(column: str) -> Column:
    """Return the first 1-based position of the column or its alias in the header ``names``."""
    aliases = sorted({column, STAGED_COLUMN_MAPPING.get(column, column)})
    positions = [
        F.nullif(F.array_position("names", name), F.lit(0)) for name in aliases
    ]
    return F.array_min(F.array(*positions)).cast("int")
