"""Document loading, deduplication and tokenization helpers shared by all operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.skew import join_lookup
from reelmart.scratch import materialize
from reelmart.session import configure
from reelmart.sources.filesystem import escape_glob

# Matches tokens delimited by ASCII whitespace.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

# Matches runs of digits, a-z and non-ASCII characters. A-Z must be lowercased first.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Broadcast threshold multiplier for id tables: each 8-byte id avoids shuffling a whole row.
ID_HEADROOM = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` value per id.

    All columns are preserved. Duplicate detection reads only the id column, and only rows with
    duplicate ids are shuffled.
    """
    df = df.filter(F.col(key_col).isNotNull())
    duplicate_ids = (
        df.groupBy(key_col)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select(key_col)
    )
    if duplicate_ids.count() == 0:
        return df
    duplicate_ids = materialize(duplicate_ids)
    row = F.col("row")
    deduplicated = (
        join_lookup(_pack_rows(df, key_col), duplicate_ids, key_col, "left_semi")
        .groupBy(key_col)
        .agg(F.max_by(row, F.struct(row[content_col], F.to_json(row))).alias("row"))
    )
    return exclude_ids(df, duplicate_ids, key_col).union(deduplicated.select("row.*"))


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` after applying ``deduplicate_by_id`` and ``sanitize_text``."""
    deduplicated = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    )
    return deduplicated.select("doc_id", sanitize_text("text").alias("text"))


def exclude_ids(df: DataFrame, ids: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Anti-join ``df`` against ``ids`` on ``key_col``, leaving its columns unchanged."""
    filtered = join_lookup(
        _pack_rows(df, key_col), ids.select(key_col), key_col, "left_anti", ID_HEADROOM
    )
    return filtered.select("row.*")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column | str, pattern: str) -> Column:
    """Lowercase ASCII letters only, then extract all matches of ``pattern``."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _pack_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Select the join key and the full row as a struct to avoid column name collisions in joins."""
    return df.select(key_col, F.struct("*").alias("row"))
