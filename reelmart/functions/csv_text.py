"""Expressions for parsing and formatting CSV lines.

Spark's CSV reader assumes one column order for all files and can't report which field is malformed,
so the loaders parse raw lines. Quotes are doubled inside quoted fields; backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"\G({_QUOTED}|[^,]*+),"
_RECORD_AND_LINE_END = r'\G((?:"[^"]*+"|[^"\n]++)*+)\n'


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote a field from ``split_fields``. Empty fields, quoted or not, become null."""
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(is_quoted, unquoted).otherwise(field))


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def format_record(*values: Column) -> Column:
    """Format a CSV record, quoting only values that contain a comma, quote or line break."""
    return F.concat_ws(",", *(_format_field(value.cast("string")) for value in values))


def split_records(text: Column) -> Column:
    """Split a file's contents into CSV records, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(text, F.lit(_RECORD_AND_LINE_END))


def _format_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )
