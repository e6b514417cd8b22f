"""Exact arithmetic on ratings.

Aggregates store a count and a sum rather than a mean. Both are additive across groups and loads,
so the mean is rounded only once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_TYPE = "decimal(2,1)"
RATING_SUM_TYPE = "decimal(18,1)"

_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_PLAIN_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, ignoring surrounding spaces; null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_rating(text: Column) -> Column:
    """Parse a plain decimal, rounding half away from zero to one decimal place.

    Scientific notation, ``NaN`` and magnitudes that round above 9.9 return null.
    """
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(RATING_TYPE))


def rating_totals() -> list[Column]:
    """Return the ``num_ratings`` and ``rating_sum`` aggregates over the ``rating`` column."""
    # A plain sum of decimal(2,1) overflows near 25 billion ratings. Casting to decimal(8,1) gives
    # an 18-digit sum, the highest precision that Spark still accumulates as 64-bit integers.
    return [
        F.count("rating").alias("num_ratings"),
        F.sum(F.col("rating").cast("decimal(8,1)")).alias("rating_sum"),
    ]


def merged_totals() -> list[Column]:
    """Return the aggregates that merge partial ``rating_totals`` results."""
    return [
        F.sum("num_ratings").alias("num_ratings"),
        F.sum("rating_sum").cast(RATING_SUM_TYPE).alias("rating_sum"),
    ]


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", numerator, F.lit(denominator))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(position, F.lit(64)).cast("int")
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide non-negative integers, rounding half-up to ``scale`` decimal places.

    The ratio must be below ten. Division by zero returns null.
    """
    unscaled = integer_divide(
        numerator * (2 * 10**scale) + denominator,
        F.when(denominator > 0, denominator * 2),
    )
    scaled = unscaled.cast(f"decimal({scale + 1},0)") * F.lit(Decimal(1).scaleb(-scale))
    return scaled.cast(f"decimal({scale + 1},{scale})")


def tenths(value: Column) -> Column:
    """Convert a decimal with scale 1 to an integer number of tenths."""
    return (value * 10).cast("bigint")


def rating_precedence() -> Column:
    """Return an ordering key that is greatest for the latest rating, with ties going to the higher.

    Timestamp and rating are packed into one integer, since a struct forces sort-based aggregation.
    """
    return F.unix_micros("rating_time") * 100 + tenths(F.col("rating"))


def mean_rating(sum_col: str = "rating_sum", count_col: str = "num_ratings") -> Column:
    """Compute the exact mean, rounded half-up to two decimal places.

    ``round(avg(rating), 2)`` would round twice, turning a mean of 3.004995 into 3.01.
    """
    return rounded_ratio(tenths(F.col(sum_col)), F.col(count_col) * 10, 2)
