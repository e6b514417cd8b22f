"""Test column functions on edge cases that a naive expression gets wrong."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.functions import csv_text, dates, numbers, text
from reelmart.session import create_local_df
from tests.helpers import (
    to_epoch_seconds,
    make_ratings_df,
    to_decimal_rating,
    to_sorted_tuples,
)


@pytest.fixture
def x(spark):
    """Return the input column used by ``assert_expression_results``."""
    return F.col("x")


def assert_expression_results(spark, input_type, expression, cases):
    """Assert that ``expression`` maps each input in ``cases`` to its expected output."""
    df = create_local_df(spark, [(value,) for value in cases], f"x {input_type}")
    assert {row[0]: row[1] for row in df.select("x", expression).collect()} == cases


def test_mean_is_rounded_once_and_half_up(spark):
    values = {1: [3.0] * 991 + [3.5] * 10, 2: [4.0] * 6 + [4.5] * 2}
    ratings_df = make_ratings_df(
        spark, [(1, movie, v, 0) for movie in values for v in values[movie]]
    )
    totals_df = ratings_df.groupBy("movie_id").agg(*numbers.rating_totals())
    means_df = totals_df.select("movie_id", numbers.mean_rating())
    assert to_sorted_tuples(means_df) == [(1, Decimal("3.00")), (2, Decimal("4.13"))]


def test_mean_of_trillions_of_ratings_does_not_overflow(spark):
    rows = [(10**13, Decimal("44950000000000.0")), (0, Decimal("0.0"))]
    totals_df = create_local_df(
        spark, rows, f"num_ratings bigint, rating_sum {numbers.RATING_SUM_TYPE}"
    )
    assert to_sorted_tuples(totals_df.select(numbers.mean_rating())) == [
        (None,),
        (Decimal("4.50"),),
    ]


def test_ratings_are_rounded_on_parsing(spark, x):
    valid = {"0.45": 0.5, "5.04": 5.0, "-0.45": -0.5, "9.949": 9.9}
    valid |= {" 4 ": 4.0, ".5": 0.5, "+3.": 3.0}
    invalid = ["9.95", "10.0", "1e0", "NaN", ".", " ", "3,5", "\t3", "3\n", "٣"]
    cases = {
        raw: to_decimal_rating(value) for raw, value in valid.items()
    } | dict.fromkeys(invalid)
    assert_expression_results(spark, "string", numbers.parse_rating(x), cases)


def test_parse_integer_accepts_only_base10_values_in_bigint_range(spark, x):
    valid = {" -5 ": -5, "+007": 7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [str(2**63), "1.0", "1 2", "", "-", "0x1"]
    assert_expression_results(
        spark, "string", numbers.parse_integer(x), valid | dict.fromkeys(invalid)
    )


def test_only_spaces_are_trimmed_from_titles(spark, x):
    assert_expression_results(
        spark,
        "string",
        text.trim_title(x),
        {" a  b ": "a  b", "\ta\xa0": "\ta\xa0", "  ": ""},
    )


def test_split_genres_preserves_raw_tokens(spark, x):
    cases = {"A||A": ["A", "", "A"], " a|": [" a", ""], "": None, None: None}
    assert_expression_results(spark, "string", text.split_genres(x), cases)


def test_release_year_matches_only_at_end_of_title(spark, x):
    invalid = [
        "A (1994)\t",
        "A (1994)\n",
        "A (994)",
        "A (19945)",
        "A (١٩٩٤)",
        "(1994) A",
    ]
    assert_expression_results(
        spark,
        "string",
        text.release_year(x),
        {"A (B) (1961)": 1961} | dict.fromkeys(invalid),
    )


def test_days_begin_at_midnight_utc(spark, x):
    midnight = to_epoch_seconds("2023-03-01")
    cases = {
        midnight: date(2023, 3, 1),
        midnight - 1: date(2023, 2, 28),
        -1: date(1969, 12, 31),
    }
    assert_expression_results(
        spark, "bigint", dates.utc_date(dates.epoch_to_timestamp(x)), cases
    )


def test_calendar_attributes(spark, x):
    functions = (
        dates.date_key,
        dates.month_name,
        dates.quarter_label,
        dates.weekday_name,
    )
    attributes = F.struct(*(function(x) for function in functions), dates.is_weekend(x))
    cases = {
        date(2003, 3, 2): (20030302, "March    ", "Q1", "Sunday   ", True),
        date(2020, 9, 30): (20200930, "September", "Q3", "Wednesday", False),
    }
    assert_expression_results(spark, "date", attributes, cases)


def test_month_numbers_round_trip(spark, x):
    cases = {date(2023, 12, 31): date(2023, 12, 1), date(2024, 1, 1): date(2024, 1, 1)}
    assert_expression_results(
        spark, "date", dates.month_from_number(dates.month_number(x)), cases
    )


def test_parse_period_accepts_only_dates_and_year_months(spark, x):
    valid = {"2023-7": date(2023, 7, 1), "2023-07-4": date(2023, 7, 4)}
    invalid = [
        "2023",
        "2023-02-30",
        "2023-13",
        " 2023-04",
        "2023-04\n",
        "2023-04-01T00:00",
        "0000-01",
    ]
    assert_expression_results(
        spark, "string", dates.parse_period(x), valid | dict.fromkeys(invalid)
    )


def test_csv_parsing_matches_standard_library(spark, x):
    rng = random.Random(1)
    cases = {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('ab ,"\\é', k=rng.randint(0, 5))) for _ in range(3)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases[buffer.getvalue()] = [field or None for field in fields]
    assert_expression_results(
        spark,
        "string",
        F.transform(csv_text.split_fields(x), csv_text.field_text),
        cases,
    )


def test_csv_parsing_handles_long_fields_and_unescaped_quotes(spark, x):
    long_text = 'a "b", ' * 50_000
    cases = {
        '1,"{}"'.format(long_text.replace('"', '""')): ["1", long_text],
        '1,12" Single,x': ["1", '12" Single', "x"],
    }
    assert_expression_results(
        spark,
        "string",
        F.transform(csv_text.split_fields(x), csv_text.field_text),
        cases,
    )


def test_format_record_uses_minimal_quoting(spark, x):
    cases = {
        " a ": " a ,1",
        "": ",1",
        None: ",1",
        'a"b': '"a""b",1',
        "a,\nb": '"a,\nb",1',
    }
    assert_expression_results(
        spark, "string", csv_text.format_record(x, F.lit(1)), cases
    )
