from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, transform

from cohortspark.functions import dates, numbers, terms


def evaluate_expression(spark, expression, **columns):
    literals = {
        name: dates.timestamp_ntz_literal(v) if isinstance(v, datetime) else lit(v)
        for name, v in columns.items()
    }
    return spark.range(1).withColumns(literals).select(expression).first()[0]


@pytest.mark.parametrize(
    ("start", "end", "places", "expected"),
    [
        ("2023-08-15", "2023-02-15T23:00", 1, -6.0),
        ("2023-08-31", "2023-02-28", 1, -6.0),
        ("2023-08-30", "2023-02-28", 1, -6.1),
        ("2023-08-01", "2023-08-16T12:00", 0, 1.0),
        ("2023-08-01", "2023-08-16T11:59:59.999999", 0, 0.0),
        ("2023-08-01", "2023-03-16T12:00", 0, -5.0),
        ("2023-08-01", "2023-03-16T12:00:01", 0, -4.0),
        ("2023-08-01", "2023-09-05T15:36", 1, 1.2),
    ],
)
def test_months_from_rounds_exactly_and_ignores_dst(
    spark, start, end, places, expected
):
    timestamps = {"a": datetime.fromisoformat(start), "b": datetime.fromisoformat(end)}
    assert (
        evaluate_expression(spark, dates.months_from("a", "b", places), **timestamps)
        == expected
    )


@pytest.mark.parametrize(
    ("day", "expected"), [(datetime(2023, 2, 28), 18), (datetime(2023, 3, 1), 19)]
)
def test_age_at_handles_leap_day_birth_date(spark, day, expected):
    assert (
        evaluate_expression(
            spark, dates.age_at("born", "day"), born=datetime(2004, 2, 29), day=day
        )
        == expected
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    # Synthetic inputs, including deliberately malformed strings.
    expected = {" 3.5 ": 3.5, "4.": 4.0, "+.5": 0.5, "-1": -1.0}
    expected |= dict.fromkeys(
        [
            "",
            ".",
            "3,4",
            "1e2",
            "NaN",
            "3.5\n",
            "\t3",
            "３",
            "1.2.3",
            "9" * 50_000 + "x",
        ]
    )
    parsed = transform("texts", numbers.parse_number)
    assert evaluate_expression(spark, parsed, texts=list(expected)) == list(
        expected.values()
    )


def test_parse_identifier_accepts_only_digits_within_bigint_range(spark):
    expected = {
        " 007 ": 7,
        "0" * 40 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "+5": None,
        "5.0": None,
    }
    parsed = transform("texts", numbers.parse_identifier)
    assert evaluate_expression(spark, parsed, texts=list(expected)) == list(
        expected.values()
    )


def test_divide_and_round_avoids_double_rounding(spark):
    operands = [lit(value).cast("decimal(38,3)") for value in (31_234_996, 10_000_000)]
    assert evaluate_expression(
        spark, numbers.divide_and_round(*operands, 3)
    ) == Decimal("3.123")


@pytest.mark.parametrize(
    ("year", "expected"), [(2023, "2324"), (1999, "9900"), (2000, "0001")]
)
def test_aid_year(spark, year, expected):
    assert evaluate_expression(spark, terms.aid_year("year"), year=year) == expected


@pytest.mark.parametrize(
    ("term", "expected"),
    [("202330", 2023), ("202331", None), (" 202330", None), ("30", None)],
)
def test_year_of_main_fall(spark, term, expected):
    assert (
        evaluate_expression(spark, terms.year_of_main_fall("term"), term=term)
        == expected
    )
