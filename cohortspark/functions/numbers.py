"""Numeric parsing, safe division and deterministic random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    expr,
    lit,
    shiftrightunsigned,
    trim,
    try_divide,
    when,
    xxhash64,
)

HOURS_TOTAL_TYPE = "decimal(22,3)"
MONEY_TOTAL_TYPE = "decimal(22,2)"


def parse_number(text: Column) -> Column:
    """Parse space-padded ASCII digits with an optional sign and decimal point as a double; null if malformed."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)\z"),
        trimmed.try_cast("double"),
    )


def parse_identifier(text: Column) -> Column:
    """Parse space-padded ASCII digits as a bigint; null if malformed or on overflow."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[0-9]++\z"), trimmed.try_cast("long"))


def to_thousandths(column: str) -> Column:
    """Convert a scale-3 decimal to integer thousandths, which sum as exactly as decimals and much faster."""
    return expr(f"BIGINT({column} * 1000)")


def from_thousandths(total: Column) -> Column:
    return (total * expr("0.001BD")).cast(HOURS_TOTAL_TYPE)


def divide_and_round(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return the decimal quotient rounded half away from zero to `scale` places; null if the divisor is 0.

    Spark divides high-precision decimals to only six places, which would cause double rounding. Casting both
    operands to a lower precision first preserves sixteen places.
    """
    quotient = try_divide(
        dividend.cast(HOURS_TOTAL_TYPE), divisor.cast(HOURS_TOTAL_TYPE)
    )
    return F.round(quotient, scale).cast(f"decimal(22,{scale})")


def deterministic_uniform(seed: int, salt: str, *keys: str) -> Column:
    """Hash the row's keys to a uniform value in [0, 1) that is stable across task retries and reruns."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *keys), 11) / float(2**53)


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, x: total + x)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
