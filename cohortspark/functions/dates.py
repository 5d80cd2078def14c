"""Date arithmetic on local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MONTH = 31 * 86_400 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def epoch_micros(timestamp_col: str) -> Column:
    return expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {timestamp_col})")


def from_epoch_seconds(seconds: Column) -> Column:
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def months_from(start: str, end: str, scale: int) -> Column:
    """Return the months from column `start` to column `end`, rounded half away from zero to `scale` places.

    The result is negative if `end` is earlier. The fractional part assumes a 31-day month and is zero when both
    dates have the same day of month or are month ends. Spark's `months_between` uses the same rule, but converts
    through the session time zone and sums floating-point fractions, which shifts results near a DST transition
    or a rounding boundary. This implementation counts integer microseconds and divides once before rounding.
    """

    def micros_since_month_start(timestamp_col: str) -> str:
        return f"timestampdiff(MICROSECOND, CAST(trunc({timestamp_col}, 'month') AS TIMESTAMP_NTZ), {timestamp_col})"

    is_aligned = f"day({start}) = day({end}) OR (DATE({start}) = last_day({start}) AND DATE({end}) = last_day({end}))"
    whole_months = f"(year({end}) - year({start})) * 12 + month({end}) - month({start})"
    remainder_micros = f"IF({is_aligned}, 0, {micros_since_month_start(end)} - {micros_since_month_start(start)})"
    return expr(
        f"round((({whole_months}) * {MICROS_PER_MONTH} + {remainder_micros}) / {MICROS_PER_MONTH // 10**scale}) / {10**scale}"
    )


def age_at(birth_date: str, as_of: str) -> Column:
    """Return the age in whole years at `as_of`. A February 29 birthday counts as March 1 in non-leap years."""
    before_birthday = f"month({as_of}) * 100 + day({as_of}) < month({birth_date}) * 100 + day({birth_date})"
    return expr(f"year({as_of}) - year({birth_date}) - INT({before_birthday})")
