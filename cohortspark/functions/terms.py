"""Term and aid-year codes.

A term code consists of a year, a season (1 spring, 2 summer, 3 fall) and a session: 202330 is the main term of fall
2023. Codes are compared as strings, so malformed codes are still sortable and never cause a cast error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, substring

SPRING = "1"
FALL = "3"

# Suffixes (season and session) of the cutoff terms for a census year's history.
END_OF_SUMMER = "29"
MAIN_FALL = "30"
TRANSFER_DEADLINE = "32"
END_OF_FALL = "39"

# Sentinel term code for credit earned before entry.
PRE_ENTRY_TERM = "100000"


def census_term(suffix: str) -> Column:
    """Build a term code from the row's `census_year` and `suffix`."""
    return expr(f"STRING(census_year) || '{suffix}'")


def season_of(term_col: str) -> Column:
    """Extract the year and season from a term code, dropping the session."""
    return substring(term_col, 1, 5)


def is_fall(term_col: str) -> Column:
    return substring(term_col, 5, 1) == FALL


def is_main_fall(term_col: str) -> Column:
    return substring(term_col, 5, 2) == MAIN_FALL


def year_of(term_col: str) -> Column:
    """Extract the year from a term code; null unless the code starts with four digits."""
    return regexp_extract(term_col, r"\A[0-9]{4}", 0).try_cast("int")


def year_of_main_fall(term_col: str) -> Column:
    """Extract the census year from a main fall term code; null for any other code."""
    year = f"try_cast(left({term_col}, length({term_col}) - {len(MAIN_FALL)}) AS INT)"
    return expr(f"IF({term_col} = STRING({year}) || '{MAIN_FALL}', {year}, NULL)")


def aid_year(year: str) -> Column:
    """Return the code of the aid year that starts in the fall of `year`: 2324 for 2023, 9900 for 1999."""
    start_year = f"pmod({year}, 100)"
    return expr(f"lpad(STRING({start_year} * 100 + ({start_year} + 1) % 100), 4, '0')")
