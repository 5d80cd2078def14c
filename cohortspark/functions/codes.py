"""Predicates, mappings and bitmasks for categorical codes."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    expr,
    getbit,
    lit,
    try_element_at,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def first_match(rules: Mapping[object, Column]) -> Column:
    """Return the key of the first rule whose condition is true, or null if none match."""
    (outcome, condition), *remaining_rules = rules.items()
    case_expr = when(condition, outcome)
    for outcome, condition in remaining_rules:
        case_expr = case_expr.when(condition, outcome)
    return case_expr


def recode(code: Column, groups: Mapping[str | int, Sequence[str]]) -> Column:
    """Map `code` to the name of the group that contains it, or null if it is unmapped."""
    map_entries = ", ".join(
        f"{member!r}, {name!r}" for name, codes in groups.items() for member in codes
    )
    return try_element_at(expr(f"map({map_entries})"), code)


def collect_bitmask(position: Column) -> Column:
    """Aggregate small integer positions into a bitmask. Unlike `collect_set`, this uses hash aggregation."""
    return bit_or(call_function("shiftleft", lit(1), position))


def members(bitmask_col: str, choices: Sequence) -> Column:
    """Decode `bitmask_col` into an array of the `choices` whose bits are set."""
    return F.filter(
        lit(list(choices)), lambda _, position: getbit(bitmask_col, position) == 1
    )
