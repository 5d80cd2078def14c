"""Discrete-time survival analysis with right censoring and competing risks.

A spell is a row with a `duration` in periods, starting at 1, and an event type in `ending`, which is null if the spell
is censored after that period. Spells are aggregated once, by group, duration and event type. All other calculations
use the resulting life table, which has one row per group and period regardless of the number of spells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    lag,
    lit,
    product,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)


def build_life_table(
    spells: DataFrame, by: Sequence[str], event_types: Sequence[str]
) -> DataFrame:
    """Count the spells at risk (`n_at_risk`) and the events of each type (`n_<event_type>`) per group and `period`.

    Events not in `event_types` are treated as censored. Spells without a positive duration are excluded, as they were
    never at risk.
    """
    counts = (
        spells.filter("duration > 0")
        .groupBy(*by, "duration", "ending")
        .agg(count("*").alias("n"))
    )

    def count_events(event_type: str) -> Column:
        is_event = (col("period") == col("duration")) & (col("ending") == event_type)
        return F.sum(when(is_event, col("n")).otherwise(0)).alias(f"n_{event_type}")

    exploded = counts.withColumn("period", explode(sequence(lit(1), "duration")))
    return exploded.groupBy(*by, "period").agg(
        F.sum("n").alias("n_at_risk"), *map(count_events, event_types)
    )


def _incidence_std_error(event_type: str, periods: Column) -> Column:
    """Compute the delta-method standard error of the cumulative incidence over `periods`.

    The variance is expressed as a sum of squares so that rounding errors cannot make it negative.
    """

    def add_variance_term(acc: Column, period: Column) -> Column:
        p_event, p_competing, p_no_event, prev_survival = (
            period[name] for name in ("own", "other", "neither", "before")
        )
        later_incidence = coalesce(
            try_divide(col(event_type) - period[event_type], p_no_event), lit(0.0)
        )
        numerator = (
            p_event * p_competing * prev_survival**2
            + p_event * p_no_event * (prev_survival - later_incidence) ** 2
            + p_competing * p_no_event * later_incidence**2
        )
        return acc + numerator / period["n_at_risk"]

    return sqrt(aggregate(periods, lit(0.0), add_variance_term))


def with_incidence(
    life_table: DataFrame, by: Sequence[str], event_types: Sequence[str]
) -> DataFrame:
    """Add the survival probability (`ongoing`) and each event type's cumulative incidence at the end of each period.

    These are the Kaplan-Meier (1958) and Aalen-Johansen (1978) estimates, and they sum to 1. Each estimate has a
    standard error in `se_<name>`; `se_ongoing` uses Greenwood's formula.
    """
    period_window = Window.partitionBy(*by).orderBy("period")
    cumulative_window = period_window.rowsBetween(Window.unboundedPreceding, 0)
    n_at_risk = col("n_at_risk")
    n_all_events = sum(col(f"n_{event_type}") for event_type in event_types)
    p_no_event = (n_at_risk - n_all_events) / n_at_risk
    relative_variance = coalesce(
        F.sum(try_divide(n_all_events / n_at_risk, n_at_risk - n_all_events)).over(
            cumulative_window
        ),
        lit(0.0),
    )
    curves = life_table.withColumn(
        "ongoing", product(p_no_event).over(cumulative_window)
    ).withColumns(
        {
            "se_ongoing": col("ongoing") * sqrt(relative_variance),
            "before": lag("ongoing", 1, 1.0).over(period_window),
        }
    )
    for event_type in event_types:
        n_events = col(f"n_{event_type}")
        rates = (
            (n_events / n_at_risk).alias("own"),
            ((n_all_events - n_events) / n_at_risk).alias("other"),
            p_no_event.alias("neither"),
        )
        periods_to_date = collect_list(
            struct(*rates, "before", "n_at_risk", event_type)
        ).over(cumulative_window)
        curves = (
            curves.withColumn(
                event_type,
                F.sum(col("before") * n_events / n_at_risk).over(cumulative_window),
            )
            .withColumn("so_far", periods_to_date)
            .withColumn(
                f"se_{event_type}", _incidence_std_error(event_type, col("so_far"))
            )
        )
    return curves.drop("before", "so_far")


def log_rank_test(
    life_table: DataFrame, by: Sequence[str], arm: str, event_type: str
) -> DataFrame:
    """Run a log-rank test (Mantel, 1966) of each `arm` against the rest of its group, for one event type.

    `n_expected` is the arm's expected event count under the null hypothesis that all arms have the same hazard in
    every period. `z` is approximately normal under that hypothesis, and `hazard_ratio` is Peto's estimate. Both are
    null when no comparison is possible.
    """
    period_window = Window.partitionBy(*by, "period")
    event_col = f"n_{event_type}"
    total_at_risk = F.sum("n_at_risk").over(period_window)
    total_events = F.sum(event_col).over(period_window)
    at_risk_share = col("n_at_risk") / total_at_risk
    tie_correction = try_divide(total_at_risk - total_events, total_at_risk - 1)
    periods = life_table.withColumns(
        {
            "expected": total_events * at_risk_share,
            "variance": total_events
            * at_risk_share
            * (1 - at_risk_share)
            * tie_correction,
        }
    )
    excess_events = F.sum(col(event_col) - col("expected"))
    variance = F.sum("variance")
    return periods.groupBy(*by, arm).agg(
        F.max("n_at_risk").alias("n_spells"),
        F.sum(event_col).alias("n_observed"),
        F.sum("expected").alias("n_expected"),
        exp(try_divide(excess_events, variance)).alias("hazard_ratio"),
        try_divide(excess_events, sqrt(variance)).alias("z"),
    )
