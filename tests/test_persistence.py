"""Tests for life tables, cumulative incidence curves, log-rank tests and first enrolment spells."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from cohortspark.operators.staging import create_small_dataframe
from cohortspark.operators.survival import (
    build_life_table,
    log_rank_test,
    with_incidence,
)
from cohortspark.plans.persistence import EVENT_TYPES, build_first_enrolment_spells
from cohortspark.sources.records import StudentRecords
from tests.campus import census_row, person, write_campus
from tests.samples import to_pandas
from tests.support import collect_sorted_rows


def table_of(spark, spells):
    return build_life_table(
        create_small_dataframe(spark, spells, "arm int, duration int, ending string"),
        ["arm"],
        EVENT_TYPES,
    )


def build_incidence_curves(spark, spells):
    return to_pandas(
        with_incidence(table_of(spark, spells), ["arm"], EVENT_TYPES), "arm", "period"
    )


def simulate_spells(
    n_arms: int, arm_size: int, watched: tuple[int, int]
) -> list[tuple]:
    """Simulate spells where 20% leave and 10% graduate per period, censored at a random time in the `watched` range."""
    rng = np.random.default_rng(5)
    n_spells = n_arms * arm_size
    event_times = rng.geometric(0.3, n_spells)
    censor_times = rng.integers(*watched, n_spells)
    events = np.where(
        event_times <= censor_times,
        rng.choice(EVENT_TYPES, n_spells, p=[2 / 3, 1 / 3]),
        None,
    )
    return list(
        zip(
            (np.arange(n_spells) % n_arms).tolist(),
            np.minimum(event_times, censor_times).tolist(),
            events.tolist(),
        )
    )


def test_uncensored_spells_give_sample_proportions_with_binomial_standard_errors(spark):
    spells = simulate_spells(1, 300, watched=(1_000, 1_001))
    for row in build_incidence_curves(spark, spells).to_dict("records"):
        states = [
            event if duration <= row["period"] else "ongoing"
            for _, duration, event in spells
        ]
        for state in ("ongoing", *EVENT_TYPES):
            proportion = states.count(state) / len(spells)
            standard_error = np.sqrt(proportion * (1 - proportion) / len(spells))
            assert (row[state], row[f"se_{state}"]) == pytest.approx(
                (proportion, standard_error)
            )


def test_censoring_does_not_bias_estimates_or_standard_errors(spark):
    curves = build_incidence_curves(spark, simulate_spells(400, 250, watched=(1, 8)))
    np.testing.assert_allclose(curves.ongoing + curves.left + curves.graduated, 1)
    period_4 = curves[curves.period == 4]
    survival = 0.7**4
    for state, expected in {
        "ongoing": survival,
        "left": (1 - survival) * 2 / 3,
        "graduated": (1 - survival) / 3,
    }.items():
        assert period_4[state].mean() == pytest.approx(expected, abs=0.005)
        assert (
            0.92
            < (
                (period_4[state] - expected).abs() < 1.96 * period_4[f"se_{state}"]
            ).mean()
            < 0.98
        )


def test_life_table_includes_every_period_and_handles_edge_cases(spark):
    spells = [
        (None, 3, "left"),
        (None, 3, "left"),
        (None, 1, "moved"),
        (1, 0, "left"),
        (1, None, "left"),
    ]
    assert collect_sorted_rows(table_of(spark, spells)) == [
        (None, 1, 3, 0, 0),
        (None, 2, 2, 0, 0),
        (None, 3, 2, 2, 0),
    ]
    assert build_incidence_curves(spark, []).empty


def test_log_rank_matches_exact_permutation_mean_and_variance(spark):
    spells = simulate_spells(3, 5, watched=(2, 8))
    for arm, _, observed, expected, _, z in collect_sorted_rows(
        log_rank_test(table_of(spark, spells), [], "arm", "left")
    ):
        mean = variance = 0
        for period in range(1, 8):
            at_risk = [
                spell_arm == arm
                for spell_arm, duration, _ in spells
                if duration >= period
            ]
            event_counts = list(
                map(
                    sum,
                    combinations(
                        at_risk, sum(spell[1:] == (period, "left") for spell in spells)
                    ),
                )
            )
            mean = mean + np.mean(event_counts)
            variance = variance + np.var(event_counts)
        assert observed == sum(
            spell_arm == arm and event == "left" for spell_arm, _, event in spells
        )
        assert (expected, z) == pytest.approx(
            (mean, (observed - mean) / np.sqrt(variance))
        )


def test_log_rank_statistic_is_null_for_single_arm(spark):
    life_table_df = table_of(spark, [(1, 1, "left"), (1, 2, None)])
    assert collect_sorted_rows(log_rank_test(life_table_df, [], "arm", "left")) == [
        (1, 2, 1, 1.0, None, None)
    ]


def test_first_spells_end_at_first_enrolment_gap_and_include_only_new_students(
    spark, tmp_path
):
    enrolled_terms = {
        1: ["202230", "202310", "202410"],
        2: ["202230", "202310"],
        3: ["202430", "202510", "202530", "202610"],
        4: ["202210", "202230"],
        5: ["202130", "202210", "202230"],
        6: ["202530"],
    }
    census_years = {1: 2022, 2: 2022, 3: 2024, 4: 2022, 5: 2022, 6: 2025}
    source = write_campus(
        tmp_path,
        persons=map(person, enrolled_terms),
        census=[
            census_row(pidm, year, credit_hrs=6 * pidm)
            for pidm, year in census_years.items()
        ],
        registrations=[
            (pidm, term, "10001", "UG", "RE")
            for pidm, terms in enrolled_terms.items()
            for term in terms
        ],
        degree_records=[(1, "2024-05-10", "AW"), (2, "2023-05-10", "AW")],
    )
    assert collect_sorted_rows(
        build_first_enrolment_spells(StudentRecords(spark, source)),
        "pidm",
        "duration",
        "ending",
        "course_load",
    ) == [
        (1, 2, "left", "part_time"),
        (2, 2, "graduated", "full_time"),
        (3, 2, None, "full_time"),
    ]
