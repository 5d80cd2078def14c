"""Tests of audits, reports and smaller features against hand-calculated results for a few synthetic students."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cohortspark.catalog import QUERIES
from cohortspark.ml.datasets import CATEGORICAL, NUMERIC, PREDICTORS, ROW_COLUMNS
from tests.campus import census_row, person, write_campus
from tests.support import run_selected_queries

BIOLOGY = {"program_key": "BIO", "admit_term": "202230"}

# Students 1 to 4 enter in 2022: 1 is retained through 2024, 2 graduates that winter, 3 leaves, and 4 returns in 2024.
# Student 5 is a returning professional student in 2023 with grades recorded at other levels. The cohort excludes 6 and 7.
RECORDS = {
    "persons": [
        person(
            1,
            natn_code_legal="QQ",
            addresses=[
                {"atyp": "PR", "stat_code": "WY"},
                {"atyp": "MA", "stat_code": "WY"},
            ],
        ),
        *map(person, (2, 3, 4, 6, 7)),
        person(5, id="A5"),
    ],
    "census": [
        *(census_row(pidm, 2022, **BIOLOGY) for pidm in (1, 1, 2, 3, 4)),
        *(
            census_row(pidm, year, **BIOLOGY)
            for pidm, year in ((1, 2023), (1, 2024), (4, 2024))
        ),
        census_row(5, 2023, id="A5", levl="PF", admit_term="202130", program_key="LAW"),
        census_row(6, 2022, admit_code="C"),
        census_row(7, 2022, admit_code=""),
        census_row(7, 2003),
        census_row(99, 2022),
    ],
    "contacts": [
        (1, " 003 ", "Yes"),
        (2, "3", "yes"),
        (3, "3", None),
        (4, "1", "Yes"),
        (5, "1", "Yes"),
        (6, "+2", "Yes"),
    ],
    "term_gpa": [
        (1, "UG", "T", "100000", 10, 10, 35),
        (2, "UG", "T", "100000", 10, 10, 20),
        (3, "UG", "T", "100000", 10, 10, 15),
        (4, "UG", "T", "100000", 10, 10, 20),
        (1, "UG", "I", "202230", 10, 10, 25),
        (5, "UG", "I", "202030", 3, 3, 3),
        (5, "GR", "I", "202130", 3, 3, 12),
        (5, None, "I", "202230", 6, 6, 12),
        (5, "GR", "I", "202329", 3, 3, 0),
    ],
    "registrations": [
        *[(1, "202230", "1", "UG", "RE", "1", 3)] * 2,
        (1, "202310", "1", "UG", "WP", "1", 4),
        (1, "202310", "2", "UG", "DD", "1", 5),
        (1, "202530", "1", "GR", "RE", "1", 1),
        (2, "202230", "1", "UG", "RE", "ADV", None),
        (3, "202330", "1", "UG", "RE", "ADV", 2),
        (6, "202230", "1", "UG", "RE", "ADV", 3),
    ],
    "student_codes": [
        (1, "attribute", "202330", "BRID"),
        (3, "attribute", "202430", "BRID"),
        (2, "student_type", None, "7"),
        (6, "student_type", "202230", "7"),
        (4, "validation", "202230", "HUH"),
    ],
    "degree_records": [(2, "2022-12-15", "AW"), (3, "2023-12-15", "SO")],
    "aid_awards": [
        (1, "2223", "202230", "PELL", 1_000, 900, "2022-03-10"),
        (1, "2223", "202230", "DIRECT", 2_000, 2_500, "2022-03-31T23:59"),
        (2, "2223", "202230", "PELL", 0, 100.5, "2022-03-01"),
        (3, "2223", "202230", "GONE", 70, 70, "2022-04-01"),
    ],
    "aid_applications": [
        (1, "header", "2223", 1, "EDE", "Y"),
        (1, "income", "2223", 1, "EDE", None, 30_000),
        (2, "header", "2223", 1, "EDE", "Y"),
        (2, "income", "2223", 1, "EDE", None, 10_000),
        (2, "income", "2223", 1, "EDE", None, 90_000),
    ],
    "school_records": [
        (1, " 88 "),
        (2, "88"),
        (2, "88"),
        (3, "---"),
        (None, None),
        (4, "3,4"),
        (4, "0.4"),
        (5, "3", "10000A"),
        (5, "3"),
    ],
    "enrolment_status": [
        (1, "202230", "plain", "2022-05-17", "Y"),
        (1, "202230", "plain", "2022-08-15", "N"),
        (2, "202230", "plain", "2022-05-17T00:00:01", "Y"),
        (2, "202230", "flagged", "2022-08-01", "Y"),
        (3, "202230", "plain", "2022-01-01", "Y"),
        (3, "202230", "plain", "2022-01-01", "N"),
        (3, "202310", "plain", "2022-01-01", "Y"),
    ],
}

EXPECTED = {
    "cohort_exclusion_funnel": [
        (2003, "no_fall_term", 1, 0),
        (2022, "kept", 4, 1),
        (2022, "no_admit_code", 1, 0),
        (2022, "not_degree_seeking", 1, 0),
        (2022, "unknown_id", 1, 0),
        (2023, "kept", 2, 0),
        (2024, "kept", 2, 0),
    ],
    "grain_conflict_audit": [
        (2, 2022, "income_band", 2),
        (3, 2022, "first_generation", 3),
    ],
    "unknown_code_audit": [
        ("aid_awards", "fund_code", "GONE", 1),
        ("census", "program_key", "LAW", 1),
        ("persons", "natn_code_legal", "QQ", 1),
        ("persons", "stat_code", "WY", 2),
        ("registrations", "term_code", "202310", 2),
        ("student_codes", "code", "HUH", 1),
        ("term_gpa", "term_code", "100000", 4),
        ("term_gpa", "term_code", "202329", 1),
    ],
    "school_gpa_value_audit": [
        ("blank", "", 1, 0),
        ("dashes", "---", 1, 1),
        ("ged_score", "3", 1, 1),
        ("not_a_number", "3,4", 1, 1),
        ("too_high", "88", 3, 2),
        ("too_low", "0.4", 1, 1),
    ],
    "level_mismatch_by_program": [(None, "PF", None, 1, 1), (None, "PF", "GR", 1, 1)],
    "flag_leakage_audit": [
        (1, 2022, "started_pave", "202330"),
        (2, 2022, "advantage", None),
    ],
    "returning_without_gpa": [(5, 2023, "202130")],
    "fallback_gpa": [(5, 2023, 2.667)],
    # The 2022 GPAs are 3.5 and 2.0 for retained students, and 1.5 and 2.0 for non-retained students.
    "gpa_rule_metrics": [
        (2022, 2.0, 1, 0, 1, 2, 0.75, 1, 0.5, 2 / 3, 0.875),
        (2022, 2.5, 2, 1, 0, 1, 0.75, 2 / 3, 1, 0.8, 0.875),
        (2022, 3.0, 2, 1, 0, 1, 0.75, 2 / 3, 1, 0.8, 0.875),
        *(
            (2023, cutoff, 0, 0, 0, 1, 1, None, None, None, None)
            for cutoff in (2.0, 2.5, 3.0)
        ),
        (2024, 2.0, 0, 0, 2, 0, 0, None, 0, 0, None),
        *(
            (2024, cutoff, 1, 0, 1, 0, 0.5, 1, 0.5, 2 / 3, None)
            for cutoff in (2.5, 3.0)
        ),
    ],
    "gpa_roc_curve": [
        (1.5, 1, 0, 0.25, 0, 1),
        (2.0, 3, 1, 0.75, 1 / 3, 0.75),
        (3.0, 4, 2, 1, 2 / 3, 2 / 3),
        (3.5, 4, 3, 1, 1, 4 / 7),
    ],
    "retention_rate_rollup": [
        (0, None, None, None, None, 8, 3, 0.375),
        (1, 2022, None, None, None, 4, 2, 0.5),
        (1, 2023, None, None, None, 2, 1, 0.5),
        (1, 2024, None, None, None, 2, 0, 0),
        (2, 2022, "Entering", None, None, 4, 2, 0.5),
        (2, 2023, "Returning", None, None, 2, 1, 0.5),
        (2, 2024, "Returning", None, None, 2, 0, 0),
        (3, 2022, "Entering", "UG", None, 4, 2, 0.5),
        (3, 2023, "Returning", "PF", None, 1, 0, 0),
        (3, 2023, "Returning", "UG", None, 1, 1, 1),
        (3, 2024, "Returning", "UG", None, 2, 0, 0),
        (4, 2022, "Entering", "UG", "Biology", 4, 2, 0.5),
        (4, 2023, "Returning", "PF", None, 1, 0, 0),
        (4, 2023, "Returning", "UG", "Biology", 1, 1, 1),
        (4, 2024, "Returning", "UG", "Biology", 2, 0, 0),
    ],
    "entering_class_outcomes": [
        (2022, 1, 4, 1, 1, 2),
        (2022, 2, 4, 1, 2, 1),
        (2022, 3, 4, 1, 0, 3),
    ],
    "aid_by_income_band": [
        (2022, "$0-30,000", 1, 1, 1, 1, 2_000, 900),
        (2022, "Conflicting", 1, 0, 0, 1, 0, 100.5),
        (2022, "Unknown", 2, 0, 0, 0, 0, 0),
        (2023, "Unknown", 2, 0, 0, 1, 0, 0),
        (2024, "Unknown", 2, 0, 0, 0, 0, 0),
    ],
    # The term starts on August 15, so 90 days before it is May 17.
    "enrolment_at_term_start": [
        (1, "202230", "Y", "N", "N"),
        (2, "202230", "N", "Y", "Y"),
        (3, "202230", "N", "N", "N"),
    ],
    "season_credit_hours": [
        (1, 2022, "20223", 6),
        *(
            (1, year, season, hours)
            for year in (2023, 2024)
            for season, hours in (("20223", 6), ("20231", 4))
        ),
        (2, 2022, "20223", None),
    ],
    "concurrent_course_flag": [(2, 1, 1), (6, 1, 0)],
    "first_generation_link": [
        (1, 1, 2),
        (2, 0, 0),
        (3, 0, 2),
        (3, 1, 1),
        *((pidm, 0, 0) for pidm in (4, 5, 6, 7)),
    ],
    "pseudonymous_numbering": [
        (1, 2022, "S1", 2),
        (1, 2023, "S1", 3),
        (1, 2024, "S1", 4),
        (2, 2022, "S2", 5),
        (3, 2022, "S3", 6),
        (4, 2022, "S4", 7),
        (4, 2024, "S4", 8),
        (5, 2023, "A5", 1),
    ],
    "semester_retention_panel": [
        (1, "20223", 1, 6, 3.5, "continued"),
        (1, "20231", 2, 4, 3.0, "left"),
        (1, "20253", 3, 1, 3.0, "open"),
        (2, "20223", 1, None, 2.0, "graduated"),
        (3, "20233", 1, 2, 1.5, "left"),
    ],
    "stream_credit_hour_velocity": [
        (1, "GR", 1, "20253", 1, 1),
        (1, "UG", 2, "20231", 10, 5),
        (3, "UG", 1, "20233", 2, 2),
        (6, "UG", 1, "20223", 3, 3),
    ],
    "stream_monthly_aid_offers": [
        (date(2022, 3, 1), "GRNT", 2, 1_000.5),
        (date(2022, 3, 1), "LOAN", 1, 2_500),
        (date(2022, 4, 1), None, 1, 70),
    ],
}


@pytest.fixture(scope="module")
def on_campus(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_campus(tmp_path_factory.mktemp("campus"), **RECORDS)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(on_campus, name):
    rows = [
        [float(v) if isinstance(v, Decimal) else v for v in row.values()]
        for row in on_campus[name].result().to_pylist()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    assert rows == [pytest.approx(list(row)) for row in EXPECTED[name]]


# Five modelling rows from one dataset; the first is in the test split. All other predictors are constant.
FIVE_ROWS = pd.DataFrame(
    dict.fromkeys(NUMERIC, 0.0)
    | dict.fromkeys(CATEGORICAL, "0")
    | {
        "pidm": range(5),
        "census_year": 2020,
        "dataset": "",
        "fold": 0,
        "entering": "Entering",
        "levl": "Graduate",
    }
    | {
        "retained": [1, 1, 1, 0, 0],
        "hs_gpa": [4.0, 1.0, 1.0, 2.5, np.nan],
        "credit_hrs": [9.0, 3.0, 6.0, 6.0, 6.0],
        "program": ["Law", "Law", "Art", None, None],
    }
)[ROW_COLUMNS + PREDICTORS]


def test_column_profile(run_on):
    actual = (
        run_on(QUERIES["feature_column_profile"], FIVE_ROWS)
        .drop(columns="dataset")
        .set_index("predictor")
    )
    assert actual.loc[["hs_gpa", "program", "gender"]].values.tolist() == [
        [5, 1, 0.2, 3],
        [5, 2, 0.4, 2],
        [5, 0, 0, 1],
    ]


def test_numeric_summary(run_on):
    actual = run_on(QUERIES["numeric_summary_by_label"], FIVE_ROWS, "retained").query(
        "predictor == 'hs_gpa'"
    )
    np.testing.assert_allclose(
        actual.iloc[:, 3:],
        [[1, 2.5, np.nan, *[2.5] * 5], [3, 2, 3**0.5, 1, 1, 1, 2.5, 4]],
    )


def test_deciles(run_on):
    actual = run_on(QUERIES["numeric_decile_retention"], FIVE_ROWS, "decile").query(
        "predictor == 'hs_gpa'"
    )
    expected = [
        [0, np.nan, np.nan, 1, 0, 0],
        [1, 1, 1, 2, 2, 1],
        [6, 2.5, 2.5, 1, 0, 0],
        [8, 4, 4, 1, 1, 1],
    ]
    np.testing.assert_allclose(actual.iloc[:, 2:], expected)


def test_category_rates(run_on):
    actual = run_on(QUERIES["category_retention_rates"], FIVE_ROWS, "category").query(
        "predictor == 'program'"
    )
    assert list(actual.category) == ["Art", "Law", None]
    np.testing.assert_allclose(
        actual.iloc[:, 3:], [[1, 1, 1, 5 / 3], [2, 2, 1, 5 / 3], [2, 0, 0, 0]]
    )


def test_missing_patterns(run_on):
    actual = run_on(QUERIES["missing_value_patterns"], FIVE_ROWS, "n_missing").drop(
        columns="dataset"
    )
    assert actual.values.tolist() == [
        ["none", 0, 3, 3, 0.6],
        ["program", 1, 1, 0, 0.2],
        ["hs_gpa,program", 2, 1, 0, 0.2],
    ]


def test_correlations(run_on):
    actual = run_on(QUERIES["feature_correlations"], FIVE_ROWS).drop(columns="dataset")
    actual = actual.set_index(["column_a", "column_b"])
    # Over the four complete rows, the centred sum of cross-products is 9 and the sums of squares are 18 and 6.1875.
    assert actual.loc["credit_hrs", "hs_gpa"].tolist() == pytest.approx(
        [4, 9 / (18 * 6.1875) ** 0.5]
    )
    assert len(actual) == 91 and actual.correlation.count() == 3


def test_mean_mode_imputation_is_fitted_on_training_rows(run_on):
    actual = run_on(QUERIES["mean_mode_imputation"], FIVE_ROWS, "pidm")[
        ["n_imputed", "hs_gpa", "program"]
    ]
    assert actual.values.tolist() == [
        [0, 4, "Law"],
        [0, 1, "Law"],
        [0, 1, "Art"],
        [1, 2.5, "Art"],
        [2, 1.5, "Art"],
    ]
