"""Test the feature rules against hand-computed values on a small dataset with one student per edge case."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cohortspark.features.assembly import student_year_features
from cohortspark.features.cohort import cohort_snapshot
from cohortspark.features.demographics import student_demographics
from cohortspark.features.labels import retention_label
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions, LabelPolicy
from tests.campus import CODES, code_row, census_row, person, write_campus
from tests.support import collect_sorted_rows

(
    ORDINARY,
    UNCODED,
    NOT_ADMITTED,
    CONFLICTED,
    OTHER_LEVEL,
    ON_THE_EDGE,
    UNGRADED,
    LATE_FLAGS,
    SIGNED_UP,
    HELD_BACK,
    FOREIGN,
) = range(11)


def make_addresses(state: str | None, nation: str | None = None) -> list[dict]:
    return [
        {"atyp": "MA", "stat_code": "OK"},
        {"atyp": "PR", "stat_code": state, "natn_code": nation},
    ]


TABLES = {
    "persons": [
        person(
            ORDINARY,
            citz_code="Y",
            gender="F",
            birth_date="2003-08-16",
            ethn_c="W",
            addresses=make_addresses("TX"),
        ),
        person(
            UNCODED,
            gender="X",
            ethn_c="U",
            ethn_rc="P",
            addresses=make_addresses("", "US"),
        ),
        person(
            FOREIGN,
            citz_code="N",
            natn_code_legal="FR",
            ethn_hd="Hispanic",
            addresses=make_addresses(None, "FR"),
        ),
        *map(person, range(NOT_ADMITTED, FOREIGN)),
    ],
    "census": [
        *[(f"S{ORDINARY}", 2022, "SO", "202130", 15, "BIO", "UG", "1", "FT")] * 2,
        census_row(ORDINARY, 2023),
        census_row(
            UNCODED, 2022, admit_code="NA", levl="NA", campus="NA", admit_term="202231"
        ),
        census_row(UNCODED, 2023, admit_code="N"),
        census_row(NOT_ADMITTED, 2022, admit_code=None),
        census_row(NOT_ADMITTED, 2003),
        census_row(CONFLICTED, 2022),
        census_row(OTHER_LEVEL, 2022, levl="PF", admit_term="202130"),
        *(census_row(ON_THE_EDGE, year) for year in (2020, 2022)),
        census_row(UNGRADED, 2022, admit_term="202130"),
        *(census_row(LATE_FLAGS, year) for year in (2021, 2022)),
        *(
            census_row(pidm, year)
            for pidm in (SIGNED_UP, HELD_BACK)
            for year in (2024, 2025)
        ),
        census_row(FOREIGN, 1999, campus="4"),
    ],
    "contacts": [
        (1, f" 00{ORDINARY} ", "Yes"),
        (2, str(CONFLICTED), "Yes"),
        (3, str(CONFLICTED), "yes"),
    ],
    "aid_awards": [
        (ORDINARY, "2223", "202230", "MERIT", 3000, 3000, "2022-02-15"),
        (ORDINARY, "2223", "202230", "PELL", 500, 1000, "2022-06-30"),
        *(
            (ORDINARY, "2223", "202231", fund, 2000, 9000)
            for fund in ("DIRECT", "PARENT", "PRIVATE")
        ),
        (ORDINARY, "2223", "202310", "DIRECT", 700),
        (CONFLICTED, "2223", "202230", "DIRECT", 100),
        (FOREIGN, "9900", "199930", "DIRECT", 50),
    ],
    "aid_applications": [
        (ORDINARY, "header", "2223", 1, "EDE", "N"),
        (ORDINARY, "income", "2223", 1, "EDE", None, 500_000),
        (ORDINARY, "header", "2223", 2, "EDE", "Y"),
        (ORDINARY, "income", "2223", 2, "EDE", None, 30_000.01),
    ],
    "school_records": [
        (ORDINARY, " 3.5 ", "200001", "2021-05-20", None),
        (ORDINARY, "3.9", "200001", "2020-01-01", "2022-01-01"),
        (ORDINARY, "7.2", "200001"),
        (UNCODED, "3.0", "10000A"),
        (UNCODED, "---", "200001"),
    ],
    "student_codes": [
        (ORDINARY, "dorm", "202230", "CM", "2022-05-01"),
        (ORDINARY, "dorm", "202230", "A1", "2022-06-01"),
        (UNCODED, "dorm", "202230", "CM"),
        (LATE_FLAGS, "attribute", "202239", "BRID"),
        (LATE_FLAGS, "student_type", "202410", "7"),
        *((pidm, "validation", "202530", "OK") for pidm in (SIGNED_UP, HELD_BACK)),
    ],
    "enrolment_status": [
        *(
            (pidm, "202530", "plain", "2025-05-21", "Y")
            for pidm in (SIGNED_UP, HELD_BACK)
        ),
        (SIGNED_UP, "202530", "plain", "2025-05-21T00:00:01", "N"),
        (HELD_BACK, "202530", "flagged", "2025-04-01", "Y"),
    ],
    "degree_records": [
        (ON_THE_EDGE, "2021-08-31T23:59", "AW"),
        (ON_THE_EDGE, "2023-09-01", "AW"),
    ],
    "term_gpa": [
        (ORDINARY, "UG", "T", "100000", 6, 6, 18),
        (ORDINARY, "UG", "I", "202130", 10, 10, 35),
        (ORDINARY, "UG", "I", "202230", 12, 12, 0),
        (OTHER_LEVEL, "GR", "I", "202210", 3, 3, 9),
        (OTHER_LEVEL, "GR", "I", "202229", 3, 3, 0),
        (OTHER_LEVEL, "UG", "I", "201810", 4, 4, 8),
        (ON_THE_EDGE, "UG", "I", "202229", 0, 0, 5),
        (ON_THE_EDGE, "UG", "T", "202232", 3),
        (ON_THE_EDGE, "UG", "T", "202233", 30),
        (UNGRADED, "UG", "I", "202130"),
        (UNGRADED, "GR", "I", "202130", 3, 3, 12),
    ],
    "registrations": [
        *[(ORDINARY, "202130", "1", "UG", "RE", "1", 5)] * 2,
        (ORDINARY, "202210", "1", "UG", "RE", "1", None),
        (ORDINARY, "202230", "1", "UG", "WP", "1", 12),
        (ORDINARY, "202239", "1", "UG", "RE", "1", 3.25),
        (ORDINARY, "202230", "1", "UG", "DD", "1", 9),
        (ORDINARY, "202310", "1", "UG", "RE", "1", 18),
        (ON_THE_EDGE, "202110", "1", "HS", "RE", "ADV", 3),
    ],
}


def features_by_key(
    spark, data_dir: str, options: FeatureOptions = DEFAULT_OPTIONS
) -> dict[tuple, list]:
    rows_by_key = defaultdict(list)
    for row in student_year_features(spark, data_dir, options).collect():
        rows_by_key[row.pidm, row.census_year].append(row)
    return dict(rows_by_key)


@pytest.fixture(scope="module")
def campus(tmp_path_factory) -> str:
    return write_campus(tmp_path_factory.mktemp("campus"), **TABLES)


@pytest.fixture(scope="module")
def features(spark, campus):
    return features_by_key(spark, campus)


def test_all_feature_columns_for_typical_student(features):
    (row,) = features[ORDINARY, 2022]
    assert row.asDict() == {
        "pidm": ORDINARY,
        "census_year": 2022,
        "first_offer": -6.0,
        "last_offer": -1.5,
        "weighted_offer": -5.0,
        "credit_hour_velocity": Decimal("12.63"),
        "advantage": 0,
        "entering": "Returning",
        "term_cum_gpa_same_level": Decimal("3.313"),
        "term_cum_gpa_ug": Decimal("3.313"),
        "transfer_hours": 6,
        "admit_term": "202130",
        "credit_hrs": 15,
        "classification": "SO",
        "program": "Biology",
        "nation_of_citizenship": "UNITED STATES OF AMERICA",
        "levl": "Undergraduate",
        "campus": 1,
        "admit_code": "FT",
        "high_school_grad_month": 5,
        "high_school_grad_year": 2021,
        "ipeds_race": "White",
        "gender": 1,
        "citz_code": 1,
        "first_generation": 1,
        "state_status": "Out-of-State",
        "age_at_start_fall": 18,
        "residency": "Dorm",
        "total_student_loan_in_season": 2000,
        "family_income_category_in_aidy": "$30,001-48,000",
        "total_scholarships_in_season": 4000,
        "pell_grant_recipient": 1,
        "hs_gpa": 3.5,
        "has_ged": 0,
        "had_invalid_gpa": 1,
        "started_pave": 0,
        "retained": 1,
    }


CASES = {
    "NA codes become null": (
        UNCODED,
        2022,
        {"admit_code": None, "levl": None, "campus": None},
    ),
    "campus NA is online even for commuters": (UNCODED, 2022, {"residency": "Online"}),
    "any fall session is an entry": (UNCODED, 2022, {"entering": "Entering"}),
    "system race stands in": (UNCODED, 2022, {"ipeds_race": "Asian"}),
    "unknown nation, gender and state": (
        UNCODED,
        2022,
        {"nation_of_citizenship": "UNKNOWN", "gender": None, "state_status": None},
    ),
    "a GED score is no GPA": (
        UNCODED,
        2022,
        {"hs_gpa": None, "has_ged": 1, "had_invalid_gpa": 0},
    ),
    "coming back without seeking a degree is leaving": (UNCODED, 2022, {"retained": 0}),
    "citizenship outranks ethnicity": (
        FOREIGN,
        1999,
        {"ipeds_race": "Non U.S. Citizen", "citz_code": 0},
    ),
    "abroad": (
        FOREIGN,
        1999,
        {"state_status": "Outside US", "nation_of_citizenship": "FRANCE", "campus": 0},
    ),
    "aid year across the century": (
        FOREIGN,
        1999,
        {"total_student_loan_in_season": 50},
    ),
    "fallback GPA ends before the last summer session": (
        OTHER_LEVEL,
        2022,
        {"levl": "Graduate", "term_cum_gpa_same_level": 3, "term_cum_gpa_ug": 2},
    ),
    "zero graded hours give GPA 0": (ON_THE_EDGE, 2022, {"term_cum_gpa_same_level": 0}),
    "transfer deadline": (ON_THE_EDGE, 2022, {"transfer_hours": 3}),
    "later terms never reach back": (
        ON_THE_EDGE,
        2020,
        {"transfer_hours": 0, "term_cum_gpa_same_level": None},
    ),
    "August 31 closes the year": (ON_THE_EDGE, 2020, {"retained": 1}),
    "September 1 opens the next": (ON_THE_EDGE, 2022, {"retained": 0}),
    "null grades at the own level block the fallback": (
        UNGRADED,
        2022,
        {"term_cum_gpa_same_level": None},
    ),
    "flags describe the person": (
        LATE_FLAGS,
        2021,
        {"advantage": 1, "started_pave": 1},
    ),
    "sign-up counts in the boundary year": (SIGNED_UP, 2024, {"retained": 1}),
    "the next census does not": (HELD_BACK, 2024, {"retained": 0}),
    "no outcome after the boundary year": (SIGNED_UP, 2025, {"retained": 0}),
}


@pytest.mark.parametrize(("pidm", "year", "expected"), CASES.values(), ids=CASES)
def test_edge_case(features, pidm, year, expected):
    (row,) = features[pidm, year]
    assert {name: row[name] for name in expected} == expected


def test_excludes_rows_without_admit_code_or_fall_term(features):
    assert NOT_ADMITTED not in {pidm for pidm, _ in features}


def test_conflicting_values_produce_separate_rows_without_inflating_sums(features):
    versions = [
        (row.first_generation, row.total_student_loan_in_season)
        for row in features[CONFLICTED, 2022]
    ]
    assert sorted(versions) == [(0, 100), (1, 100)]


def test_point_in_time_flags_ignore_future_records(spark, campus):
    rows_by_key = features_by_key(
        spark,
        campus,
        FeatureOptions(point_in_time_flags=True, concurrent_by_course=True),
    )
    flags = {
        key: (rows[0].advantage, rows[0].started_pave)
        for key, rows in rows_by_key.items()
    }
    assert [flags[LATE_FLAGS, year] for year in (2021, 2022)] == [(0, 0), (0, 1)]
    assert [flags[ON_THE_EDGE, year] for year in (2020, 2022)] == [(0, 0), (1, 0)]


def test_options_enable_concurrent_by_course_and_pacific_islander_fallback(
    spark, campus
):
    rows_by_key = features_by_key(
        spark,
        campus,
        FeatureOptions(concurrent_by_course=True, pacific_islander_fallback=True),
    )
    assert rows_by_key[ON_THE_EDGE, 2020][0].advantage == 1
    assert rows_by_key[UNCODED, 2022][0].ipeds_race == "Hawaiian/Pacific Islander"


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (LabelPolicy.for_year(2025), [1, 1]),
        (LabelPolicy(2024, datetime(2025, 6, 1)), [0, 0]),
    ],
)
def test_retention_label_follows_policy(spark, campus, labels, expected):
    labelled_df = retention_label(spark, campus, labels).filter("census_year = 2024")
    assert [retained for _, _, retained in collect_sorted_rows(labelled_df)] == expected


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({}, "Conflicting sources"),
        (
            {"contacts": [], "school_records": [(ORDINARY, "B+")]},
            "Unreadable high-school",
        ),
    ],
)
def test_strict_mode_rejects_invalid_source_data(spark, tmp_path, changes, message):
    with pytest.raises(PySparkException, match=message):
        features_by_key(
            spark,
            write_campus(tmp_path, **TABLES | changes),
            FeatureOptions(strict=True),
        )


@pytest.mark.parametrize(
    ("query", "entry"),
    [
        (cohort_snapshot, code_row("program", "BIO", descr="Botany")),
        (student_demographics, code_row("nation", "ZZ")),
    ],
)
def test_raises_on_ambiguous_lookup(spark, tmp_path, query, entry):
    tables = {
        "persons": TABLES["persons"][:1],
        "census": TABLES["census"],
        "code_lists": [*CODES, entry],
    }
    with pytest.raises(
        PySparkException, match=f"Ambiguous {entry['list_name']} lookup"
    ):
        query(spark, write_campus(tmp_path, **tables)).collect()
