"""Assemble all features and the label for each cohort student-year into one wide table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    explode_outer,
    format_string,
    lit,
    when,
)

from cohortspark.features import aid, demographics
from cohortspark.features.cohort import (
    STUDENT_YEAR,
    build_cohort,
    nullify_missing_code,
    with_program,
)
from cohortspark.features.course_load import term_hours, with_velocity
from cohortspark.features.grades import aggregate_grade_history, with_grade_features
from cohortspark.features.high_school import aggregate_high_school_by_person
from cohortspark.features.housing import (
    RESIDENTIAL_CAMPUS,
    get_fall_dorm_assignments,
    residency,
)
from cohortspark.features.labels import get_recorded_outcomes, retained, with_came_back
from cohortspark.features.pathways import with_pathway_evidence, with_pathway_flags
from cohortspark.functions.codes import collect_bitmask, members
from cohortspark.settings import DEFAULT_OPTIONS, FeatureOptions
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.schemas import SCHEMAS

# Output columns in published order, following the row identifier.
FEATURE_COLUMNS = """
    census_year first_offer last_offer weighted_offer credit_hour_velocity advantage entering
    term_cum_gpa_same_level term_cum_gpa_ug transfer_hours admit_term credit_hrs classification program
    nation_of_citizenship levl campus admit_code high_school_grad_month high_school_grad_year ipeds_race
    gender citz_code first_generation state_status age_at_start_fall residency total_student_loan_in_season
    family_income_category_in_aidy total_scholarships_in_season pell_grant_recipient hs_gpa has_ged
    had_invalid_gpa started_pave retained
""".split()

# Amounts and flags where a missing record means zero rather than unknown.
ZERO_FILL_COLUMNS = (
    "transfer_hours",
    "first_generation",
    aid.LOAN_TOTAL,
    aid.GIFT_TOTAL,
    "pell_grant_recipient",
    "has_ged",
    "had_invalid_gpa",
)

UNDERGRADUATE_LEVELS = ("CD", "UG")

# Target extract size per task. Once joined to their histories, the rows take about 30x this much memory,
# which Spark does not account for when it sizes partitions by shuffle bytes.
EXTRACT_BYTES_PER_TASK = 8 * 1024**2


def version_count() -> Column:
    """Count the rows per student-year. The count exceeds one only when sources conflict."""
    return count("*").over(Window.partitionBy(*STUDENT_YEAR))


def _get_output_columns(options: FeatureOptions) -> list[Column | str]:
    is_undergraduate = nullify_missing_code("levl").isin(*UNDERGRADUATE_LEVELS)
    encoded = {
        "levl": when(is_undergraduate, "Undergraduate").when(
            ~is_undergraduate, "Graduate"
        ),
        "campus": (nullify_missing_code("campus") == RESIDENTIAL_CAMPUS).cast("int"),
        "admit_code": nullify_missing_code("admit_code"),
        "age_at_start_fall": demographics.age_at_start_fall(),
        "residency": residency(),
        "retained": retained(options.labels),
        **{name: coalesce(name, lit(0)) for name in ZERO_FILL_COLUMNS},
    }
    return [
        encoded[name].alias(name) if name in encoded else name
        for name in FEATURE_COLUMNS
    ]


def _assert_no_conflicts(features: DataFrame) -> DataFrame:
    error_message = format_string(
        "Conflicting sources for person %d in %d", *STUDENT_YEAR
    )
    with_counts = features.withColumn("n_versions", version_count())
    return with_counts.filter(
        assert_true(col("n_versions") == 1, error_message).isNull()
    ).drop("n_versions")


def _build_person_features(
    records: StudentRecords, options: FeatureOptions
) -> DataFrame:
    """Build one row per person with the features that do not vary by census year."""
    answers = demographics.get_first_generation_answers(records.table("contacts"))
    return (
        records.table("persons")
        .drop("id")
        .withColumn(
            "ipeds_race", demographics.race_class(options.pacific_islander_fallback)
        )
        .transform(demographics.with_citizenship, records)
        .transform(demographics.with_home_state, records)
        .transform(with_pathway_evidence, records, options)
        .join(
            answers.groupBy("pidm").agg(
                collect_bitmask(col("first_generation")).alias("answers")
            ),
            "pidm",
            "left",
        )
        .join(
            aggregate_high_school_by_person(
                records.table("school_records"), options.strict
            ),
            "pidm",
            "left",
        )
    )


def _build_census_features(records: StudentRecords) -> DataFrame:
    person_columns = [
        name for name in SCHEMAS["persons"].names if name not in ("pidm", "id")
    ]
    return with_program(build_cohort(records).drop(*person_columns), records).drop(
        "program_key", "aidy_code"
    )


@dataclass(frozen=True)
class History:
    """Definition of a table with a bounded row count per `pidm`, and the `extracts` and `options` it depends on."""

    build: Callable[[StudentRecords, FeatureOptions], DataFrame]
    extracts: tuple[str, ...]
    options: tuple[str, ...] = ()

    def settings(self, options: FeatureOptions) -> dict[str, str]:
        return {name: repr(getattr(options, name)) for name in self.options}


YEARLY_HISTORIES = {
    "outcomes": History(
        lambda records, options: get_recorded_outcomes(records, options.labels),
        ("degree_records", "student_codes", "enrolment_status", "code_lists"),
        ("labels",),
    ),
    "dorms": History(
        lambda records, _: get_fall_dorm_assignments(records), ("student_codes",)
    ),
    "awards": History(
        lambda records, _: aid.build_award_features(records),
        ("aid_awards", "code_lists"),
    ),
    "income_bands": History(
        lambda records, _: aid.income_bands(records), ("aid_applications", "code_lists")
    ),
}

HISTORIES = {
    "cohort": History(
        lambda records, _: _build_census_features(records),
        ("census", "persons", "code_lists"),
    ),
    "term_hours": History(lambda records, _: term_hours(records), ("registrations",)),
    "grades": History(
        lambda records, _: aggregate_grade_history(records), ("term_gpa",)
    ),
    "personal_facts": History(
        _build_person_features,
        (
            "persons",
            "contacts",
            "school_records",
            "student_codes",
            "registrations",
            "code_lists",
        ),
        ("concurrent_by_course", "pacific_islander_fallback", "strict"),
    ),
    **YEARLY_HISTORIES,
}


def _join_by_student_year(rows: DataFrame, yearly: DataFrame) -> DataFrame:
    return rows.join(yearly, STUDENT_YEAR, "left")


def join_histories(
    histories: Mapping[str, DataFrame],
    options: FeatureOptions,
    join_yearly: Callable[[DataFrame, DataFrame], DataFrame] = _join_by_student_year,
) -> DataFrame:
    """Join all `HISTORIES` tables to produce the output of `assemble_features`."""
    by_person = (
        histories["cohort"]
        .transform(with_velocity, histories["term_hours"])
        .transform(with_grade_features, histories["grades"])
        .join(histories["personal_facts"], "pidm")
        .transform(with_pathway_flags, options)
        .transform(with_came_back, options.labels)
    )
    features = (
        reduce(join_yearly, [histories[name] for name in YEARLY_HISTORIES], by_person)
        .withColumn("first_generation", explode_outer(members("answers", (0, 1))))
        .select("id", "pidm", *_get_output_columns(options))
    )
    return _assert_no_conflicts(features) if options.strict else features


def estimate_assembly_partitions(records: StudentRecords) -> int:
    """Estimate the number of partitions needed to keep per-task memory bounded as the extracts grow."""
    return math.ceil(records.size_in_bytes() / EXTRACT_BYTES_PER_TASK)


def assemble_features(
    records: StudentRecords,
    options: FeatureOptions = DEFAULT_OPTIONS,
    **precomputed: DataFrame,
) -> DataFrame:
    """Return `id`, `pidm` and the features for every cohort student-year, reusing any `precomputed` histories.

    Conflicting first-generation answers, income bands or term starts produce one row per distinct combination
    for a student-year. The cohort is built once, and every source is aggregated before it is joined. Person-level
    joins share one partitioning by person, and yearly joins share one partitioning by student-year.
    """
    histories = precomputed | {
        name: history.build(records, options)
        for name, history in HISTORIES.items()
        if name not in precomputed
    }
    n_partitions, spark = estimate_assembly_partitions(records), records.spark
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return join_histories(
            histories | {"cohort": histories["cohort"].repartition("pidm")}, options
        )
    # A join uses the larger partition count of its two sides, so going below the session's would add a shuffle.
    n_partitions = max(
        n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_keys = {"cohort": ["pidm"]} | dict.fromkeys(
        YEARLY_HISTORIES, STUDENT_YEAR
    )
    repartitioned = {
        name: histories[name].repartition(n_partitions, *keys)
        for name, keys in partition_keys.items()
    }
    return join_histories(histories | repartitioned, options)


def student_year_features(
    spark: SparkSession, folder: str, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return all features and the label for every cohort student-year, identified by internal person ID."""
    return assemble_features(StudentRecords(spark, folder), options).drop("id")
