"""Measure retention by semester, rather than from one fall census to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    format_string,
    isnotnull,
    lead,
    month,
    row_number,
    when,
    year,
)

from cohortspark.features.cohort import build_cohort
from cohortspark.features.course_load import was_taken
from cohortspark.features.grades import gpa_measure, aggregate_grade_history
from cohortspark.features.labels import AWARDED_PREFIX, LAST_MONTH_OF_YEAR
from cohortspark.functions import terms
from cohortspark.functions.codes import first_match
from cohortspark.functions.numbers import from_thousandths, to_thousandths
from cohortspark.operators.history import with_point_in_time
from cohortspark.settings import CURRENT_LABELS, LabelPolicy
from cohortspark.sources import folders
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.stored import StoredTable


def _attended_semesters(records: StudentRecords) -> DataFrame:
    """Sum `credit_hrs` per person and `semester`, which is the year and season of a valid spring or fall term code."""
    is_spring_or_fall = col("term_code").rlike(
        rf"\A[0-9]{{4}}[{terms.SPRING}{terms.FALL}][0-9]\z"
    )
    return (
        records.table("registrations", was_taken() & is_spring_or_fall)
        .groupBy("pidm", terms.season_of("term_code").alias("semester"))
        .agg(from_thousandths(F.sum(to_thousandths("credit_hr"))).alias("credit_hrs"))
    )


def _graduation_semesters(records: StudentRecords) -> DataFrame:
    """Collect each person's graduation semesters into `graduated_in`. Summer awards are assigned to the spring."""
    season = when(month("grad_date") <= LAST_MONTH_OF_YEAR, terms.SPRING).otherwise(
        terms.FALL
    )
    awards = records.table(
        "degree_records",
        col("degs_code").startswith(AWARDED_PREFIX) & isnotnull("grad_date"),
    )
    semester = format_string("%04d%s", year("grad_date"), season)
    return awards.groupBy("pidm").agg(collect_set(semester).alias("graduated_in"))


def semester_outcomes(
    records: StudentRecords, labels: LabelPolicy = CURRENT_LABELS
) -> DataFrame:
    """Return each spring and fall a person attended, with its sequential `semester_no`, `credit_hrs` and `outcome`.

    `outcome` is the first that applies: "continued" if the student attends the immediately following spring or fall,
    "graduated" if a degree is awarded in this semester, "open" from the upcoming fall onwards, as those semesters are
    incomplete, and "left" otherwise.
    """
    semester = col("semester")
    student_window = Window.partitionBy("pidm").orderBy("semester")
    semester_index = 2 * terms.year_of("semester") + terms.is_fall("semester").cast(
        "int"
    )
    outcome = first_match(
        {
            "continued": lead(semester_index).over(student_window)
            == semester_index + 1,
            "graduated": array_contains("graduated_in", semester),
            "open": semester >= f"{labels.coming_year}{terms.FALL}",
        }
    )
    semesters = _attended_semesters(records).join(
        _graduation_semesters(records), "pidm", "left"
    )
    numbered = semesters.withColumn("semester_no", row_number().over(student_window))
    return numbered.select(
        "pidm",
        "semester",
        "semester_no",
        "credit_hrs",
        outcome.otherwise("left").alias("outcome"),
    )


def semester_retention_panel(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    labels: LabelPolicy = CURRENT_LABELS,
) -> DataFrame:
    """Store and return each cohort student's spring and fall semesters, with course load, prior GPA and outcome.

    See `semester_outcomes` for how `outcome` is determined.
    """
    records = StudentRecords(spark, folder)
    cohort_semesters = semester_outcomes(records, labels).join(
        build_cohort(records), "pidm", "left_semi"
    )
    prior_gpa = gpa_measure("prior_gpa", terms.season_of("term_code") < col("semester"))
    semesters_with_gpa = with_point_in_time(
        cohort_semesters, aggregate_grade_history(records), "pidm", [prior_gpa]
    )
    panel = semesters_with_gpa.select(
        "pidm", "semester", "semester_no", "credit_hrs", "prior_gpa", "outcome"
    )
    return StoredTable(
        spark, output or folders.new_run_folder(spark, "panel"), "semester_panel"
    ).publish(panel)
