"""Demographic features: citizenship, age, race category, home state and first-generation status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, nullif, when

from cohortspark.features.cohort import STUDENT_YEAR, build_cohort
from cohortspark.functions.codes import flag, recode
from cohortspark.functions.dates import age_at
from cohortspark.functions.numbers import parse_identifier
from cohortspark.operators.lookup import lookup_one
from cohortspark.sources.records import StudentRecords

# Citizenship codes for residents (citizens and permanent residents) and non-residents.
RESIDENT_CODES = ("Y", "PR")
NON_RESIDENT_CODES = ("EN", "N", "PP")

UNKNOWN_NATION_CODE = "ZZ"
HOME_NATION_CODE = "US"
HOME_NATION_NAME = "UNITED STATES OF AMERICA"
HOME_STATE = "OK"

# Postal codes for US states, DC, territories and military mail regions. The state lookup table also
# contains foreign provinces and does not distinguish them.
US_POSTAL_CODES = """
    AA AE AK AL AP AR AS AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO
    MP MS MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY
""".split()

NON_CITIZEN = "Non U.S. Citizen"
HISPANIC = "Hispanic"
UNKNOWN_RACE_CODE = "U"
PACIFIC_ISLANDER_CODES = ("HI", "P")

# Federal reporting categories, mapped to their self-reported race codes.
RACE_CLASSES = {
    NON_CITIZEN: ("N",),
    HISPANIC: ("H", "L"),
    "American Indian/Alaska Native": ("AI", "I"),
    "Asian": ("A", "AS"),
    "Hawaiian/Pacific Islander": PACIFIC_ISLANDER_CODES,
    "Black/African American": ("B", "F"),
    "Two or more races": ("M",),
    "White": ("W",),
}

# Normalised race codes, mapped to the system-assigned codes they replace.
SYSTEM_RACE_RECODES = {
    "AI": ("I",),
    "AS": ("A", "P", "V"),
    "B": ("F",),
    "H": ("L",),
    "X": ("HI", "R"),
}

# Normalised system codes accepted without further evidence as a fallback for a missing self-reported race.
TRUSTED_SYSTEM_RACES = ("AI", "AS", "B", "W")


def with_citizenship(persons: DataFrame, records: StudentRecords) -> DataFrame:
    """Add `nation_of_citizenship`, and encode `gender` and `citz_code` as 0 or 1.

    US citizenship overrides the recorded nation, but only if that nation is in the lookup table. An ambiguous
    nation code fails the query.
    """
    nations = records.code_list("nation", "nation_code", "descr").select(
        "nation_code",
        col("descr").alias("nation_name"),
        lit(True).alias("nation_listed"),
    )
    with_nation_code = persons.withColumn(
        "nation_code", coalesce("natn_code_legal", lit(UNKNOWN_NATION_CODE))
    )
    is_citizen = col("nation_listed") & (col("citz_code") == "Y")
    return lookup_one(with_nation_code, nations, "nation_code", "nation").withColumns(
        {
            "nation_of_citizenship": when(is_citizen, HOME_NATION_NAME).otherwise(
                col("nation_name")
            ),
            "gender": recode(col("gender"), {1: ("F",), 0: ("M",)}),
            "citz_code": recode(
                col("citz_code"), {1: RESIDENT_CODES, 0: NON_RESIDENT_CODES}
            ),
        }
    )


def age_at_start_fall() -> Column:
    return age_at("birth_date", "fall_start")


def derived_race() -> Column:
    """Return the normalised system-assigned race code."""
    return coalesce(
        recode(col("ethn_rc"), SYSTEM_RACE_RECODES), "ethn_rc", lit(UNKNOWN_RACE_CODE)
    )


def race_class(pacific_islander_fallback: bool = False) -> Column:
    """Return a person's federal race and ethnicity category.

    Citizenship takes precedence, followed by the Hispanic ethnicity answer and then the self-reported race code.
    If the self-reported code is missing, falls back to the system-assigned code when it is trusted.
    """
    system_code = derived_race()
    hispanic_answer = col("ethn_hd")
    is_trusted = system_code.isin(*TRUSTED_SYSTEM_RACES) | (
        (system_code == "H") & (hispanic_answer == "Unknown")
    )
    fallback_code = when(is_trusted, system_code)
    if pacific_islander_fallback:
        fallback_code = when(
            col("ethn_rc").isin(*PACIFIC_ISLANDER_CODES), col("ethn_rc")
        ).otherwise(fallback_code)
    race_code = coalesce(nullif(col("ethn_c"), lit(UNKNOWN_RACE_CODE)), fallback_code)
    return (
        when(
            col("citz_code").isin(*NON_RESIDENT_CODES) | (col("ethn_c") == "N"),
            NON_CITIZEN,
        )
        .when(hispanic_answer == "Hispanic", HISPANIC)
        .otherwise(recode(race_code, RACE_CLASSES))
    )


def with_home_state(persons: DataFrame, records: StudentRecords) -> DataFrame:
    """Add `stat_code` and `natn_code` from the latest permanent address, and derive `state_status` from them."""
    us_states = records.code_list("state", "us_state").filter(
        col("us_state").isin(US_POSTAL_CODES)
    )
    permanent_address = get(
        F.filter("addresses", lambda address: address["atyp"] == "PR"), 0
    )
    state = col("stat_code")
    status = (
        when(state == HOME_STATE, "In-State")
        .when(col("us_state").isNotNull(), "Out-of-State")
        .when(state.isNotNull() | (col("natn_code") != HOME_NATION_CODE), "Outside US")
    )
    return (
        persons.withColumns(
            {
                "stat_code": permanent_address["stat_code"],
                "natn_code": permanent_address["natn_code"],
            }
        )
        .join(us_states, state == col("us_state"), "left")
        .withColumn("state_status", status)
    )


def get_first_generation_answers(contacts: DataFrame) -> DataFrame:
    """Return `pidm`, the raw `answer` and a 0/1 `first_generation` flag for contacts with a parseable person ID."""
    answer = col("first_generation_student")
    return contacts.select(
        parse_identifier(col("banner_id")).alias("pidm"),
        answer.alias("answer"),
        flag(answer == "Yes").alias("first_generation"),
    ).filter(col("pidm").isNotNull())


def student_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return nation of citizenship, encoded gender and citizenship, and age for each cohort student-year."""
    records = StudentRecords(spark, folder)
    return build_cohort(
        records, with_citizenship(records.table("persons"), records)
    ).select(
        *STUDENT_YEAR,
        "nation_of_citizenship",
        "gender",
        "citz_code",
        age_at_start_fall().alias("age_at_start_fall"),
    )


def ipeds_race_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's federal race and ethnicity category and normalised system-assigned race code."""
    persons = StudentRecords(spark, folder).table("persons")
    return persons.select(
        "pidm", derived_race().alias("derived_race"), race_class().alias("ipeds_race")
    )


def home_state_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each person's permanent address as in-state, out-of-state or outside the US."""
    records = StudentRecords(spark, folder)
    home_states = with_home_state(records.table("persons"), records)
    return home_states.select("pidm", "stat_code", "natn_code", "state_status")


def first_generation_link(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's first-generation flag and contact count; conflicting answers produce two rows."""
    records = StudentRecords(spark, folder)
    answers = (
        get_first_generation_answers(records.table("contacts"))
        .groupBy("pidm", "first_generation")
        .agg(count("*").alias("n_contacts"))
    )
    joined = records.table("persons").select("pidm").join(answers, "pidm", "left")
    return joined.fillna(0, ["first_generation", "n_contacts"])
