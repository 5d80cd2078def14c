"""Financial aid features for the census fall: loans, Pell grants, gift aid and family income.

Each source is aggregated by person and year before it is joined to the cohort. This keeps high-volume accounts
from skewing the joins and prevents join fan-out from conflicting rows in other sources from inflating sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from cohortspark.features.cohort import (
    STUDENT_YEAR,
    get_census_fall_terms,
    build_cohort,
)
from cohortspark.functions import dates, terms
from cohortspark.functions.codes import collect_bitmask, first_match, flag, members
from cohortspark.functions.numbers import MONEY_TOTAL_TYPE
from cohortspark.sources.records import StudentRecords

LOAN_TOTAL = "total_student_loan_in_season"
GIFT_TOTAL = "total_scholarships_in_season"
INCOME_BAND = "family_income_category_in_aidy"

# Decimal places for each gift aid timing column.
OFFER_TIMING_DECIMALS = {"first_offer": 1, "last_offer": 1, "weighted_offer": 0}

# Fund types that do not require repayment.
GIFT_FUND_TYPES = ("BENE", "GRNT", "OTHR", "REST", "SCHL", "WORK")
PARENT_LOAN_ID = "PLUS"
PELL_FUND = "PELL"
FEDERAL_CHANNEL = "EDE"

# Federal reporting bands for family income, mapped to their inclusive upper bounds.
INCOME_BAND_UPPER_BOUNDS = {
    "$0-30,000": 30_000,
    "$30,001-48,000": 48_000,
    "$48,001-75,000": 75_000,
    "$75,001-110,000": 110_000,
}
TOP_INCOME_BAND = "$110,001 and more"


def _read_with_census_year(
    records: StudentRecords, table_name: str, condition: Column
) -> DataFrame:
    """Read a filtered aid extract and add `census_year`, the year whose fall starts the aid year."""
    return records.table(table_name, condition).join(
        get_census_fall_terms(records).drop("fall_start"), "aidy_code"
    )


def _is_student_loan() -> Column:
    """Match non-parent loans. Funds with a null federal ID are excluded because the borrower is unknown."""
    return (col("ftyp_code") == "LOAN") & (col("fed_fund_id") != PARENT_LOAN_ID)


def _is_pell() -> Column:
    return col("fund_code") == PELL_FUND


def _is_gift() -> Column:
    return col("ftyp_code").isin(*GIFT_FUND_TYPES)


def _is_current_offer() -> Column:
    return (col("offer_amt") > 0) & terms.is_fall("period_code")


def _is_first_offer() -> Column:
    return (col("orig_offer_amt") > 0) & terms.is_main_fall("period_code")


def _loan_and_pell_aggregates(condition: Column) -> list[Column]:
    return [
        F.sum(when(condition & _is_student_loan(), col("offer_amt")))
        .cast(MONEY_TOTAL_TYPE)
        .alias(LOAN_TOTAL),
        F.max(flag(condition & _is_pell())).alias("pell_grant_recipient"),
    ]


def _gift_aid_aggregates(condition: Column) -> list[Column]:
    """Return aggregates for offers matching `condition`: the total and the first, last and weighted mean time."""
    amount = when(condition, col("orig_offer_amt"))
    offer_date = when(condition, col("orig_offer_date"))
    # Use decimal arithmetic so that rounding the mean to whole seconds does not depend on summation order.
    weighted_micros = F.sum(dates.epoch_micros("orig_offer_date") * amount)
    mean_seconds = F.round(
        weighted_micros / (F.sum(amount) * dates.MICROS_PER_SECOND)
    ).cast("long")
    return [
        F.sum(amount).cast(MONEY_TOTAL_TYPE).alias(GIFT_TOTAL),
        F.min(offer_date).alias("first_offer"),
        F.max(offer_date).alias("last_offer"),
        dates.from_epoch_seconds(mean_seconds).alias("weighted_offer"),
    ]


def _with_months_from_term_start(offers: DataFrame) -> DataFrame:
    return offers.withColumns(
        {
            name: dates.months_from("term_start", name, decimals)
            for name, decimals in OFFER_TIMING_DECIMALS.items()
        }
    )


def aggregate_loans_and_pell(
    records: StudentRecords, fund_filter: Column | None = None
) -> DataFrame:
    """Compute the fall loan total and Pell flag per person and census year in one scan of current offers.

    Pass `fund_filter` to restrict the funds when only one of the two is needed.
    """
    condition = _is_student_loan() | _is_pell() if fund_filter is None else fund_filter
    funds = records.code_list("fund", "fund_code", "ftyp_code", "fed_fund_id").filter(
        condition
    )
    offers = _read_with_census_year(records, "aid_awards", _is_current_offer()).join(
        funds, "fund_code"
    )
    return offers.groupBy(*STUDENT_YEAR).agg(*_loan_and_pell_aggregates(lit(True)))


def aggregate_gift_aid(records: StudentRecords) -> DataFrame:
    """Compute the total and timing of original gift aid offers for each main fall term.

    Returns one row per person, census year and `term_start`. Timings are in months from the term start, negative
    before it. The weighted mean treats a null offer date as 1970-01-01 unless all offer dates are null.
    """
    return _with_months_from_term_start(
        _read_with_census_year(records, "aid_awards", _is_first_offer())
        .join(
            records.code_list("fund", "fund_code", "ftyp_code").filter(_is_gift()),
            "fund_code",
            "left_semi",
        )
        .join(records.code_list("term", "period_code", "start_date"), "period_code")
        .groupBy(*STUDENT_YEAR, col("start_date").alias("term_start"))
        .agg(*_gift_aid_aggregates(lit(True)))
    )


def build_award_features(records: StudentRecords) -> DataFrame:
    """Compute the features of `aggregate_loans_and_pell` and `aggregate_gift_aid` in a single scan.

    Returns one row per person, census year and distinct gift aid profile.
    """
    calendar = records.code_list("term", "period_code", "start_date").withColumn(
        "is_listed", lit(True)
    )
    is_gift = coalesce(_is_first_offer() & _is_gift() & col("is_listed"), lit(False))
    by_term_start = _with_months_from_term_start(
        _read_with_census_year(
            records, "aid_awards", _is_current_offer() | _is_first_offer()
        )
        .join(
            records.code_list("fund", "fund_code", "ftyp_code", "fed_fund_id"),
            "fund_code",
        )
        .join(calendar, "period_code", "left")
        .withColumns(
            {"is_gift": is_gift, "term_start": when(is_gift, col("start_date"))}
        )
        .groupBy(*STUDENT_YEAR, "is_gift", "term_start")
        .agg(
            *_loan_and_pell_aggregates(_is_current_offer()),
            *_gift_aid_aggregates(col("is_gift")),
        )
    )
    by_year = by_term_start.groupBy(*STUDENT_YEAR).agg(
        F.sum(LOAN_TOTAL).cast(MONEY_TOTAL_TYPE).alias(LOAN_TOTAL),
        F.max("pell_grant_recipient").alias("pell_grant_recipient"),
        collect_set(
            when(col("is_gift"), struct(GIFT_TOTAL, *OFFER_TIMING_DECIMALS))
        ).alias("gifts"),
    )
    return by_year.select("*", inline_outer("gifts")).drop("gifts")


def income_bands(records: StudentRecords) -> DataFrame:
    """Return the distinct income bands on current federal applications per person and census year.

    Negative or missing income maps to a null band. Header and income records are combined in one aggregation
    instead of a join, so duplicates cannot cause fan-out.
    """
    bands = [*INCOME_BAND_UPPER_BOUNDS, TOP_INCOME_BAND, None]
    income = col("fisap_inc")
    record_type = col("record_type")
    band_conditions = {bands.index(None): income.isNull() | (income < 0)}
    band_conditions |= {
        bands.index(name): income <= upper_bound
        for name, upper_bound in INCOME_BAND_UPPER_BOUNDS.items()
    }
    band_index = first_match(band_conditions).otherwise(bands.index(TOP_INCOME_BAND))
    is_federal = (col("infc_code") == FEDERAL_CHANNEL) & col("seq_no").isNotNull()
    return (
        _read_with_census_year(records, "aid_applications", is_federal)
        .groupBy(*STUDENT_YEAR, "seq_no")
        .agg(
            bool_or((record_type == "header") & (col("curr_rec_ind") == "Y")).alias(
                "is_current"
            ),
            collect_bitmask(when(record_type == "income", band_index)).alias("bands"),
        )
        .filter("is_current")
        .groupBy(*STUDENT_YEAR)
        .agg(bit_or("bands").alias("bands"))
        .select(*STUDENT_YEAR, explode(members("bands", bands)).alias(INCOME_BAND))
    )


def _join_to_cohort(
    records: StudentRecords, summary: DataFrame, *columns: str
) -> DataFrame:
    return (
        build_cohort(records)
        .join(summary, STUDENT_YEAR)
        .select(*STUDENT_YEAR, *columns)
    )


def fall_loan_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total loans offered to each cohort student for the census fall, excluding parent loans."""
    records = StudentRecords(spark, folder)
    return _join_to_cohort(
        records, aggregate_loans_and_pell(records, _is_student_loan()), LOAN_TOTAL
    )


def pell_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort students who were offered a Pell grant for the census fall."""
    records = StudentRecords(spark, folder)
    return _join_to_cohort(
        records, aggregate_loans_and_pell(records, _is_pell()), "pell_grant_recipient"
    )


def gift_aid_offer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort student's fall gift aid total and first, last and amount-weighted offer timing."""
    records = StudentRecords(spark, folder)
    columns = ("term_start", GIFT_TOTAL, "first_offer", "last_offer", "weighted_offer")
    return _join_to_cohort(records, aggregate_gift_aid(records), *columns)


def family_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort student's family income band; conflicting applications produce one row per band."""
    records = StudentRecords(spark, folder)
    return _join_to_cohort(records, income_bands(records), INCOME_BAND)
