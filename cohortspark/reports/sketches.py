"""Single-pass approximate profiles of the largest tables, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from cohortspark.features.course_load import was_taken
from cohortspark.sources.records import StudentRecords

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of a reported quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give headcounts a standard error of 0.8 percent.
HEADCOUNT_PRECISION = 14

HEAVY_HITTER_COLUMNS = ("pidm", "crn", "term_code", "rsts_code")

# This many counters keep the frequency error below 0.1 percent of the rows. A threshold of 0.75 percent
# therefore reports every value with a share of at least 1 percent, and none below 0.5 percent.
FREQUENCY_COUNTERS = 4_000
HEAVY_HITTER_MIN_SHARE = 0.0075

# Per-partition sketches are first merged in groups of this size, so no single task has to merge them all.
SKETCHES_PER_MERGE = 1_000


def approx_award_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate award percentiles per aid year and fund type. Each is an actual offer amount, not interpolated."""
    records = StudentRecords(spark, folder)
    probabilities = [pct / 100 for pct in PERCENTILES]
    return (
        records.table("aid_awards", col("offer_amt") > 0)
        .join(records.code_list("fund", "fund_code", "ftyp_code"), "fund_code", "left")
        .groupBy("aidy_code", "ftyp_code")
        .agg(
            count("*").alias("n_awards"),
            lit(list(PERCENTILES)).alias("pct"),
            percentile_approx("offer_amt", probabilities, QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .select(
            "aidy_code", "ftyp_code", "n_awards", inline(arrays_zip("pct", "amount"))
        )
        .select("aidy_code", "ftyp_code", "pct", "n_awards", "amount")
    )


def approx_term_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct students per term, season, year and overall. Coarser grains merge the per-term sketches."""
    registrations = StudentRecords(spark, folder).table(
        "registrations", was_taken() & col("pidm").isNotNull()
    )
    periods_expr = """stack(4,
        'term', term_code, 'season', left(term_code, 5), 'year', left(term_code, 4), 'all', 'all'
    ) AS (grain, period_key)"""
    return (
        registrations.filter(col("term_code").rlike(r"\A[0-9]{6}\z"))
        .groupBy("term_code")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("pidm", HEADCOUNT_PRECISION).alias("students"),
        )
        .selectExpr(periods_expr, "n", "students")
        .groupBy("grain", "period_key")
        .agg(
            F.sum("n").alias("n_registrations"),
            hll_sketch_estimate(hll_union_agg("students")).alias("n_students"),
        )
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter persons, sections, terms and statuses in registrations, such as placeholder accounts."""
    sketch_exprs = [
        f"approx_top_k_accumulate({name}, {FREQUENCY_COUNTERS}) AS {name}"
        for name in HEAVY_HITTER_COLUMNS
    ]
    count_exprs = [f"count({name}) AS n_{name}" for name in HEAVY_HITTER_COLUMNS]
    # The maximum number of values that can meet the threshold, plus one because the sketch also tracks null.
    top_k = int(1 / HEAVY_HITTER_MIN_SHARE) + 1
    column_summaries = [
        struct(
            lit(name).alias("column_name"),
            F.sum(f"n_{name}").alias("n_values"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {FREQUENCY_COUNTERS}), {top_k})"
            )
            .cast("array<struct<value_text: string, n_estimate: bigint>>")
            .alias("frequent"),
        )
        for name in HEAVY_HITTER_COLUMNS
    ]
    return (
        StudentRecords(spark, folder)
        .table("registrations")
        .withColumn("merger", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("merger")
        .agg(*map(expr, sketch_exprs + count_exprs))
        .groupBy(lit("all"))
        .agg(array(*column_summaries).alias("columns"))
        .select(inline("columns"))
        .select("column_name", "n_values", inline("frequent"))
        .filter(
            col("value_text").isNotNull()
            & (col("n_estimate") >= col("n_values") * HEAVY_HITTER_MIN_SHARE)
        )
        .select("column_name", "value_text", "n_values", "n_estimate")
    )
