"""Tests that the approximate profiles stay within their error bounds relative to the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortspark.reports import sketches
from tests.support import run_sql


@pytest.fixture(params=["messy", "large"])
def folder(request, messy_campus, data_root) -> str:
    return messy_campus if request.param == "messy" else str(data_root / "sf0.1")


def query_exact_rows(sql: str, folder: str) -> list[tuple]:
    return list(zip(*run_sql(sql, folder).to_pydict().values()))


def test_award_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    awards_sql = """
        SELECT nullif(aidy_code, ''), nullif(ftyp_code, ''), offer_amt
        FROM aid_awards LEFT JOIN code_lists ON list_name = 'fund' AND code = fund_code
        WHERE offer_amt > 0
    """
    groups = defaultdict(list)
    for aid_year, fund_type, amount in query_exact_rows(awards_sql, folder):
        groups[aid_year, fund_type].append(amount)

    actual = sketches.approx_award_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in actual) == {
        (*group, pct): 1 for group in groups for pct in (1, 25, 50, 75, 99)
    }
    for row in actual:
        amounts = groups[row.aidy_code, row.ftyp_code]
        assert row.n_awards == len(amounts) and row.amount in amounts
        assert 100 * sum(amount < row.amount for amount in amounts) <= (
            row.pct + 0.5
        ) * len(amounts)
        assert 100 * sum(amount <= row.amount for amount in amounts) >= (
            row.pct - 0.5
        ) * len(amounts)


def test_headcounts_are_within_five_percent(spark, folder):
    registrations_sql = """
        SELECT term_code, pidm FROM registrations
        WHERE pidm IS NOT NULL AND rsts_code IN ('RE', 'WF', 'WP') AND term_code SIMILAR TO '[0-9]{6}'
    """
    periods = defaultdict(list)
    for term, pidm in query_exact_rows(registrations_sql, folder):
        for period in (
            ("term", term),
            ("season", term[:5]),
            ("year", term[:4]),
            ("all", "all"),
        ):
            periods[period].append(pidm)

    actual = sketches.approx_term_headcount(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*period, len(pidms)) for period, pidms in periods.items()
    )
    for row in actual:
        assert row.n_students == pytest.approx(
            len(set(periods[row[:2]])), rel=0.05, abs=2
        )


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, folder):
    actual = sketches.approx_frequent_values(spark, folder).collect()
    for column in ("pidm", "crn", "term_code", "rsts_code"):
        counts = Counter(
            value
            for (value,) in query_exact_rows(
                f"SELECT {column}::TEXT FROM registrations", folder
            )
            if value
        )
        n_values = counts.total()
        reported = {row.value_text: row for row in actual if row.column_name == column}
        assert {value for value, n in counts.items() if n >= 0.01 * n_values} <= set(
            reported
        )
        for value, row in reported.items():
            assert row.n_values == n_values and counts[value] >= 0.005 * n_values
            assert row.n_estimate == pytest.approx(counts[value], abs=0.005 * n_values)
