"""Tests that fits sharing data passes or trees match the equivalent standalone fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, raise_error

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.passes import run_fit, run_fits
from cohortspark.ml.risk_model import RiskModel
from tests.samples import to_pandas
from tests.support import spark_settings


def power_sums(n_powers: int):
    """Simulate a fit that computes the sum of each power of `id`, using one data pass per power."""

    def make_task(power: int):
        return lambda batches: np.array(
            [sum(np.sum(batch["id"].to_numpy() ** power) for batch in batches)], float
        )

    sums = []
    for power in range(n_powers):
        (total,) = yield make_task(power)
        sums.append(total)
    return sums


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_each_fit_receives_aggregates_from_its_own_dataframe(
    spark, passes, n_partitions
):
    small_df, large_df = (
        spark.range(n_rows).repartition(n_partitions) for n_rows in (3, 100)
    )
    fits = [
        (small_df, power_sums(3)),
        (large_df, power_sums(2)),
        (large_df, power_sums(0)),
        (small_df, power_sums(1)),
    ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert run_fits(fits) == [[3, 3, 5], [100, 4_950], [], [3]]
    assert list(map(len, passes)) == [3, 2, 1]


def test_dataframe_is_not_scanned_after_its_fits_finish(spark):
    failing_df = spark.range(3).select(
        raise_error(col("id").cast("string")).cast("long").alias("id")
    )
    assert run_fits([(failing_df, power_sums(0)), (spark.range(4), power_sums(1))]) == [
        [],
        [4],
    ]


def test_empty_fit_list_is_allowed_but_empty_dataframe_raises(spark):
    assert run_fits([]) == []
    with pytest.raises(ValueError, match="without rows"):
        run_fit(spark.range(0), power_sums(1))


def standalone_fit_risks(learner, split) -> np.ndarray:
    model = RiskModel.fit(learner, split.training, split.preparation)
    return to_pandas(model.score(split.held_out), *STUDENT_YEAR).risk
