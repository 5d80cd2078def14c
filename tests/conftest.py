from __future__ import annotations

import os
from functools import cache
from pathlib import Path
from threading import Lock
from unittest import mock

import pytest

from cohortspark.features.assembly import student_year_features
from cohortspark.ml import datasets
from cohortspark.ml.passes import _totals
from cohortspark.session import build_session
from tests.campus import generate_messy_tables, write_campus
from tests.samples import to_pandas, to_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Thousands of queries share this session, so enlarge the JVM code cache and retain fewer query plans.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("cohortspark-tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_campus(tmp_path_factory) -> str:
    return write_campus(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="module")
def reuse_features():
    """Cache each folder's assembled features across a test module, for tests of downstream steps."""
    cached_features = cache(lambda *args: student_year_features(*args).checkpoint())
    lock = Lock()

    def get_features(*args):
        with lock:
            return cached_features(*args)

    with mock.patch.object(datasets, "student_year_features", get_features):
        yield


@pytest.fixture
def passes(monkeypatch) -> list[list]:
    """Record the tasks in each pass that the learners make over the data."""
    recorded_passes = []

    def spy_totals(tables, tasks):
        recorded_passes.append(
            [task for table_tasks in tasks.values() for task in table_tasks.values()]
        )
        return _totals(tables, tasks)

    monkeypatch.setattr("cohortspark.ml.passes._totals", spy_totals)
    return recorded_passes


@pytest.fixture
def run_on(spark, messy_campus, monkeypatch):
    """Run a modelling query with the given rows in place of assembled features, and return a pandas DataFrame."""

    def run_query(query, rows, *order_by, **kwargs):
        features_df = to_spark(spark, rows)
        monkeypatch.setattr(datasets, "student_year_features", lambda *_: features_df)
        return to_pandas(query(spark, messy_campus, **kwargs), *order_by)

    return run_query
