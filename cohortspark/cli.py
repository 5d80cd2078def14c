"""The command line: one command for every query and job, with the flags that it takes."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortspark.catalog import QUERIES
from cohortspark.plans.at_risk import score_census_years
from cohortspark.plans.census_store import apply_delivery, read_delivery
from cohortspark.plans.model_selection import score_with_chosen_models, select_models
from cohortspark.plans.selection_reports import (
    compare_selected_models,
    explain_neural_models,
)
from cohortspark.plans.yearly_refresh import write_years
from cohortspark.session import build_session
from cohortspark.settings import CURRENT_LABELS, FeatureOptions, LabelPolicy
from cohortspark.sources.records import StudentRecords
from cohortspark.sources.stored import StoredTable
from cohortspark.streaming import enrolment, features

FEATURE_FLAGS = {
    "point_in_time_flags": "set pathway flags only from evidence known by each census fall",
    "concurrent_by_course": "also count courses in the high-school format as concurrent enrolment",
    "pacific_islander_fallback": "let the system's race code class a person as Pacific Islander",
    "strict": "fail on unreadable high-school GPAs and on conflicting sources",
}

# Parameters that only some jobs take, each with the settings of its flag.
PARAMETERS = {
    "years": {"type": int, "nargs": "+", "help": "the census years to work on"},
    "run_no": {"type": int, "help": "number of this run, rising over time"},
    "study": {
        "help": "results folder of a modelling study, whose chosen models are used"
    },
    "map_output": {
        "help": "a folder of its own for the map from new_id back to the students"
    },
    "n_buckets": {"type": int, "help": "number of buckets of every stored history"},
    "n_replicates": {"type": int, "help": "number of resamples of the students"},
    "n_joint_terms": {
        "type": int,
        "help": "how many of the strongest pairs join the model",
    },
}

# Commands that are one step of a job, and work on what an earlier run has stored.
STEPS = (
    score_census_years,
    select_models,
    compare_selected_models,
    explain_neural_models,
    score_with_chosen_models,
    write_years,
)

STREAMING_TABLES = {
    "credit_hour_velocity": features.live_velocity,
    "enrolment_state": enrolment.live_enrolment,
    "monthly_aid_offers": features.live_monthly_offers,
    "school_gpa": features.live_school_gpa,
    "sign_ups": enrolment.live_sign_ups,
}


def _labels(args: argparse.Namespace) -> LabelPolicy:
    usual = LabelPolicy.for_year(args.boundary_year)
    return replace(usual, as_of=args.as_of or usual.as_of)


def _options(args: argparse.Namespace) -> FeatureOptions:
    return FeatureOptions(
        _labels(args), **{name: getattr(args, name) for name in FEATURE_FLAGS}
    )


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> None:
    """A job stores its own results; the result of a plain query is stored under the query's name."""
    takes = inspect.signature(query).parameters
    given = {
        name: getattr(args, name) for name in ("output", *PARAMETERS) if name in takes
    }
    given |= {
        name: build(args)
        for name, build in (("labels", _labels), ("options", _options))
        if name in takes
    }
    result = query(spark, args.input, **given)
    if "output" not in takes:
        StoredTable(spark, args.output, query.__name__).publish(result)


def _load_census(spark: SparkSession, args: argparse.Namespace) -> None:
    apply_delivery(
        StudentRecords(spark, args.input),
        read_delivery(spark, args.delivery),
        args.load_no,
        args.output,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    with STREAMING_TABLES[args.table](StudentRecords(spark, args.input)).running(
        args.output, args.every
    ):
        spark.streams.awaitAnyTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortspark", description="Student-retention analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(name: str, purpose: str, run: Callable) -> argparse.ArgumentParser:
        flags = commands.add_parser(name, help=purpose, description=purpose)
        flags.add_argument(
            "--input",
            required=True,
            help="folder of the extracts or, for models, of stored datasets",
        )
        flags.add_argument("--output", required=True, help="folder for the results")
        flags.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        flags.set_defaults(run=run)
        return flags

    for query in (*QUERIES.values(), *STEPS):
        flags = command(
            query.__name__, query.__doc__.splitlines()[0], partial(_run_query, query)
        )
        takes = inspect.signature(query).parameters
        if "labels" in takes or "options" in takes:
            flags.set_defaults(boundary_year=CURRENT_LABELS.boundary_year)
            flags.add_argument(
                "--boundary-year", type=int, help="the last labelled fall (%(default)s)"
            )
            flags.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                help="when sign-ups count (May 21 after it)",
            )
        if "options" in takes:
            for name, purpose in FEATURE_FLAGS.items():
                flags.add_argument(
                    f"--{name.replace('_', '-')}", action="store_true", help=purpose
                )
        for name in [name for name in PARAMETERS if name in takes]:
            default = takes[name].default
            when_absent = (
                {"required": True}
                if default is inspect.Parameter.empty
                else {"default": default}
            )
            flags.add_argument(
                f"--{name.replace('_', '-')}", **when_absent, **PARAMETERS[name]
            )

    flags = command(
        "load_census",
        "Upsert one census delivery into the stored census table.",
        _load_census,
    )
    flags.add_argument(
        "--delivery", required=True, help="Parquet file or folder of the delivery"
    )
    flags.add_argument(
        "--load-no",
        type=int,
        required=True,
        help="number of the delivery, rising over time",
    )

    flags = command("follow", "Keep a stored table current until stopped.", _follow)
    flags.add_argument("table", choices=STREAMING_TABLES)
    flags.add_argument(
        "--every", default="5 minutes", help="how often to look for new files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.run(SparkSession.getActiveSession() or build_session(settings=settings), args)
