"""Run one corpus query from the command line and store its result as a new Parquet folder."""

import argparse

from pyspark.sql import SparkSession

from cohortspark.llm import queries
from cohortspark.session import build_session

COMMANDS = (
    queries.page_main_text,
    queries.document_licenses,
    queries.document_quality,
    queries.document_toxicity,
    queries.document_fingerprints,
    queries.document_near_duplicates,
    queries.document_repeated_paragraphs,
    queries.document_repeated_strings,
    queries.document_mixing_rates,
    queries.document_tokens,
    queries.embedding_neighbours,
    queries.benchmark_matches,
    queries.conversation_repairs,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortspark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to create for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
