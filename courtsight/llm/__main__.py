"""Command-line interface: `python -m courtsight.llm JOB INPUT_FOLDER OUTPUT_TABLE`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from courtsight.llm import queries
from courtsight.runtime import build_session, discarding_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on the corpus and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m courtsight.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
            subparser.add_argument(
                "data_dir", help="the folder that holds documents.parquet"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with discarding_scratch(spark):
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
