"""Run one corpus job on a folder of Parquet tables and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "data_dir", help="folder that holds documents.parquet"
            )
            subparser.add_argument("output", help="new Parquet folder for the result")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
