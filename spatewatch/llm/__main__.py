"""Run one of the built-in corpus reports from the command line."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from spatewatch.llm import queries
from spatewatch.session import build_session
from spatewatch.storage.outputs import OutputFolder

REPORTS = {
    name: report
    for name, report in getmembers(queries, isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report as Parquet to a subdirectory named after it."""
    parser = ArgumentParser("python -m spatewatch.llm", description=__doc__)
    parser.add_argument("report", choices=list(REPORTS))
    parser.add_argument(
        "--data", required=True, help="folder of tables, each as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the report")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    OutputFolder(spark, args.output).write(
        args.report, REPORTS[args.report](spark, args.data)
    )


if __name__ == "__main__":
    main()
