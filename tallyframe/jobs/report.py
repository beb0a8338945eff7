"""Run one of the analyses on a folder of tables, and write its result to files."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe import plans
from tallyframe.session import job_session
from tallyframe.sources.files import FORMATS, write_as, write_csv
from tallyframe.sources.folders import require_paths_absent


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in each ``plans`` subpackage's ``queries`` module, keyed by name."""
    packages = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(f"{package.name}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    file_format: str = "parquet",
) -> None:
    """Write the full report to ``output_dir``, which must not already exist. CSV output includes a header."""
    require_paths_absent(spark, output_dir)
    report_df = available_reports()[name](spark, data_dir)
    if file_format == "csv":
        write_csv(report_df, output_dir, header=True)
    else:
        write_as(report_df, output_dir, file_format)


def main(argv: list[str] | None = None) -> None:
    names = sorted(available_reports())
    parser = argparse.ArgumentParser(
        description=__doc__, epilog=f"Reports: {', '.join(names)}"
    )
    parser.add_argument("name", choices=names, metavar="name", help="the report to run")
    parser.add_argument("tables", help="the folder that holds <table>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    args = parser.parse_args(argv)
    with job_session(args.name) as spark:
        run(spark, args.name, args.tables, args.output, args.format)


if __name__ == "__main__":
    main()
