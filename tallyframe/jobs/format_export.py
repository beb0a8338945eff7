"""Export a table as headerless CSV, JSON Lines and Parquet, and read each export back."""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.operators.concurrency import map_concurrently
from tallyframe.operators.verification import verify_copies
from tallyframe.session import job_session
from tallyframe.sources.files import FORMATS, read_as, write_as
from tallyframe.sources.folders import require_paths_absent, create_scratch_dir
from tallyframe.sources.tables import table_path


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    files: int | None = None,
    verify: bool = False,
) -> DataFrame:
    """Write each ``output_dir/<format>``, which must not already exist, and return the ``read_exports`` result.

    ``files`` sets the number of files per format. If ``verify`` is set, fail when an export differs from the source.
    """
    require_paths_absent(spark, *(f"{output_dir}/{fmt}" for fmt in FORMATS))
    source_df = spark.read.parquet(input_path)
    map_concurrently(
        spark,
        lambda fmt: write_as(source_df, f"{output_dir}/{fmt}", fmt, files),
        FORMATS,
    )
    if verify:
        verify_copies(
            source_df,
            *(
                read_as(spark, f"{output_dir}/{fmt}", fmt, source_df.schema)
                for fmt in FORMATS
            ),
        )
    return read_exports(spark, output_dir, source_df.schema)


def read_exports(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """Read and union all exports, tagging each row with its ``file_format``."""
    export_dfs = (
        read_as(spark, f"{output_dir}/{fmt}", fmt, schema).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt in FORMATS
    )
    return reduce(DataFrame.unionByName, export_dfs)


def employee_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee table in ``data_dir`` and return the rows read back from all three formats."""
    return run(
        spark,
        table_path(data_dir, "employee"),
        create_scratch_dir(spark, "employee-export"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="a Parquet file or folder")
    parser.add_argument(
        "output", help="the folder that receives csv/, json/ and parquet/"
    )
    parser.add_argument(
        "--files", type=int, help="files per format; 1 suits small tables only"
    )
    args = parser.parse_args(argv)
    with job_session("format export") as spark:
        run(spark, args.input, args.output, args.files, verify=True)


if __name__ == "__main__":
    main()
