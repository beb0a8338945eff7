"""Write the integers from 0 up to a count as text, one per line, spread over a chosen number of files."""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numeric import sum_or_zero
from tallyframe.session import job_session
from tallyframe.sources.files import read_lines
from tallyframe.sources.folders import require_paths_absent, create_scratch_dir
from tallyframe.sources.tables import read_table

LAYOUT_PARTITIONS = {"four": 4, "single": 1}


def run(spark: SparkSession, count: int, output_dir: str, files: int) -> None:
    """Write the range to ``output_dir``, which must not already exist, with one file per partition and no shuffle."""
    require_paths_absent(spark, output_dir)
    spark.range(count, numPartitions=files).select(
        F.col("id").cast("string")
    ).write.text(output_dir)


def describe_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize an export in one row: counts of non-empty files, lines and distinct values, and the sum of values."""
    value = F.col("line").cast("bigint")
    return read_lines(spark, output_dir).agg(
        F.count_distinct("file_path").cast("int").alias("file_count"),
        F.count("*").alias("line_count"),
        F.count_distinct(value).alias("distinct_values"),
        sum_or_zero(value).alias("value_sum"),
    )


def range_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one sequence number per employee for each layout in ``LAYOUT_PARTITIONS`` and summarize the output."""
    count = read_table(spark, data_dir, "employee").count()
    scratch_dir = create_scratch_dir(spark, "range-export")
    summary_dfs = []
    for layout, num_files in LAYOUT_PARTITIONS.items():
        run(spark, count, f"{scratch_dir}/{layout}", num_files)
        summary_dfs.append(
            describe_export(spark, f"{scratch_dir}/{layout}").select(
                F.lit(layout).alias("layout"), "*"
            )
        )
    return reduce(DataFrame.unionByName, summary_dfs)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("count", type=int, help="how many integers")
    parser.add_argument("output", help="a new folder for the text files")
    parser.add_argument(
        "--files", type=int, default=LAYOUT_PARTITIONS["four"], help="how many files"
    )
    args = parser.parse_args(argv)
    with job_session("range export") as spark:
        run(spark, args.count, args.output, args.files)


if __name__ == "__main__":
    main()
