"""Resumable arithmetic on an integer column, run as a chain of stages or fanned out into two results.

Arithmetic is exact. On 64-bit overflow the row is kept and its value becomes null in that and all later stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.stages import Step, run_chain, run_fan_out
from tallyframe.session import job_session
from tallyframe.sources.folders import compute_listing_digest, create_scratch_dir
from tallyframe.sources.tables import read_columns, table_path
from tallyframe.sources.versions import VersionedDirectory

# Every result is FACTOR times the input value, plus that result's addend.
FACTOR = 25
CHAIN_ADDEND = 5
BRANCH_ADDENDS = {"result1": 5, "result2": 10}


def run_staged(
    spark: SparkSession, input_path: str, job_dir: str, column: str = "salary"
) -> None:
    """Load, multiply, add and write in sequence. The output is the current version of ``job_dir/result``."""
    run_chain(
        spark,
        work_dir=f"{job_dir}/staged-runs",
        input_id=_input_fingerprint(spark, input_path, column),
        load=lambda: _load(spark, input_path, column),
        steps={"multiply": _multiply, "add": _adding(CHAIN_ADDEND, "result")},
        result_dir=f"{job_dir}/result",
    )


def run_fanned_out(
    spark: SparkSession, input_path: str, job_dir: str, column: str = "salary"
) -> None:
    """Load and multiply once, then write ``job_dir/result1`` and ``job_dir/result2`` independently."""
    run_fan_out(
        spark,
        work_dir=f"{job_dir}/fan-out-runs",
        input_id=_input_fingerprint(spark, input_path, column),
        shared=lambda: _multiply(_load(spark, input_path, column)),
        branches={
            name: _adding(addend, name) for name, addend in BRANCH_ADDENDS.items()
        },
        output_dir=job_dir,
    )


def read_result(spark: SparkSession, job_dir: str, name: str = "result") -> DataFrame:
    """Read the latest version of ``result``, ``result1`` or ``result2``."""
    return VersionedDirectory(spark, f"{job_dir}/{name}").read()


def staged_calculation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged calculation on the salaries in ``data_dir`` and return the saved result."""
    job_dir = create_scratch_dir(spark, "staged-calculation")
    run_staged(spark, table_path(data_dir, "employee"), job_dir)
    return read_result(spark, job_dir)


def fan_out_calculation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both branches on the salaries in ``data_dir`` and join their saved results on ``id``."""
    job_dir = create_scratch_dir(spark, "fan-out-calculation")
    run_fanned_out(spark, table_path(data_dir, "employee"), job_dir)
    result1_df, result2_df = (
        read_result(spark, job_dir, name) for name in BRANCH_ADDENDS
    )
    return result1_df.join(result2_df.drop("input_value"), "id")


def _input_fingerprint(spark: SparkSession, input_path: str, column: str) -> str:
    """Fingerprint the input so an interrupted run resumes only if the path, column and files are unchanged."""
    return f"{input_path}\n{column}\n{compute_listing_digest(spark, input_path)}"


def _load(spark: SparkSession, input_path: str, column: str) -> DataFrame:
    source_df = read_columns(spark, input_path, ["id", column])
    return source_df.select("id", F.col(column).cast("bigint").alias("input_value"))


def _multiply(loaded: DataFrame) -> DataFrame:
    return loaded.withColumn("product", F.try_multiply("input_value", F.lit(FACTOR)))


def _adding(addend: int, name: str) -> Step:
    return lambda df: df.select(
        "id", "input_value", F.try_add("product", F.lit(addend)).alias(name)
    )


def main(argv: list[str] | None = None) -> None:
    runners = {"staged": run_staged, "fan-out": run_fanned_out}
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("shape", choices=runners)
    parser.add_argument("input", help="Parquet with an id column")
    parser.add_argument(
        "job_dir", help="the folder for stages and results; give the same one to resume"
    )
    parser.add_argument(
        "--column", default="salary", help="the integer column to calculate with"
    )
    args = parser.parse_args(argv)
    with job_session(f"{args.shape} calculation") as spark:
        runners[args.shape](spark, args.input, args.job_dir, args.column)


if __name__ == "__main__":
    main()
