"""Pipelines that checkpoint each stage so an interrupted run can resume.

Each run stores its checkpoints and an input ID in a version of ``work_dir``. While that version is
unpublished, the next call with the same input ID resumes it. Any other call starts a new run.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.concurrency import map_concurrently
from tallyframe.sources import folders
from tallyframe.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)

Source = Callable[[], DataFrame]
Step = Callable[[DataFrame], DataFrame]


def run_chain(
    spark: SparkSession,
    work_dir: str,
    input_id: str,
    load: Source,
    steps: Mapping[str, Step],
    result_dir: str,
) -> None:
    """Load the input, apply ``steps`` in order, and publish the final output to ``result_dir``."""
    with _open_run_dir(spark, work_dir, input_id) as run_dir:
        df = _checkpoint_stage(spark, f"{run_dir}/0-load", load)
        for index, (name, step) in enumerate(steps.items(), start=1):
            df = _checkpoint_stage(
                spark, f"{run_dir}/{index}-{name}", partial(step, df)
            )
        VersionedDirectory(spark, result_dir).write(df)


def run_fan_out(
    spark: SparkSession,
    work_dir: str,
    input_id: str,
    shared: Source,
    branches: Mapping[str, Step],
    output_dir: str,
) -> None:
    """Compute ``shared`` once and publish each branch's result to ``output_dir/<branch name>``.

    Branches run concurrently. A failure does not stop the others, and only failed branches are rerun on resume.
    """
    with _open_run_dir(spark, work_dir, input_id) as run_dir:
        shared_df = _checkpoint_stage(spark, f"{run_dir}/shared", shared)

        def run_branch(name: str) -> None:
            marker_path = f"{run_dir}/{name}.done"
            if not folders.exists(spark, marker_path):
                VersionedDirectory(spark, f"{output_dir}/{name}").write(
                    branches[name](shared_df)
                )
                folders.write_note(spark, marker_path)

        map_concurrently(spark, run_branch, branches)


@contextmanager
def _open_run_dir(spark: SparkSession, work_dir: str, input_id: str) -> Iterator[str]:
    def matches_input_id(path: str) -> bool:
        return (
            folders.exists(spark, f"{path}/_INPUT")
            and folders.read_text_file(spark, f"{path}/_INPUT") == input_id
        )

    with VersionedDirectory(spark, work_dir).new_version(
        resume_if=matches_input_id
    ) as run_dir:
        if not matches_input_id(run_dir):
            folders.write_note(spark, f"{run_dir}/_INPUT", input_id)
        yield run_dir


def _checkpoint_stage(
    spark: SparkSession, stage_dir: str, compute: Source
) -> DataFrame:
    output = VersionedDirectory(spark, stage_dir)
    if output.current() is not None:
        log.info("reusing the finished stage in %s", stage_dir)
        return output.read()
    df = compute()
    output.write(df)
    return output.read(df.schema)
