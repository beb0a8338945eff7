import pytest
from pyspark.sql import functions as F

from tallyframe.operators.stages import run_chain, run_fan_out
from tallyframe.sources.versions import VersionedDirectory
from tests.support import assert_rows


class RecordingSteps:
    """Pipeline steps that record their calls. Steps listed in ``broken`` fail partway through their write."""

    def __init__(self, spark):
        self.spark = spark
        self.called = []
        self.broken = set()
        self.size = 3

    def load(self):
        self.called.append("load")
        return self.spark.range(self.size)

    def adding(self, name, increment):
        def step(df):
            self.called.append(name)
            should_fail = F.lit(name in self.broken) & (F.col("id") % 3 == 2)
            return df.select(
                F.when(should_fail, F.raise_error("lost"))
                .otherwise(F.col("id") + increment)
                .alias("id")
            )

        return step

    def take_calls(self):
        calls, self.called = self.called, []
        return calls


@pytest.fixture
def steps(spark):
    return RecordingSteps(spark)


def test_chain_resumes_from_failed_stage_and_reruns_fully_after_success(
    spark, steps, tmp_path
):
    stages = {
        name: steps.adding(name, increment)
        for name, increment in [("a", 10), ("b", 100), ("c", 1000)]
    }
    output_dir = VersionedDirectory(spark, f"{tmp_path}/result")

    def run_pipeline():
        run_chain(
            spark, f"{tmp_path}/work", "input", steps.load, stages, output_dir.root
        )

    steps.broken = {"b"}
    with pytest.raises(Exception, match="lost"):
        run_pipeline()
    assert steps.take_calls() == ["load", "a", "b"]
    assert output_dir.current() is None

    steps.broken = set()
    run_pipeline()
    assert steps.take_calls() == ["b", "c"]
    assert_rows(output_dir.read(), [(1110,), (1111,), (1112,)])

    steps.size = 1
    run_pipeline()
    assert steps.take_calls() == ["load", "a", "b", "c"]
    assert_rows(output_dir.read(), [(1110,)])


def test_fan_out_isolates_failure_and_retries_only_failed_branch(
    spark, steps, tmp_path
):
    branches = {"left": steps.adding("left", 5), "right": steps.adding("right", 10)}
    left_dir, right_dir = (
        VersionedDirectory(spark, f"{tmp_path}/out/{name}") for name in branches
    )

    steps.broken = {"left"}
    with pytest.raises(Exception, match="lost"):
        run_fan_out(
            spark, f"{tmp_path}/work", "input", steps.load, branches, f"{tmp_path}/out"
        )
    assert sorted(steps.take_calls()) == ["left", "load", "right"]
    assert left_dir.current() is None
    assert_rows(right_dir.read(), [(10,), (11,), (12,)])

    steps.broken = set()
    run_fan_out(
        spark, f"{tmp_path}/work", "input", steps.load, branches, f"{tmp_path}/out"
    )
    assert steps.take_calls() == ["left"]
    assert_rows(left_dir.read(), [(5,), (6,), (7,)])


@pytest.mark.parametrize(
    ("run", "result"), [(run_chain, "out"), (run_fan_out, "out/b")]
)
def test_failed_run_is_not_resumed_when_input_changes(
    spark, steps, tmp_path, run, result
):
    stages = {"a": steps.adding("a", 0), "b": steps.adding("b", 10)}
    steps.broken = {"a"}
    with pytest.raises(Exception, match="lost"):
        run(
            spark,
            f"{tmp_path}/work",
            "first input",
            steps.load,
            stages,
            f"{tmp_path}/out",
        )
    steps.take_calls()

    steps.broken, steps.size = set(), 1
    run(
        spark, f"{tmp_path}/work", "second input", steps.load, stages, f"{tmp_path}/out"
    )
    assert sorted(steps.take_calls()) == ["a", "b", "load"]
    assert_rows(VersionedDirectory(spark, f"{tmp_path}/{result}").read(), [(10,)])
