import importlib
import os
import pkgutil
import subprocess
import sys
from pathlib import Path

import pytest

import tallyframe
from tallyframe import jobs, streaming

MODULES = [
    importlib.import_module(module.name)
    for package in (jobs, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
]
COMMANDS = [module for module in MODULES if hasattr(module, "main")]
SINGLE_PATH_COMMANDS = {"tallyframe.jobs.image_classifier"}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda module: module.__name__)
def test_rejects_wrong_argument_count(command):
    for arg_count in (0, 2 if command.__name__ in SINGLE_PATH_COMMANDS else 1, 4):
        with pytest.raises(SystemExit) as exc_info:
            command.main(["1"] * arg_count)
        assert exc_info.value.code == 2


def test_job_runs_as_standalone_process(tmp_path):
    (tmp_path / "in.txt").write_text("a b a")
    env = os.environ | {
        "PYTHONPATH": str(Path(tallyframe.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell",
    }
    command = [sys.executable, "-m", "tallyframe.jobs.word_count", "in.txt", "out"]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    assert [file.read_text() for file in tmp_path.glob("out/part-*")] == [
        "a\t2\nb\t1\n"
    ]
