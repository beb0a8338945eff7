from collections import Counter
from pathlib import Path

import pytest

from tallyframe.jobs import (
    calculations,
    csv_conversion,
    csv_typing,
    format_export,
    passenger_clean,
    range_export,
    report,
    word_count,
)
from tallyframe.sources.tables import table_path
from tests.support import assert_rows, rows

# Synthetic passenger records.
PASSENGER_CSV = """\
passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked
1,0,3,"Doe, Mr. ""Jo""
Junior",male,20,1,2,T1,7.25,,S
2,1,1,Roe,female,25.5,0,0,T2,71,C85,""
3,x, 2,Poe,Male,"27,5",n/a,0,T3,8,, q
4,,,,"",,,,,,,
"""


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_text().split("\n")[:-1]
    ]


def test_passenger_cleaning(spark, tmp_path):
    (tmp_path / "in.csv").write_text(PASSENGER_CSV)
    assert passenger_clean.run(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out") == 2
    assert read_output_lines(tmp_path / "out") == [
        "passenger_id,survived,pclass,age,sibsp,parch,embarked,family_size,m,w",
        "1,0,3,20.0,1,2,S,4,true,false",
        "2,1,1,25.5,0,0,,1,false,true",
        "3,,,22.75,,0, q,,false,false",
        "4,,,22.75,,,,,,",
    ]
    assert rows(passenger_clean.read_cleaned(spark, f"{tmp_path}/out"))[0] == (
        1,
        0,
        3,
        20,
        1,
        2,
        "S",
        4,
        True,
        False,
    )


def test_csv_typing_writes_inferred_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text(PASSENGER_CSV)
    csv_typing.main([f"{tmp_path}/in.csv", f"{tmp_path}/out"])
    numeric_dtypes = {
        name: dtype
        for name, dtype in spark.read.parquet(f"{tmp_path}/out").dtypes
        if dtype != "string"
    }
    assert numeric_dtypes == {
        "passenger_id": "bigint",
        "pclass": "double",
        "parch": "bigint",
        "fare": "double",
    }
    assert ("name", 4, "text", 3) in rows(
        csv_typing.build_type_report(spark, f"{tmp_path}/in.csv")
    )


def test_word_count_reads_files_recursively_without_normalizing_words(spark, tmp_path):
    (tmp_path / "in" / "deeper").mkdir(parents=True)
    for name, text in {
        "a.txt": 'Cat cat\tcat,\r\n\n "cat"\fa\u00a0b',
        "deeper/b": "cat",
        "empty": "",
    }.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    word_count.main([f"{tmp_path}/in", f"{tmp_path}/out"])
    expected = Counter(["Cat", "cat", "cat,", '"cat"', "a\u00a0b", "cat"])
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(
        f"{word}\t{count}" for word, count in expected.items()
    )
    assert_rows(
        word_count.read_counts(spark, f"{tmp_path}/out"), list(expected.items())
    )


def test_overflow_propagates_null_and_rerun_is_idempotent(spark, tmp_path):
    max_safe_salary = (2**63 - 1) // 25
    salaries = [
        (1, 4),
        (2, None),
        (3, max_safe_salary),
        (4, max_safe_salary + 1),
        (5, -max_safe_salary - 1),
    ]
    spark.createDataFrame(salaries, "id bigint, salary bigint").write.parquet(
        f"{tmp_path}/in"
    )
    for shape in ["staged", "fan-out"] * 2:
        calculations.main([shape, f"{tmp_path}/in", f"{tmp_path}/job"])

    plus_five = [105, None, 25 * max_safe_salary + 5, None, None]
    for name, results in {
        "result": plus_five,
        "result1": plus_five,
        "result2": [110] + [None] * 4,
    }.items():
        expected = [(*row, result) for row, result in zip(salaries, results)]
        assert_rows(calculations.read_result(spark, f"{tmp_path}/job", name), expected)


@pytest.mark.parametrize(
    ("shape", "result"), [("staged", "result"), ("fan-out", "result1")]
)
def test_failed_calculation_restarts_from_scratch_when_input_changes(
    spark, tmp_path, monkeypatch, shape, result
):
    def append_input_row(*row):
        spark.createDataFrame([row], "id bigint, salary bigint").write.parquet(
            f"{tmp_path}/in", mode="append"
        )

    append_input_row(1, 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(calculations, "_adding", lambda *_: lambda df: 1 / 0)
        calculations.main([shape, f"{tmp_path}/in", f"{tmp_path}/job"])
    append_input_row(2, 2)
    calculations.main([shape, f"{tmp_path}/in", f"{tmp_path}/job"])
    assert_rows(
        calculations.read_result(spark, f"{tmp_path}/job", result),
        [(1, 1, 30), (2, 2, 55)],
    )


def test_conversion_reports_parquet_and_csv_sizes(spark, data_dir, tmp_path):
    source = Path(table_path(data_dir, "taxi_trips"))
    conversion = csv_conversion.run(spark, str(source), f"{tmp_path}/out")
    assert conversion.parquet_bytes == source.stat().st_size
    assert conversion.csv_bytes == sum(
        file.stat().st_size for file in (tmp_path / "out").glob("part-*")
    )


def test_export_can_write_single_file_per_format(spark, tmp_path):
    spark.range(6, numPartitions=3).write.parquet(f"{tmp_path}/in")
    format_export.main([f"{tmp_path}/in", f"{tmp_path}/out", "--files", "1"])
    assert sorted(file.parent.name for file in tmp_path.glob("out/*/part-*")) == [
        "csv",
        "json",
        "parquet",
    ]
    assert sorted(read_output_lines(tmp_path / "out" / "csv")) == list("012345")


def test_range_export_writes_requested_number_of_files(spark, tmp_path):
    range_export.main(["10", f"{tmp_path}/out", "--files", "3"])
    assert read_output_lines(tmp_path / "out") == list("0123456789")
    assert rows(range_export.describe_export(spark, f"{tmp_path}/out")) == [
        (3, 10, 10, 45)
    ]


def test_report_job_writes_named_report(spark, data_dir, tmp_path):
    report.main(["taxi_hourly_demand", data_dir, f"{tmp_path}/out", "--format", "csv"])
    header, *lines = read_output_lines(tmp_path / "out")
    assert header == "start_hour,trips"
    assert [line.split(",")[0] for line in lines] == [*map(str, range(24)), ""]


@pytest.mark.parametrize(
    "job",
    [
        csv_conversion,
        csv_typing,
        format_export,
        passenger_clean,
        range_export,
        word_count,
    ],
)
def test_job_refuses_to_overwrite_existing_output(spark, tmp_path, job):
    (tmp_path / "json").write_text("precious")
    with pytest.raises(FileExistsError):
        job.main(["1", str(tmp_path)])
    assert [file.read_text() for file in tmp_path.iterdir()] == ["precious"]
