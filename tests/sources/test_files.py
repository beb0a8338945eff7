import itertools
import math
from datetime import date, datetime

import pytest

from tallyframe.sources import files
from tallyframe.sources.inline import create_inline_df
from tests.support import assert_rows, rows, settings

# Synthetic test data: all short sequences of characters that can break CSV parsing, plus other edge-case values.
SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "a"]
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in range(4)
    for chars in itertools.product(SPECIAL_CHARS, repeat=length)
]
EDGE_CASE_STRINGS += [
    None,
    "null",
    "NULL",
    "\\N",
    "#x",
    "\t",
    "\x00",
    "a\x00b",
    "\ufeffa",
    "é\U0001f600",
    "x" * 200_000,
]


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_strings_round_trip_in_any_column_position(spark, tmp_path, file_format):
    expected = [(text, text, text) for text in EDGE_CASE_STRINGS]
    df = create_inline_df(spark, expected, "first string, middle string, last string")
    files.write_as(df, f"{tmp_path}/out", file_format)
    assert_rows(
        files.read_as(spark, f"{tmp_path}/out", file_format, df.schema), expected
    )


def test_csv_strings_round_trip_without_schema(spark, tmp_path):
    expected = [(text, text) for text in EDGE_CASE_STRINGS]
    files.write_csv(
        create_inline_df(spark, expected, "first string, last string"),
        f"{tmp_path}/out",
        header=True,
    )
    assert_rows(files.read_csv_as_strings(spark, f"{tmp_path}/out"), expected)


def test_byte_order_mark_is_stripped_only_at_file_start(spark, tmp_path):
    df = create_inline_df(spark, [("\ufeffa", "\ufeffb")], "first string, last string")
    files.write_csv(df, f"{tmp_path}/out", header=False)
    assert rows(files.read_csv(spark, f"{tmp_path}/out", False, df.schema)) == [
        ("a", "\ufeffb")
    ]


@pytest.mark.parametrize("text", ["a\rb", "a\r\nb", "a\nb"])
def test_newline_in_first_csv_field_does_not_affect_line_separator_detection(
    spark, tmp_path, text
):
    expected = [(text, 1), ("plain", 2), (text, 3)]
    df = create_inline_df(spark, expected, "text string, id int")
    files.write_as(df, f"{tmp_path}/out", "csv", files=1)
    assert_rows(files.read_as(spark, f"{tmp_path}/out", "csv", df.schema), expected)


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_round_trip_preserves_numeric_and_timestamp_precision(
    spark, tmp_path, file_format
):
    # The first timestamp falls in the spring DST gap of the test session's time zone.
    expected = [
        (
            2**63 - 1,
            0.1 + 0.2,
            datetime(2016, 3, 13, 2, 30, 0, 123456),
            date(1970, 1, 1),
            True,
        ),
        (-(2**63), math.inf, datetime(1, 1, 1), date(9999, 12, 31), False),
        (0, math.nan, None, None, None),
        (None, None, None, None, None),
    ]
    df = create_inline_df(
        spark, expected, "n bigint, x double, at timestamp_ntz, day date, yes boolean"
    )
    files.write_as(df, f"{tmp_path}/out", file_format)
    actual = rows(files.read_as(spark, f"{tmp_path}/out", file_format, df.schema))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_is_read_as_strings(spark, tmp_path, line_end):
    lines = ["\ufeffid,name", '1,"Doe, ""J."" Jane"', "2,", '3,""', ""]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    df = files.read_csv_as_strings(spark, str(tmp_path))
    assert df.columns == ["id", "name"]
    assert rows(df) == [("1", 'Doe, "J." Jane'), ("2", None), ("3", "")]


@pytest.mark.parametrize(
    "content", ["a,b\n1,two\n", "b,a\n1,2\n"], ids=["wrong type", "wrong header"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(
            spark, str(tmp_path), header=True, schema="a int, b int"
        ).collect()


def test_csv_file_is_split_into_partitions_unless_fields_may_be_multiline(
    spark, tmp_path
):
    text_df = spark.range(3000, numPartitions=1).selectExpr(
        "id", """get(array('a,"b"', ''), int(id % 3)) AS text"""
    )
    numeric_df = text_df.selectExpr("id", "id / nullif(id % 2, 0) AS ratio")
    files.write_csv(text_df, f"{tmp_path}/text", header=True)
    files.write_csv(numeric_df, f"{tmp_path}/numbers", header=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            files.read_csv(
                spark, f"{tmp_path}/text", True, text_df.schema
            ).rdd.getNumPartitions()
            == 1
        )
        for actual_df, expected_df in [
            (
                files.read_csv(spark, f"{tmp_path}/numbers", True, numeric_df.schema),
                numeric_df,
            ),
            (
                files.read_csv(
                    spark, f"{tmp_path}/text", True, text_df.schema, splittable=True
                ),
                text_df,
            ),
            (
                files.read_csv_as_strings(spark, f"{tmp_path}/text", splittable=True),
                text_df.selectExpr("string(id)", "text"),
            ),
        ]:
            assert actual_df.rdd.getNumPartitions() > 3
            assert_rows(actual_df, expected_df)


def test_splits_contain_each_row_exactly_once(spark, tmp_path):
    files.write_splits(spark.range(500), str(tmp_path), "id", {"train": 3, "test": 1})
    assignments = rows(files.read_splits(spark, str(tmp_path)))
    assert sorted(key for key, _ in assignments) == list(range(500))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/test"),
        [(key,) for key, split in assignments if split == "test"],
    )


def test_write_splits_writes_nothing_if_any_split_exists(spark, tmp_path):
    (tmp_path / "test").mkdir()
    with pytest.raises(FileExistsError):
        files.write_splits(spark.range(5), str(tmp_path), "id", {"train": 3, "test": 1})
    assert not (tmp_path / "train").exists()
