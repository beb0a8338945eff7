import pytest

from tallyframe.operators.verification import CopyMismatchError, verify_copies
from tallyframe.sources.inline import create_inline_df

SCHEMA = "a string, b string"
SOURCE_ROWS = [("x", None), ("y", "z"), ("y", "z")]


def test_verify_copies_ignores_row_order(spark):
    verify_copies(
        create_inline_df(spark, SOURCE_ROWS, SCHEMA),
        create_inline_df(spark, SOURCE_ROWS[::-1], SCHEMA),
    )


@pytest.mark.parametrize(
    ("copy", "schema"),
    [
        ([(None, "x"), *SOURCE_ROWS[1:]], SCHEMA),
        ([("x", ""), *SOURCE_ROWS[1:]], SCHEMA),
        (SOURCE_ROWS[:1] * 3, SCHEMA),
        (SOURCE_ROWS[:2], SCHEMA),
        (SOURCE_ROWS, "a string, b binary"),
    ],
    ids=[
        "shifted cell",
        "null became empty",
        "other repeats",
        "lost row",
        "other type",
    ],
)
def test_verify_copies_raises_on_data_or_schema_mismatch(spark, copy, schema):
    with pytest.raises(CopyMismatchError):
        verify_copies(
            create_inline_df(spark, SOURCE_ROWS, SCHEMA),
            create_inline_df(spark, copy, schema),
        )
