"""Checksum validation of copies against their source, with one scan of each and no join."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyframe.functions.cells import named


class CopyMismatchError(ValueError):
    """Raised when a copy's schema or rows differ from the source."""


def verify_copies(source_df: DataFrame, *copies: DataFrame) -> None:
    """Raise ``CopyMismatchError`` unless each copy matches the source's dtypes and rows, ignoring row order."""
    expected = _compute_checksum(source_df)
    for copy_df in copies:
        if copy_df.dtypes != source_df.dtypes:
            raise CopyMismatchError(
                f"the copy has the columns {copy_df.dtypes}, not {source_df.dtypes}"
            )
        actual = _compute_checksum(copy_df)
        if actual != expected:
            raise CopyMismatchError(
                f"the copy's {actual.rows} rows differ from the source's {expected.rows}"
            )


def _compute_checksum(df: DataFrame) -> Row:
    # xxhash64 skips nulls, so include a null flag per column to distinguish which columns are null.
    row_hash = F.xxhash64(
        *(
            expr
            for column in map(named, df.columns)
            for expr in (column.isNull(), column)
        )
    )
    return df.agg(
        F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
