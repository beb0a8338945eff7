"""Layout-aware text extraction for DataFrames of web pages."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.html.layout import visible_text
from tallyframe.llm.texts import map_text_batches


def extract_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's visible text as ``output_col``, replacing any column of that name. Does not shuffle.

    All content a browser would display is kept, including navigation and footers. Paragraphs and headings are
    separated by a blank line, list items get a marker and indentation, and table cells are padded into columns.

    Null or empty pages produce an empty string. Malformed markup is repaired much as it is in browsers, and there is
    no limit on page length or nesting depth. Duplicate rows are processed independently, other columns pass through
    unchanged, and empty input produces no rows.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(visible_text, batch.to_pylist()), pa.string())

    return pages.withColumn(
        output_col, map_text_batches(extract_batch, "string", html_col)
    )
