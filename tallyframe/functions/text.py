"""Text tokenization and concatenation. Case, punctuation and Unicode normalization form are always preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than space, tab, line feed, carriage return and form feed.
WORD_PATTERN = "[^ \t\n\r\f]+"


def words(text: Column) -> Column:
    """Tokenize text into an array of ``WORD_PATTERN`` matches. Other whitespace, such as NBSP, is not a delimiter."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def before_first_space(text: Column) -> Column:
    """Return the substring before the first space, or the whole string if there is none."""
    return F.substring_index(text, " ", 1)


def join_with_spaces(*parts: Column) -> Column:
    """Concatenate ``parts`` with single spaces, treating nulls as empty strings instead of skipping them."""
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))
