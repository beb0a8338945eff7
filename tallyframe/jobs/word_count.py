"""Count the words in a folder of text files, and write one line per word: word, tab, count."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import words
from tallyframe.operators.ranking import count_by_value
from tallyframe.session import job_session
from tallyframe.sources.files import read_lines
from tallyframe.sources.folders import require_paths_absent


def count_words(table: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word``. Partial aggregation keeps frequent words from becoming hot keys."""
    return count_by_value(
        table.select(F.explode(words(F.col(column))).alias("word")),
        "word",
        "occurrences",
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the word counts to ``output_dir``, which must not already exist. Each file is sorted by word."""
    require_paths_absent(spark, output_dir)
    counts_df = count_words(read_lines(spark, input_dir), "line").sortWithinPartitions(
        "word"
    )
    counts_df.select(F.concat_ws("\t", "word", "occurrences")).write.text(output_dir)


def read_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the word counts written by ``run``."""
    fields = F.split("line", "\t")
    return read_lines(spark, output_dir).select(
        fields[0].alias("word"), fields[1].cast("bigint").alias("occurrences")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="a folder of UTF-8 text files")
    parser.add_argument("output", help="a new folder for the counts")
    args = parser.parse_args(argv)
    with job_session("word count") as spark:
        run(spark, args.input, args.output)


if __name__ == "__main__":
    main()
