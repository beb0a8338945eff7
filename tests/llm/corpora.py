"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.inline import create_inline_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    key row copy label turn count digest keep_id kept shard slot size node fingerprint component_id leaks score found
    serial group piece block section part votes toxic a.b""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du an el"
) -> str:
    """Generate ``num_words`` random words of one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


# Null, empty, blank and very long texts; texts that differ only in case; a duplicate row; null and boundary IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "Same text, twice"),
    (5, "same TEXT, twice"),
    (6, "École\u00a0 \U0001f600 a\x00b"),
    (7, "école\u00a0 \U0001f600 a\x00b"),
    (8, generate_text(8, 120_000)),
    (9, generate_text(9, 40)),
    (9, generate_text(9, 40)),
    (None, generate_text(10, 30)),
    (-(2**63), "12 345 ..."),
    (2**63 - 1, "word"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_inline_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS`` that ``df`` does not already have."""
    return df.select(
        "*",
        *(
            F.lit("other").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )
