"""Employee name and salary reports."""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import join_with_spaces
from tallyframe.operators.batches import map_batches
from tallyframe.operators.ranking import count_by_value, sort_descending, most_frequent
from tallyframe.operators.views import query_views
from tallyframe.sources.inline import create_inline_df

# Salary bounds and names used as filters in the standard reports.
SALARY_BAND = (5000, 8000)
LISTED_NAMES = ("Tom", "Mark", "Kate")

HIGH_EARNERS_BY_NAME_SQL = """
    SELECT name, count(*) AS employees
    FROM staff LEFT SEMI JOIN listed_names USING (name)
    WHERE salary > :salary
    GROUP BY name
"""


def full_names(employees: DataFrame) -> DataFrame:
    """Concatenate name and surname with a space. Nulls are treated as empty strings, so the result is never null."""
    return employees.select(
        "id", join_with_spaces(F.col("name"), F.col("surname")).alias("full_name")
    )


def salary_stats(employees: DataFrame) -> DataFrame:
    """Compute the employee count and the max, min and mean of the non-null salaries."""
    return employees.agg(
        F.count("*").alias("employees"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.avg("salary").alias("avg_salary"),
    )


def standard_segments() -> dict[str, Column | str]:
    """Return the salary and name filter conditions for the standard headcount report."""
    salary, name = F.col("salary"), F.col("name")
    low, high = SALARY_BAND
    return {
        f"over_{low}": salary > low,
        "inside_band": (salary > low) & (salary < high),
        "outside_band": f"salary <= {low} OR salary >= {high}",
        "named_tom": name == "Tom",
        "named_in_list": name.isin(*LISTED_NAMES),
        "starts_with_a": name.like("A%"),
        "a_and_four_long": name.like("A___"),
        "four_long": F.length(name) == 4,
    }


def count_by_segment(
    employees: DataFrame, segments: Mapping[str, Column | str]
) -> DataFrame:
    """Count the rows matching each condition (a Column or SQL expression) in a single scan, returning one row."""
    conditions = {
        name: F.expr(expr) if isinstance(expr, str) else expr
        for name, expr in segments.items()
    }
    return employees.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def common_names(
    employees: DataFrame, min_employees: int = 150, min_length: int = 4
) -> DataFrame:
    """Return names with at least ``min_length`` characters and ``min_employees`` occurrences, most frequent first."""
    counts = count_by_value(
        employees.where(F.length("name") >= min_length), "name", "employees"
    )
    return sort_descending(
        counts.where(F.col("employees") >= min_employees), "employees", "name"
    )


def top_names(employees: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent non-null names."""
    return most_frequent(
        employees.where(F.col("name").isNotNull()), "name", "employees", k
    )


def count_high_earners_by_name(
    employees: DataFrame,
    names: Sequence[str] = LISTED_NAMES,
    threshold: int = SALARY_BAND[0],
) -> DataFrame:
    """Count the employees earning more than ``threshold`` for each name in ``names``."""
    spark = employees.sparkSession
    names_df = create_inline_df(spark, [(name,) for name in names], "name string")
    return query_views(
        spark,
        HIGH_EARNERS_BY_NAME_SQL,
        {"staff": employees, "listed_names": names_df},
        {"salary": threshold},
    )


def with_initials(employees: DataFrame) -> DataFrame:
    """Return ID, name and salary, with the first character of the name as ``name_alias``."""
    schema = "id bigint, name string, salary bigint, name_alias string"
    return map_batches(employees.select("id", "name", "salary"), _add_initial, schema)


def _add_initial(batch: pd.DataFrame) -> pd.DataFrame:
    return batch.assign(name_alias=batch["name"].str.slice(0, 1))
