"""Staff queries over the ``employee``, ``office`` and ``company`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.statistics import filter_above_average
from tallyframe.plans.staff import employees, offices
from tallyframe.sources.tables import read_table


def employee_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview up to ``rows`` arbitrary employees. The scan stops once the limit is reached."""
    return _read_employees(spark, data_dir).select("id", "name", "surname").limit(rows)


def employee_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's full name."""
    return employees.full_names(_read_employees(spark, data_dir))


def employee_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee count and the max, min and mean salary."""
    return employees.salary_stats(_read_employees(spark, data_dir))


def employee_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by salary range, name list, name pattern and name length."""
    return employees.count_by_segment(
        _read_employees(spark, data_dir), employees.standard_segments()
    )


def employee_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees for each name longer than three characters, most frequent first."""
    return employees.common_names(_read_employees(spark, data_dir), min_employees=1)


def employee_common_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names longer than three characters that are shared by at least 150 employees."""
    return employees.common_names(_read_employees(spark, data_dir))


def employee_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent first names."""
    return employees.top_names(_read_employees(spark, data_dir))


def employee_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees who earn more than the mean salary."""
    return filter_above_average(_read_employees(spark, data_dir), "salary").select(
        "id", "name", "surname"
    )


def employee_sql_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees earning more than 5000 for each listed name, using Spark SQL."""
    return employees.count_high_earners_by_name(_read_employees(spark, data_dir))


def employee_batch_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each employee's initial using a pandas batch function."""
    return employees.with_initials(_read_employees(spark, data_dir))


def office_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company name and country for each office."""
    return offices.office_companies(
        read_table(spark, data_dir, "office"), read_table(spark, data_dir, "company")
    )


def company_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries in which each company has an office."""
    return offices.company_countries(
        read_table(spark, data_dir, "office"), read_table(spark, data_dir, "company")
    )


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee")
