"""Company office locations. Offices with a null or unmatched ``company_id`` are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import lookup_join
from tallyframe.operators.ranking import ascending


def office_companies(offices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the company name and country for each office."""
    valid_offices = offices.filter(F.col("company_id").isNotNull()).select(
        "company_id", "country"
    )
    company_names = companies.select(F.col("id").alias("company_id"), "name")
    return lookup_join(valid_offices, company_names, ["company_id"]).select(
        "name", "country"
    )


def company_countries(offices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the distinct (company name, country) pairs, sorted by name and country."""
    # Deduplicate to one row per company and country before the join.
    locations = offices.select("company_id", "country").distinct()
    joined = locations.join(companies, locations["company_id"] == companies["id"])
    return ascending(joined.select("name", "country").distinct(), "name", "country")
