"""Trip demand and fare reports. Hours and dates are in local time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.clock import Zone, to_local_time
from tallyframe.operators.ranking import (
    ascending,
    count_by_value,
    sort_descending,
    most_frequent,
)
from tallyframe.operators.statistics import numeric_means

CITY_UTC_OFFSET = timedelta(hours=3)


def count_trips(
    trips: DataFrame,
    zone: Zone = CITY_UTC_OFFSET,
    morning_hours: tuple[int, int] = (6, 12),
) -> DataFrame:
    """Count all trips and those that start within ``morning_hours`` (start inclusive, end exclusive)."""
    hour = F.hour(_start(zone))
    is_morning = (hour >= morning_hours[0]) & (hour < morning_hours[1])
    return trips.agg(
        F.count("*").alias("trips"), F.count_if(is_morning).alias("morning_trips")
    )


def filter_trips(
    trips: DataFrame, condition: str, zone: Zone = CITY_UTC_OFFSET
) -> DataFrame:
    """Add the local ``start_hour`` and filter trips by ``condition``.

    The condition is a SQL expression that may reference any column. Spark rejects it if it is not a valid predicate.
    """
    return trips.withColumn("start_hour", F.hour(_start(zone))).filter(condition)


def hourly_demand(trips: DataFrame, zone: Zone = CITY_UTC_OFFSET) -> DataFrame:
    """Count trips by start hour across all dates."""
    return ascending(
        count_by_value(_start_hours(trips, zone), "start_hour", "trips"), "start_hour"
    )


def peak_hours(trips: DataFrame, zone: Zone = CITY_UTC_OFFSET, k: int = 1) -> DataFrame:
    """Return the top ``k`` start hours by trip count."""
    return most_frequent(_start_hours(trips, zone), "start_hour", "trips", k)


def peak_dates(trips: DataFrame, zone: Zone = CITY_UTC_OFFSET, k: int = 1) -> DataFrame:
    """Return the top ``k`` start dates by trip count."""
    return most_frequent(
        trips.select(F.to_date(_start(zone)).alias("start_date")),
        "start_date",
        "trips",
        k,
    )


def top_tip_dates(
    trips: DataFrame, zone: Zone = CITY_UTC_OFFSET, k: int = 3
) -> DataFrame:
    """Return the top ``k`` dates by total tips. Tips are attributed to the trip's end date."""
    end_date = F.to_date(to_local_time(F.col("trip_end_timestamp"), zone)).alias(
        "end_date"
    )
    daily_tips = trips.groupBy(end_date).agg(F.sum("tips").alias("total_tips"))
    # Round to whole cents so floating-point summation order does not affect tie-breaking.
    return sort_descending(daily_tips, F.round("total_tips", 2), "end_date").limit(k)


def longest_trips(trips: DataFrame, k: int = 1) -> DataFrame:
    """Return the duration and distance of the top ``k`` trips by duration, breaking ties by longer distance."""
    columns = ["trip_seconds", "trip_miles"]
    return trips.select(*columns).orderBy(*map(F.desc_nulls_last, columns)).limit(k)


def payment_means(trips: DataFrame, payment_type: str = "Cash") -> DataFrame:
    """Compute the mean duration, distance and amounts of trips with the given ``payment_type``."""
    return numeric_means(
        trips.filter(F.col("payment_type") == payment_type).drop("taxi_id")
    )


def _start(zone: Zone) -> Column:
    return to_local_time(F.col("trip_start_timestamp"), zone)


def _start_hours(trips: DataFrame, zone: Zone) -> DataFrame:
    return trips.select(F.hour(_start(zone)).alias("start_hour"))
