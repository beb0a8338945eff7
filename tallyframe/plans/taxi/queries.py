"""Taxi queries over the ``taxi_trips`` and ``taxi_cars`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import statistics
from tallyframe.operators.ranking import least_frequent
from tallyframe.plans.taxi import fleet, trips
from tallyframe.sources.tables import read_table

MORNING_CONDITION = "start_hour >= 6 and start_hour < 12"


def taxi_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trips and those that start between 06:00 and noon."""
    return trips.count_trips(_read_trips(spark, data_dir))


def taxi_sql_filter(
    spark: SparkSession, data_dir: str, condition: str = MORNING_CONDITION
) -> DataFrame:
    """Filter trips by a SQL predicate, which defaults to trips that start in the morning."""
    return trips.filter_trips(_read_trips(spark, data_dir), condition)


def taxi_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start hour."""
    return trips.hourly_demand(_read_trips(spark, data_dir))


def taxi_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start hour with the most trips."""
    return trips.peak_hours(_read_trips(spark, data_dir))


def taxi_peak_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date with the most trips."""
    return trips.peak_dates(_read_trips(spark, data_dir))


def taxi_top_tip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three dates by total tips."""
    return trips.top_tip_dates(_read_trips(spark, data_dir))


def taxi_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and distance of the longest trip by duration."""
    return trips.longest_trips(_read_trips(spark, data_dir))


def taxi_payment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration, distance and amounts of trips paid in cash."""
    return trips.payment_means(_read_trips(spark, data_dir))


def taxi_rarest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least frequent payment type."""
    return least_frequent(_read_trips(spark, data_dir), "payment_type", "trips", 1)


def taxi_miles_vs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between trip distance and price."""
    return statistics.compute_correlation_stats(
        _read_trips(spark, data_dir), "trip_miles", "trip_total"
    )


def taxi_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of trip price and distance."""
    return statistics.describe(
        _read_trips(spark, data_dir), ["trip_total", "trip_miles"]
    )


def taxi_seconds_filter_map_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep durations whose square exceeds 1000, add 100 seconds to each, and return their count and sum."""
    return statistics.filter_map_sum(
        _read_trips(spark, data_dir),
        "trip_seconds",
        keep=lambda seconds: seconds * seconds > 1000,
        transform=lambda seconds: seconds + 100,
    )


def taxi_busiest_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxi with the most trips."""
    return fleet.busiest_drivers(_read_trips(spark, data_dir))


def taxi_high_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the taxis that drove more than 1,000 miles in total."""
    return fleet.count_high_mileage_taxis(_read_trips(spark, data_dir))


def taxi_mean_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the per-taxi total earnings, excluding null taxi IDs."""
    return fleet.mean_earnings(_read_trips(spark, data_dir))


def taxi_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the car model, trip count, miles and earnings for each non-null ``taxi_id``."""
    return fleet.build_driver_report(
        _read_trips(spark, data_dir), _read_cars(spark, data_dir)
    )


def taxi_top_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent make among the registered cars."""
    return fleet.top_makes(_read_cars(spark, data_dir))


def taxi_top_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the car model with the most trips."""
    return fleet.top_models(_read_trips(spark, data_dir), _read_cars(spark, data_dir))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_cars")
