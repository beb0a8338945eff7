"""Taxi driver and car reports. Trips are aggregated to one row per taxi before any join to avoid skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import before_first_space
from tallyframe.operators.ranking import count_by_value, sort_descending, most_frequent
from tallyframe.sources.folders import checkpoint


def driver_totals(trips: DataFrame, known_only: bool = False) -> DataFrame:
    """Aggregate trips, miles and earnings per taxi. Null taxi IDs form one group, or are dropped if ``known_only``."""
    if known_only:
        trips = trips.filter(F.col("taxi_id").isNotNull())
    return trips.groupBy("taxi_id").agg(
        F.count("*").alias("trips"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_total").alias("earnings"),
    )


def busiest_drivers(
    trips: DataFrame, k: int = 1, known_only: bool = False
) -> DataFrame:
    """Return the top ``k`` taxis by trip count."""
    totals = driver_totals(trips, known_only).select("taxi_id", "trips")
    return sort_descending(totals, "trips", "taxi_id").limit(k)


def count_high_mileage_taxis(
    trips: DataFrame, miles: float = 1000, known_only: bool = False
) -> DataFrame:
    """Count the taxis whose total mileage exceeds ``miles``."""
    # Round to six decimals so floating-point summation order cannot push a total over the threshold.
    return driver_totals(trips, known_only).agg(
        F.count_if(F.round("miles", 6) > miles).alias("drivers")
    )


def mean_earnings(trips: DataFrame, known_only: bool = True) -> DataFrame:
    """Compute the mean of the per-taxi total earnings."""
    return driver_totals(trips, known_only).agg(
        F.avg("earnings").alias("mean_earnings")
    )


def build_driver_report(trips: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the totals, car model and ratio of earnings to the mean for each non-null ``taxi_id``.

    If a taxi has several registered cars, the first model in code point order is used.
    """
    # Both the report rows and the mean use the totals, so checkpoint them to avoid scanning the trips twice.
    totals = checkpoint(driver_totals(trips, known_only=True))
    avg_earnings = totals.agg(F.avg("earnings")).scalar()
    car_models = cars.groupBy("taxi_id").agg(F.min("car_model").alias("car_model"))
    return totals.join(car_models, "taxi_id", "left").select(
        "taxi_id",
        "car_model",
        "trips",
        "miles",
        "earnings",
        F.try_divide("earnings", avg_earnings).alias("earnings_ratio"),
    )


def top_makes(cars: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequent makes in ``cars``. The make is the first word of the model."""
    return most_frequent(
        cars.select(before_first_space(F.col("car_model")).alias("make")),
        "make",
        "cars",
        k,
    )


def top_models(trips: DataFrame, cars: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` car models by trip count. Each trip counts once per matching row in ``cars``."""
    car_counts = cars.groupBy("taxi_id", "car_model").agg(F.count("*").alias("entries"))
    trips_per_model = (
        count_by_value(trips, "taxi_id", "trips")
        .join(car_counts, "taxi_id")
        .groupBy("car_model")
        .agg(F.sum(F.col("trips") * F.col("entries")).alias("trips"))
    )
    return sort_descending(trips_per_model, "trips", "car_model").limit(k)
