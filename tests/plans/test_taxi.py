from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from tallyframe.plans.taxi import fleet, trips
from tests.support import assert_rows, make_table, rows


def test_hours_and_dates_use_local_time_zone(spark):
    start_times = [
        datetime(2016, 1, 1, *time) for time in [(2, 59), (3, 0), (8, 59), (9, 0)]
    ]
    start_times += [datetime(2016, 1, 1, 21)] * 5 + [None]
    trips_df = make_table(
        spark,
        "taxi_trips",
        [{"trip_start_timestamp": start_time} for start_time in start_times],
    )
    assert rows(trips.count_trips(trips_df)) == [(10, 2)]
    assert rows(trips.peak_hours(trips_df)) == [(0, 5)]
    assert rows(trips.peak_dates(trips_df)) == [(date(2016, 1, 2), 5)]
    assert rows(trips.peak_dates(trips_df, zone="UTC")) == [(date(2016, 1, 1), 9)]


def test_rounding_error_does_not_affect_ties_or_thresholds(spark):
    amounts = [(1, 0.3), (2, 0.1), (2, 0.2), (3, None)]
    records = [
        {
            "taxi_id": taxi_id,
            "trip_end_timestamp": datetime(2016, 1, taxi_id),
            "tips": amount,
            "trip_miles": amount,
        }
        for taxi_id, amount in amounts
    ]
    trips_df = make_table(spark, "taxi_trips", records)
    assert [row.end_date.day for row in trips.top_tip_dates(trips_df).collect()] == [
        1,
        2,
        3,
    ]
    assert rows(fleet.count_high_mileage_taxis(trips_df, miles=0.3)) == [(0,)]


def test_null_taxi_id_is_included_unless_known_only(spark):
    trips_df = make_table(
        spark,
        "taxi_trips",
        [{"trip_total": 5.0}] * 2 + [{"taxi_id": 1, "trip_total": 2.0}],
    )
    assert rows(fleet.busiest_drivers(trips_df)) == [(None, 2)]
    assert rows(fleet.busiest_drivers(trips_df, known_only=True)) == [(1, 1)]
    assert rows(fleet.mean_earnings(trips_df)) == [(2.0,)]
    assert rows(fleet.mean_earnings(trips_df, known_only=False)) == [(6.0,)]


def test_car_join_fan_out_multiplies_model_counts_but_not_taxi_totals(spark):
    trips_df = make_table(
        spark,
        "taxi_trips",
        [{"taxi_id": 1, "trip_total": 3.0}] * 2 + [{"taxi_id": 2}, {}],
    )
    car_rows = [(1, "B x"), (1, "B x"), (1, "A y"), (1, None), (None, "C")]
    cars_df = spark.createDataFrame(car_rows, "taxi_id bigint, car_model string")
    assert rows(fleet.top_models(trips_df, cars_df, k=5)) == [
        ("B x", 4),
        ("A y", 2),
        (None, 2),
    ]
    assert_rows(
        fleet.build_driver_report(trips_df, cars_df),
        [(1, "A y", 2, None, 6.0, 1.0), (2, None, 1, None, None, None)],
    )


def test_earnings_ratio_is_null_when_mean_is_zero(spark):
    trips_df = make_table(
        spark,
        "taxi_trips",
        [{"taxi_id": 1, "trip_total": 3.0}, {"taxi_id": 2, "trip_total": -3.0}],
    )
    report_df = fleet.build_driver_report(trips_df, make_table(spark, "taxi_cars", []))
    assert rows(report_df.select("earnings_ratio")) == [(None,), (None,)]


def test_filter_trips_accepts_source_and_derived_columns(spark):
    records = [
        {"taxi_id": hour, "trip_start_timestamp": datetime(2016, 1, 1, hour)}
        for hour in (21, 22, 23)
    ]
    trips_df = make_table(spark, "taxi_trips", [*records, {"taxi_id": 99}])
    assert_rows(
        trips.filter_trips(trips_df, "start_hour < 2 AND taxi_id > 21").select(
            "taxi_id", "start_hour"
        ),
        [(22, 1)],
    )


@pytest.mark.parametrize(
    "condition", ["start_hour >=", "end_hour > 1", "start_hour + 1"]
)
def test_filter_trips_rejects_invalid_condition(spark, condition):
    with pytest.raises(AnalysisException):
        trips.filter_trips(make_table(spark, "taxi_trips", []), condition)
