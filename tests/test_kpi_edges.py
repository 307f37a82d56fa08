"""KPI edge cases on small made-up flights."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from aerolake.operators import kpis
from aerolake.operators.features import flight_features, kpi_input

SCHEMA = (
    "FlightDate date, Reporting_Airline string, IATA_CODE_Reporting_Airline string, Origin string, Dest string, "
    "Cancelled int, Diverted int, DepDel15 int, ArrivalDelayGroups int, ArrDelayMinutes double, "
    "DepDelayMinutes double, Distance double, AirTime double, WeatherDelay double, CarrierDelay double, "
    "SecurityDelay double, LateAircraftDelay double"
)
D = dt.date(2021, 1, 3)


def _flights(spark, rows):
    return flight_features(spark.createDataFrame(rows, SCHEMA))


def test_route_with_only_cancelled_flights(spark):
    rows = [(D, "AA", "AA", "ORD", "DLH", 1, 0, None, None, None, None, 397.0, None, None, None, None, None)] * 2
    out = kpis.route_performance(_flights(spark, rows)).collect()[0]
    assert out.number_of_flights == 2 and out.avg_arrival_delay is None
    assert out.on_time_percentage_airline_percentage == 0.0 and out.avg_distance_travelled == 397.0


def test_delay_causes_all_null_give_null_shares(spark):
    rows = [(D, "AA", "AA", "ORD", "DLH", 0, 0, 1, 2, 30.0, 20.0, 397.0, 50.0, None, None, None, None)]
    out = kpis.delay_causes(_flights(spark, rows)).collect()[0]
    assert out.total_minutes_delayed == 30.0
    assert out.total_weather_delayed_minutes is None and out.weather_delay_percentage is None


def test_route_counts_distinct_airlines_and_rounds_half_up(spark):
    rows = [
        (D, "AA", "aa", "ORD", "DLH", 0, 0, 0, 0, 1.0, 0.0, 100.0, 10.0, None, None, None, None),
        (D, "AA", "AA", "ORD", "DLH", 0, 0, 0, 0, 0.0, 0.0, 100.0, 10.0, None, None, None, None),
        (D, "DL", "DL", "ORD", "DLH", 0, 0, 0, 2, 0.01, 0.0, 100.0, 10.0, None, None, None, None),
        (D, "ZZ", None, "ORD", "DLH", 0, 0, 0, None, None, 0.0, 100.0, 10.0, None, None, None, None),
    ]
    out = kpis.route_performance(_flights(spark, rows)).collect()[0]
    assert out.number_of_airlines_on_route == 2
    assert out.total_delayed_flights == 1 and out.total_on_time_flights == 3
    assert out.on_time_percentage_airline_percentage == 75.0
    assert out.avg_arrival_delay == 0.34


def test_median_is_a_value_of_its_group_near_the_middle(spark, odd_root):
    flights = kpi_input(spark.read.parquet(f"{odd_root}/ontime_raw.parquet"))
    # One group of 60,000 different values beside the small ones.
    large = flights.limit(1).crossJoin(spark.range(60_000)).withColumn("ArrDelayMinutes", F.col("id") * 7919.0 % 60_013).drop("id")
    flights = flights.unionByName(large.withColumn("airline_code", F.lit("large")))
    values = defaultdict(list)
    for *key, delay in flights.select("flight_year", "flight_month", "airline_code", "Reporting_Airline", "ArrDelayMinutes").collect():
        values[tuple(key)] += [] if delay is None else [delay]
    medians = {tuple(row)[:4]: row.is_medium_arrival_delay for row in kpis.median_arrival_delay(flights).collect()}
    assert medians.keys() == values.keys()
    for key, median in medians.items():
        delays = sorted(values[key])
        if not delays:
            assert median is None
            continue
        middle, slack = -(-len(delays) // 2), max(1, len(delays) // 1000)
        assert median in delays[max(0, middle - 1 - slack) : middle + slack], key
