"""Airport weights against a dense solution, column profiles, and reports on small made-up flights."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from aerolake.operators import kpis, reports
from aerolake.operators.network import airport_importance
from aerolake.operators.profile import column_profile

NETWORK = "origin_code string, destination_code string, is_cancelled boolean"
ROUTES = [
    ("AAA", "BBB", False), ("AAA", "BBB", False), ("AAA", "CCC", False), ("BBB", "AAA", False),
    ("CCC", "CCC", False), ("CCC", "DDD", False), ("AAA", "EEE", True), (None, "AAA", False), ("BBB", None, False),
]


def _solved(routes):
    """Importance by a dense linear system."""
    flown = [(a, b) for a, b, cancelled in routes if a and b and not cancelled]
    codes = sorted({c for pair in flown for c in pair})
    moves = np.zeros((len(codes), len(codes)))
    for a, b in flown:
        moves[codes.index(a), codes.index(b)] += 1
    out = moves.sum(1, keepdims=True)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(codes))
    return dict(zip(codes, np.linalg.solve(np.eye(len(codes)) - 0.85 * moves.T, np.full(len(codes), 0.15 / len(codes)))))


def test_airport_importance_solves_the_network(spark):
    got = {r.airport_code: r for r in airport_importance(spark.createDataFrame(ROUTES, NETWORK)).collect()}
    expected = _solved(ROUTES)
    assert {c: r.importance for c, r in got.items()} == pytest.approx(expected, rel=1e-8)
    assert sum(r.importance for r in got.values()) == pytest.approx(1)
    assert (got["DDD"].departures, got["DDD"].arrivals) == (0, 1)
    assert (got["CCC"].departures, got["CCC"].arrivals) == (2, 2)


def test_two_airports_that_only_serve_each_other_and_an_empty_network(spark):
    pair = spark.createDataFrame([("AAA", "BBB", False), ("BBB", "AAA", False), ("BBB", "AAA", False)], NETWORK)
    assert [r.importance for r in airport_importance(pair).collect()] == pytest.approx([0.5, 0.5])
    assert airport_importance(pair.limit(0)).count() == 0


def test_column_profile_counts_empty_text_and_compares_numbers_as_numbers(spark):
    rows = [(9, "", None), (10, "é🛫", None), (None, "b", None), (10, "", None)]
    got = {r.column_name: tuple(r)[1:] for r in column_profile(spark.createDataFrame(rows, "n int, `a.b` string, c string")).collect()}
    assert got == {"n": (3, 1, 2, "9", "10", 2), "a.b": (4, 0, 3, "", "é🛫", 2), "c": (0, 4, 0, None, None, None)}


def test_column_profile_of_many_values_is_close(spark):
    row = column_profile(spark.range(50_000).selectExpr("cast(id as string) s")).first()
    assert abs(row.distinct_values - 50_000) <= 2_500


def test_restatements_compare_the_earliest_with_the_latest_folder(spark):
    day = dt.date(2021, 12, 30)
    key = ("2021-12-30", "AA", "1", "AAA", "BBB")
    other = ("2021-12-30", "AA", "2", "AAA", "BBB")
    rows = [
        (*key, 2022, 1, day, 5.0, False), (*key, 2021, 12, day, 30.0, False), (*key, 2021, 12, day, 20.0, False),
        (*key, 2022, 2, day, 7.0, True), (*other, 2021, 12, day, 4.0, False), (*other, 2021, 12, day, 4.0, False),
        ("2021-12-30", "AA", None, "AAA", "BBB", 2021, 12, day, 99.0, False),
    ]
    schema = (
        "FlightDate string, Reporting_Airline string, Flight_Number_Reporting_Airline string, Origin string, Dest string, "
        "year int, month int, flight_date date, ArrDelayMinutes double, is_cancelled boolean"
    )
    (row,) = reports.monthly_restatements(spark.createDataFrame(rows, schema)).collect()
    assert tuple(row) == (2021, 12, "AA", 2, 1, 1, 12.0, 4.0)


def test_scorecard_shares_the_causes_of_a_code_among_its_airlines(spark):
    schema = (
        "flight_year int, flight_month int, airline_code string, Reporting_Airline string, Distance double, on_time_flight int, "
        "is_cancelled boolean, ArrDelayMinutes double, CarrierDelay double, LateAircraftDelay double"
    )
    rows = [
        (2021, 1, "AA", "AA", 100.0, 0, False, 30.0, 10.0, None),
        (2021, 1, "AA", "MQ", 300.0, 0, False, 10.0, 10.0, None),
        (2021, 1, "AA", "MQ", 200.0, 1, False, 0.0, 50.0, None),
        (2021, 1, "AA", "MQ", 200.0, 0, True, 90.0, 50.0, None),
    ]
    got = {r.reporting_airline: r for r in kpis.airline_month_scorecard(spark.createDataFrame(rows, schema)).collect()}
    assert [got[c].carrier_delay_percentage for c in ("AA", "MQ")] == [50.0, 50.0]
    assert got["MQ"].late_aircraft_delay_percentage is None
    assert (got["MQ"].total_flights, got["MQ"].on_time_flight_percentage, got["MQ"].cancelled_flight_percentage) == (3, 33.33, 33.33)
    assert got["MQ"].is_medium_arrival_delay == 10.0 and got["MQ"].avg_distance_travelled == 233.33
