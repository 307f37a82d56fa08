"""Edge cases of the per-row features on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerolake.functions import clock, codes
from aerolake.functions.geo import great_circle_km
from aerolake.functions.numbers import decimal_text_to_double, decimal_text_to_int, iso_text_to_date
from aerolake.operators import features, quality


def test_integer_text_is_cut_toward_zero(spark):
    df = spark.createDataFrame([("1.00",), ("0005",), ("",), ("x",), ("-9.00",), (" 7 ",), (None,), ("99999999999",)], "v string")
    got = [r[0] for r in df.select(decimal_text_to_int(F.col("v"))).collect()]
    assert got == [1, 5, None, None, -9, 7, None, None]


def test_double_text_rejects_non_numbers(spark):
    df = spark.createDataFrame([("1937.00",), ("-6.00",), ("NaN",), ("Infinity",), ("abc",), ("",)], "v string")
    got = [r[0] for r in df.select(decimal_text_to_double(F.col("v"))).collect()]
    assert got == [1937.0, -6.0, None, None, None, None]


def test_flight_date_only_iso_real_dates(spark):
    df = spark.createDataFrame([("2021-01-03",), ("3/5/2021 12:00:00 AM",), ("2021-02-30",), (None,)], "v string")
    got = [r[0] for r in df.select(iso_text_to_date(F.col("v"))).collect()]
    assert got == [dt.date(2021, 1, 3), None, None, None]


def test_clock_text_and_minutes(spark):
    df = spark.createDataFrame([(5,), (905,), (2359,), (2400,), (None,), (1275,), (12345,)], "v int")
    v = F.col("v")
    rows = df.select(clock.hhmm_to_clock(v), clock.hhmm_to_minutes_safe(v), clock.hhmm_to_minutes(v)).collect()
    assert [tuple(r) for r in rows] == [
        ("00:05", 5, 5),
        ("09:05", 545, 545),
        ("23:59", 1439, 1439),
        ("24:00", 0, 1440),
        (None, None, None),
        ("12:75", 795, 795),
        ("123:45", 7425, 7425),
    ]


def test_delay_buckets_have_gaps_for_fractions(spark):
    values = [-1.0, 0.0, 14.0, 14.5, 15.0, 44.0, 45.0, 120.0, 121.0, None]
    df = spark.createDataFrame([(0, v) for v in values] + [(1, 3.0)], "Cancelled int, ArrDelayMinutes double")
    got = [r[0] for r in df.select(features.delay_bucket()).collect()]
    assert got == [
        "Early", "On Time", "On Time", None, "Minor Delay", "Minor Delay",
        "Major Delay", "Major Delay", "Severe Delay", None, "Cancelled",
    ]


def test_status_flags_never_null_and_diverted_is_on_time(spark):
    df = spark.createDataFrame([(0, 1, None, None), (None, None, None, None)], "Cancelled int, Diverted int, DepDel15 int, ArrivalDelayGroups int")
    out = df.withColumns(features.status_flags()).withColumns(features.on_time_flags()).collect()
    assert out[0]["is_diverted"] is True and out[0]["is_arrival_delayed"] is False and out[0]["on_time_flight"] == 1
    assert all(out[1][c] is False for c in ["is_cancelled", "is_diverted", "is_departure_delayed", "is_arrival_delayed"])


def test_codes_routes_and_reasons(spark):
    df = spark.createDataFrame([(" aa", "ord", "dlh", "b"), ("9e", None, "JFK", "A"), (None, None, None, None)], "c string, o string, d string, k string")
    rows = df.select(
        codes.standard_code(F.col("c")),
        codes.route_key(F.upper("o"), F.upper("d")),
        codes.airline_name(F.upper("c")),
        codes.cancellation_reason(F.col("k")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (" AA", "ORD-DLH", "Unknown Airline", None),
        ("9E", "JFK", "Endeavor Air", "Carrier"),
        (None, "", "Unknown Airline", None),
    ]


def test_great_circle_known_values(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0), (41.97, -87.90, 41.97, -87.90)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == 111.19493 and got[1] == 20015.0868 and got[2] is None
    assert got[3] is not None and got[3] < 0.001


def test_quality_label_threshold(spark):
    # Made-up raw rows: one with two failed checks, one with three.
    schema = "FlightDate string, Reporting_Airline string, Origin string, Dest string, OriginState string, DestState string, DepDelay string"
    df = spark.createDataFrame(
        [("2021-01-01", "AA", "ORD", "ORD", "IL", "IL", "1.00"), ("bad", "AA", "ORD", "ORD", "IL", "IL", "1.00")], schema
    )
    labels = [r["is_data_clean"] for r in quality.flag_raw(df).collect()]
    assert labels == ["VALID", "INVALID"]


def test_typing_keeps_row_count(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    assert features.cast_flights(raw).count() == raw.count()
