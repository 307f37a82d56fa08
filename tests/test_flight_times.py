"""Flight times in UTC against a search that watches the clocks minute by minute."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from aerolake.operators.flight_times import UTC_TIMES, with_utc_times
from aerolake.schemas import AIRPORT_SCHEMA, BRONZE_COLUMNS

UTC, MINUTE = dt.timezone.utc, dt.timedelta(minutes=1)
ZONES = {"JFK": "America/New_York", "DEN": "America/Denver", "HNL": "Pacific/Honolulu", "LHR": None, "BAD": "Mars/Base"}


def clock_minutes(text: str | None) -> int | None:
    v = int(text) if text else -1
    return v // 100 * 60 + v % 100 if v == 2400 or (0 <= v < 2400 and v % 100 < 60) else None


def first_shown(start: dt.datetime | None, text: str | None, zone: str | None) -> dt.datetime | None:
    """Step from ``start`` until the clock shows the time, or has just skipped it."""
    minutes = clock_minutes(text)
    if start is None or minutes is None or zone not in ZONES.values() or zone in (None, "Mars/Base"):
        return None
    minutes %= 1440
    at = start
    while True:
        local = at.astimezone(ZoneInfo(zone))
        if local.hour * 60 + local.minute == minutes:
            return at
        # An hour ago by the minute, and yet the clock stands two hours further: the time in between was skipped.
        hour_ago = (at - 60 * MINUTE).astimezone(ZoneInfo(zone))
        if local.utcoffset() - hour_ago.utcoffset() == 60 * MINUTE and local.hour * 60 + local.minute - 60 == minutes:
            return at
        at += MINUTE


def expected(date: str, dep: str, delay: str | None, origin: str, dest: str, crs_arr: str, arr: str) -> tuple:
    departure, minutes = None, clock_minutes(dep)
    if minutes is not None and ZONES.get(origin) not in (None, "Mars/Base"):
        wall = dt.datetime.fromisoformat(date) + minutes * MINUTE
        departure = wall.replace(tzinfo=ZoneInfo(ZONES[origin])).astimezone(UTC)
    actual = departure + float(delay) * MINUTE if departure and delay else None
    zone = ZONES.get(dest)
    return departure, actual, first_shown(departure, crs_arr, zone), first_shown(actual, arr, zone)


@pytest.fixture(scope="module")
def airports(spark):
    rows = [("US", code, "K" + code, zone) for code, zone in ZONES.items()]
    known = spark.createDataFrame(rows, "country string, iata string, icao string, tz string")
    others = [f for f in AIRPORT_SCHEMA.fields if f.name not in known.columns]
    return known.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in others])


def test_times_match_the_clocks(spark, airports):
    times = ["0000", "0015", "0130", "0159", "0230", "0300", "0330", "0905", "2359", "2400"]
    rows = []
    # The days around both clock changes of 2021, a usual day and the turn of the year.
    for date in ["2021-03-13", "2021-03-14", "2021-11-06", "2021-11-07", "2021-06-01", "2021-12-31"]:
        for number, dep in enumerate(times):
            for origin, dest in [("JFK", "DEN"), ("DEN", "JFK"), ("HNL", "JFK"), ("JFK", "JFK")]:
                for step in (1, 4, 9):
                    arrival = times[(number + step) % len(times)]
                    rows.append((date, dep, ["-5.00", "61", "0"][step % 3], origin, dest, arrival, times[(number + 2 * step) % 10]))
    odd = [
        ("2021-06-01", "1275", "0", "JFK", "DEN", "0905", "0905"),
        ("2021-06-01", "0905", None, "JFK", "DEN", "1275", "0905"),
        ("2021-06-01", "0905", "0", "LHR", "DEN", "0905", "0905"),
        ("2021-06-01", "0905", "0", "JFK", "BAD", "0905", "0905"),
        ("2021-06-01", "0905", "0", "JFK", "XXX", "", "0905"),
        ("2021-06-01", "", "0", "JFK", "DEN", "0905", "0905"),
    ]
    rows += [*odd, odd[0]]
    columns = ["FlightDate", "CRSDepTime", "DepDelay", "Origin", "Dest", "CRSArrTime", "ArrTime"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    others = [F.lit(None).cast("string").alias(c) for c in BRONZE_COLUMNS if c not in columns]
    found = with_utc_times(raw.select("*", *others), airports).select(*columns, *UTC_TIMES).collect()
    assert len(found) == len(rows)
    for row in found:
        got = tuple(t and t.astimezone(UTC) for t in row[len(columns):])
        assert got == expected(*row[: len(columns)]), row
        assert not (got[2] and got[2] < got[0]) and not (got[3] and got[3] < got[1])

