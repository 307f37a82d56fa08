"""Timetable searches against plain ones over made-up flights: no events are summed and no routes grouped there."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from aerolake.operators import timetable
from aerolake.operators.airports import near_airports
from aerolake.schemas import FLIGHT_KEY

UTC, MINUTE = dt.timezone.utc, dt.timedelta(minutes=1)
ZONES = dict(zip("ABCDEF", ["America/New_York", "America/Denver"] * 3))
SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_KEY) + (
    ", flight_date date, scheduled_departure_utc timestamp, actual_departure_utc timestamp, scheduled_arrival_utc timestamp,"
    " actual_arrival_utc timestamp, origin_zone string, dest_zone string, is_cancelled boolean, is_diverted boolean"
)


@pytest.fixture(scope="module")
def flights():
    rng, rows = random.Random(4), []
    for number in range(400):
        day = dt.date(2021, 3, 13) + dt.timedelta(days=rng.randrange(3))
        origin, dest = rng.choice("AAAABCDEF"), rng.choice("AABBCDEF")
        departs = dt.datetime(day.year, day.month, day.day, 5, tzinfo=UTC) + rng.randrange(0, 1440, 10) * MINUTE
        cancelled = rng.random() < 0.2
        key = (str(day), "XX", None if rng.random() < 0.02 else str(number % 300), origin, dest)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            late = rng.choice([-20, 0, 0, 5, 300, 1500]) * MINUTE
            lasts = rng.randrange(30, 300, 10) * MINUTE
            known = rng.random() < 0.95
            actual = departs + late if not cancelled else None
            rows.append((*key, day, departs, actual, departs + lasts if known else None, actual and known and actual + lasts or None,
                         ZONES[origin], ZONES[dest], cancelled, rng.random() < 0.05))
            if rng.random() < 0.1:
                rows.append(rows[-1])
            cancelled = cancelled and rng.random() < 0.9
    return rows


def test_stand_peaks(spark, flights):
    first = defaultdict(lambda: [None, None])
    for row in flights:
        if row[12] or None in row[:5]:
            continue
        times = first[row[:5]]
        for i, at in enumerate((row[7], row[9])):
            times[i] = min(filter(None, (times[i], at)), default=None)
    events = defaultdict(list)
    for key, (departs, arrives) in first.items():
        for airport, at, step in ((key[3], departs, -1), (key[4], arrives, 1)):
            if at:
                events[airport, at.astimezone(ZoneInfo(ZONES[airport])).date()].append((at, step))
    expected = set()
    for (airport, day), moves in events.items():
        gains = {at: sum(step for other, step in moves if other <= at) for at, _ in moves}
        peak = max(0, *gains.values())
        when = min(at for at, gain in gains.items() if gain == peak) if peak else None
        expected.add((airport, day, sum(s < 0 for _, s in moves), sum(s > 0 for _, s in moves), peak, when))
    found = timetable.stand_peaks(spark.createDataFrame(flights, SCHEMA)).collect()
    assert {(*r[:5], r[5] and r[5].astimezone(UTC)) for r in found} == expected and len(found) == len(expected)


def test_same_day_reach(spark, flights):
    legs = [(r[5], r[3], r[4], r[6], r[8]) for r in flights if not r[12] and r[8]]
    expected = defaultdict(lambda: [set(), set(), set()])
    for day, origin, *_ in set(legs):
        trips = {(origin, None)}
        for changes in range(3):
            trips = {
                (end, arrives) for date, start, end, departs, arrives in legs for at, since in trips
                if date == day and start == at and (since is None or departs >= since + 45 * MINUTE)
            }
            for reach in expected[day, origin][changes:]:
                reach |= {at for at, _ in trips} - {origin}
    found = timetable.same_day_reach(spark.createDataFrame(flights, SCHEMA)).collect()
    assert {tuple(r[:2]): list(r[2:]) for r in found} == {k: [len(s) for s in v] for k, v in expected.items()}


def test_pairs_of_airports_are_searched_in_parts_and_not_stored(spark, flights, monkeypatch):
    rows = spark.createDataFrame(flights, SCHEMA)
    whole = timetable.reachable_airports(rows).collect()
    monkeypatch.setattr(timetable, "SEARCHED_AT_ONCE", 1)
    monkeypatch.setattr(timetable, "cut_lineage", lambda df: pytest.fail("pairs of airports were stored"))
    assert sorted(timetable.reachable_airports(rows).collect()) == sorted(whole)


def test_cancelled_flight_alternatives(spark, flights):
    places = [("A", 40.0, -75.0), ("B", 40.5, -75.0), ("C", 41.5, -75.0), ("D", None, 1.0)]
    near = {(a, a) for a in ZONES} | {("A", "B"), ("B", "A")}
    by_key = defaultdict(list)
    for row in flights:
        if None not in row[:5]:
            by_key[row[:5]].append(row)
    expected = {}
    for key, rows in by_key.items():
        usable = [r for r in rows if r[12] and r[8]]
        if not usable or not all(r[12] for r in rows):
            continue
        departs, arrives = min(r[6] for r in usable), min(r[8] for r in usable)
        others = [
            r for r in flights if None not in r[:5] and not r[12] and not r[13] and r[9]
            and (key[3], r[3]) in near and (key[4], r[4]) in near and dt.timedelta(0) <= r[7] - departs <= dt.timedelta(days=1)
        ]
        new = min((r[9] for r in others), default=None)
        expected[key] = (len({r[:5] for r in others}), new, new and (new - arrives) / MINUTE)
    airports = spark.createDataFrame(places, "iata string, lat double, lon double")
    found = timetable.cancelled_flight_alternatives(spark.createDataFrame(flights, SCHEMA), airports).collect()
    assert {tuple(r[:5]): (r[7], r[8] and r[8].astimezone(UTC), r[9]) for r in found} == expected
    assert len(expected) > 20 and any(count for count, *_ in expected.values())


def test_near_airports_at_the_date_line_and_the_poles(spark):
    places = [("E", 0.0, 179.9), ("W", 0.0, -179.9), ("N", 89.9, 10.0), ("M", 89.9, -170.0), ("X", 50.0, 10.0), ("Y", 50.0, 11.39), ("Z", 50.0, 11.41)]
    found = near_airports(spark.createDataFrame(places, "iata string, lat double, lon double"), 100.0)
    assert {frozenset(r) for r in found.collect()} == {frozenset("EW"), frozenset("NM"), frozenset("XY"), frozenset("YZ")}
    assert found.count() == 8
