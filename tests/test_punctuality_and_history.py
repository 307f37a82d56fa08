"""Delay quantiles against exact ranks, eras against planted breaks, and the known dimension against its replays."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from aerolake.operators.features import kpi_input
from aerolake.operators.punctuality import eras
from aerolake.plans import reports
from aerolake.sources.tables import ontime_raw


def test_quantiles_keep_their_rank_bound(spark, odd_root):
    values = defaultdict(list)
    flights = kpi_input(ontime_raw(spark, odd_root)).where("FlightDate is not null and ArrDelayMinutes is not null")
    for code, year, month, delay in flights.select("airline_code", "flight_year", "flight_month", "ArrDelayMinutes").collect():
        values[code, year * 12 + month].append(delay)
    found = reports.rolling_delay_quantiles(spark, odd_root).collect()
    assert {(r[0], r[1] * 12 + r[2], r[3]) for r in found} == {(*key, span) for key in values for span in (3, 12)}
    assert len(found) == 2 * len(values)
    for row in found:
        month = row["flight_year"] * 12 + row["flight_month"]
        ordered = sorted(v for back in range(row["span_months"]) for v in values.get((row["airline_code"], month - back), []))
        n = len(ordered)
        assert row["measured_flights"] == n
        for share, got in zip((0.5, 0.9, 0.99), row[-3:]):
            rank, slack = math.ceil(share * n), math.ceil(0.005 * n)
            assert ordered[max(rank - slack, 1) - 1] <= got <= ordered[min(rank + slack, n) - 1]


def test_eras_are_split_at_planted_breaks():
    steady = [(f"2021-{m:02d}", 100, 80) for m in range(1, 13)]
    assert eras(steady, 12.0) == [("2021-01", "2021-12", 1200, 960)]
    broken = steady[:4] + [(m, n, 50) for m, n, _ in steady[4:9]] + [(m, n, 95) for m, n, _ in steady[9:]]
    assert eras(broken, 12.0) == [("2021-01", "2021-04", 400, 320), ("2021-05", "2021-09", 500, 250), ("2021-10", "2021-12", 300, 285)]
    assert eras([("2021-01", 5, 5), ("2021-03", 7, 7)], 12.0) == [("2021-01", "2021-03", 12, 12)]


def test_eras_hold_every_flight_once(spark, odd_root):
    found = reports.route_punctuality_eras(spark, odd_root).agg(F.sum("flights"), F.sum("on_time_flights")).first()
    known = kpi_input(ontime_raw(spark, odd_root)).dropna(subset=["origin_code", "destination_code", "FlightDate"])
    assert tuple(found) == tuple(known.agg(F.count(F.lit(1)), F.sum("on_time_flight")).first())
