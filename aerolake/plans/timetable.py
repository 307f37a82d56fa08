"""Timetable jobs: flights on one clock, and what follows from it for airports and passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import timetable
from aerolake.operators.airports import one_per_iata
from aerolake.operators.features import status_flags, typed_columns
from aerolake.operators.flight_times import UTC_TIMES, with_utc_times
from aerolake.schemas import FLIGHT_KEY
from aerolake.sources.storage import stored_copy
from aerolake.sources.tables import airport_records, ontime_raw


def flight_times_utc(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled and actual departure and arrival of every flight row in UTC."""
    times = with_utc_times(ontime_raw(spark, root), airport_records(spark, root))
    return times.select(*FLIGHT_KEY, *UTC_TIMES)


def timed_flights(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw flight rows with their times in UTC, typed ``flight_date`` and status flags."""
    typed = typed_columns()
    needed = {"flight_date": "FlightDate", "_cancelled": "Cancelled", "_diverted": "Diverted", "_late": "DepDel15", "_group": "ArrivalDelayGroups"}
    rows = with_utc_times(raw, airports).withColumns({name: typed[field] for name, field in needed.items()})
    return rows.withColumns(status_flags("_cancelled", "_diverted", "_late", "_group")).drop(*list(needed)[1:])


def timetable_flights(spark: SparkSession, root: str) -> DataFrame:
    """The key, times and flags of every flight row, worked out once and stored for the searches that read them."""
    flights = timed_flights(ontime_raw(spark, root), airport_records(spark, root))
    columns = [*FLIGHT_KEY, "flight_date", *UTC_TIMES, "origin_zone", "dest_zone", "is_cancelled", "is_diverted"]
    return stored_copy(flights.select(*columns), "timetable")


def airport_stand_peak(spark: SparkSession, root: str) -> DataFrame:
    """How many more aircraft stand at each airport at the day's peak than at midnight."""
    return timetable.stand_peaks(timetable_flights(spark, root))


def same_day_reach(spark: SparkSession, root: str, min_change: int = 45) -> DataFrame:
    """Airports that passengers can reach from each airport on each day with up to two changes."""
    return timetable.same_day_reach(timetable_flights(spark, root), min_change)


def cancelled_flight_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """How soon passengers of each cancelled flight could have arrived on another one."""
    airports = one_per_iata(airport_records(spark, root))
    return timetable.cancelled_flight_alternatives(timetable_flights(spark, root), airports)
