"""What a timetable in UTC tells: aircraft on the ground, airports within reach, other ways after a cancellation.

The inputs are flight rows with the columns of :func:`aerolake.operators.flight_times.with_utc_times`
and the status flags ``is_cancelled`` and ``is_diverted``.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.clock import DAY_MICROS, date_shown, later
from aerolake.operators.airports import near_airports
from aerolake.schemas import FLIGHT_KEY
from aerolake.sources.sizing import broadcast_if_small
from aerolake.sources.storage import cut_lineage

MINUTE_MICROS = 60_000_000
#: Later than any flight, with room to add a change.
NEVER = 1 << 62
#: Pairs of an origin and an airport, or a flight, that are compared at once.
SEARCHED_AT_ONCE = 1 << 21


def _with_whole_key(flights: DataFrame) -> DataFrame:
    return flights.dropna(subset=FLIGHT_KEY)


def stand_peaks(flights: DataFrame) -> DataFrame:
    """Per airport and local day, how many more aircraft stand there at the peak than at midnight.

    Arrivals count up and departures down from midnight on. Events are first summed
    per instant, so the running sum goes over the minutes of a day, however many
    flights they hold. Repeated rows of a flight count once, at its earliest times.
    """
    flown = (
        _with_whole_key(flights.where(~F.col("is_cancelled")))
        .groupBy(*FLIGHT_KEY)
        .agg(*[F.min(c).alias(c) for c in ("actual_departure_utc", "actual_arrival_utc", "origin_zone", "dest_zone")])
    )

    def event(airport: str, zone: str, at: str, departures: int) -> Column:
        return F.struct(
            F.col(airport).alias("airport_code"), F.col(zone).alias("zone"), F.col(at).alias("at"),
            F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"),
        )

    leaving, landing = event("Origin", "origin_zone", "actual_departure_utc", 1), event("Dest", "dest_zone", "actual_arrival_utc", 0)
    events = flown.select(F.inline(F.array(leaving, landing))).where("at is not null")
    day = ["airport_code", "local_date"]
    moments = events.withColumn("local_date", date_shown(F.col("at"), F.col("zone"))).groupBy(*day, "at").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    gained = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy(*day).orderBy("at"))
    peak = F.max(F.struct("gain", (-F.unix_micros("at")).alias("earliest")))
    days = moments.withColumn("gain", gained).groupBy(*day).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), peak.alias("peak")
    )
    return days.select(
        *day,
        "departures",
        "arrivals",
        F.greatest(F.col("peak.gain"), F.lit(0)).alias("peak_gain"),
        F.when(F.col("peak.gain") > 0, F.timestamp_micros(-F.col("peak.earliest"))).alias("peak_at_utc"),
    )


def earliest_arrivals(starts: np.ndarray, legs: list[np.ndarray], airports: int, min_change: int, changes: int) -> np.ndarray:
    """The fewest changes that lead from each of ``starts`` (rows) to each airport (columns), -1 where no trip leads.

    ``legs`` holds start, end, departure and arrival of one day's flights, ordered by end, with
    airports as numbers. Each round takes the airports reached so far one flight further;
    only the earliest arrival at an airport matters for going on.
    """
    start, end, departs, arrives = legs
    row = np.full(airports, -1)
    row[starts] = np.arange(len(starts))
    reached = np.full((len(starts), airports), NEVER)
    first = row[start] >= 0
    np.minimum.at(reached, (row[start[first]], end[first]), arrives[first])
    fewest = np.where(reached < NEVER, 0, -1).astype(np.int32)
    edges = np.append(np.flatnonzero(np.diff(end, prepend=-1)), len(end))
    for change in range(1, changes + 1):
        further = np.full_like(reached, NEVER)
        for low, high in itertools.pairwise(edges):
            in_time = reached[:, start[low:high]] + min_change <= departs[low:high]
            further[:, end[low]] = np.where(in_time, arrives[low:high], NEVER).min(axis=1)
        fewest[(fewest < 0) & (further < NEVER)] = change
        reached = np.minimum(reached, further)
    return fewest


def reachable_airports(flights: DataFrame, min_change: int = 45, changes: int = 2) -> DataFrame:
    """``flight_date, origin, airport, changes``: where passengers can get on one day's flights, with the fewest changes.

    A change takes at least ``min_change`` minutes. Pairs of airports far outnumber flights,
    so they are neither stored nor shuffled: each day's timetable, per route and departure
    minute only the fastest flight, goes to one task, which searches it for some origins at a time.
    """
    legs = flights.where(~F.col("is_cancelled") & F.col("scheduled_arrival_utc").isNotNull())
    timetable = legs.groupBy(
        "flight_date", F.col("Origin").alias("start"), F.col("Dest").alias("end"),
        F.coalesce(F.unix_micros("scheduled_departure_utc"), F.lit(-NEVER)).alias("departs"),
    ).agg(F.min(F.unix_micros("scheduled_arrival_utc")).alias("arrives"))

    def search(day: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("end")
        ends = pa.chunked_array([*table["start"].chunks, *table["end"].chunks]).combine_chunks()
        coded = ends.dictionary_encode(null_encoding="encode")
        codes, names = np.asarray(coded.indices).astype(np.int64), coded.dictionary
        start, end = codes[: len(table)], codes[len(table) :]
        columns = [start, end, np.asarray(table["departs"]), np.asarray(table["arrives"])]
        origins, found = np.unique(start), []
        size = max(1, SEARCHED_AT_ONCE // max(len(names), np.bincount(end).max()))
        for at in range(0, len(origins), size):
            some = origins[at : at + size]
            fewest = earliest_arrivals(some, columns, len(names), min_change * MINUTE_MICROS, changes if day[0].is_valid else 0)
            origin, airport = np.nonzero(fewest >= 0)
            found.append((some[origin], airport, fewest[origin, airport]))
        origin, airport, fewest = (np.concatenate(part) for part in zip(*found))
        date = pa.array([day[0].as_py()], pa.date32()).take(pa.array(np.zeros(len(origin), np.int64)))
        return pa.table({"flight_date": date, "origin": names.take(pa.array(origin)), "airport": names.take(pa.array(airport)), "changes": fewest})

    return timetable.groupBy("flight_date").applyInArrow(search, "flight_date date, origin string, airport string, changes int")


def same_day_reach(flights: DataFrame, min_change: int = 45) -> DataFrame:
    """Per day and origin, how many other airports can be reached with up to none, one and two changes."""
    reached = reachable_airports(flights, min_change)
    other = F.col("airport") != F.col("origin")
    return reached.groupBy("flight_date", "origin").agg(
        F.count_if(other & (F.col("changes") == 0)).alias("reach_direct"),
        F.count_if(other & (F.col("changes") <= 1)).alias("reach_one_change"),
        F.count_if(other).alias("reach_two_changes"),
    )


def _day_of(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / DAY_MICROS)


def cancelled_flight_alternatives(flights: DataFrame, airports: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """For each flight that was only ever cancelled, the flights of the next 24 hours that went the same way.

    They may leave from and arrive at airports up to ``radius_km`` away. Flights are summed
    per route and minute before the search, which meets them by route and day; so its work
    is bounded by the minutes of a day, however many flights a route has. A flight reported
    with several departure times is counted at the first of them that lies in the 24 hours.
    """
    keyed = _with_whole_key(flights)
    usable = F.col("is_cancelled") & F.col("scheduled_departure_utc").isNotNull() & F.col("scheduled_arrival_utc").isNotNull()
    cancelled = cut_lineage(
        keyed.groupBy(*FLIGHT_KEY)
        .agg(
            F.min(F.when(usable, F.col("scheduled_departure_utc"))).alias("scheduled_departure_utc"),
            F.min(F.when(usable, F.col("scheduled_arrival_utc"))).alias("scheduled_arrival_utc"),
            F.bool_and("is_cancelled").alias("only_cancelled"),
        )
        .where("only_cancelled and scheduled_departure_utc is not null")
        .drop("only_cancelled")
    )
    flown = keyed.where(
        ~F.col("is_cancelled") & ~F.col("is_diverted")
        & F.col("actual_departure_utc").isNotNull() & F.col("actual_arrival_utc").isNotNull()
    )
    departures = flown.groupBy(*FLIGHT_KEY, F.col("actual_departure_utc").alias("departs")).agg(
        F.min("actual_arrival_utc").alias("arrives")
    )
    before = F.lag("departs").over(Window.partitionBy(*FLIGHT_KEY).orderBy("departs"))
    minutes = (
        departures.withColumn("reported", before)
        .groupBy(F.col("Origin").alias("start"), F.col("Dest").alias("end"), "departs", "reported")
        .agg(F.count(F.lit(1)).alias("flights"), F.min("arrives").alias("arrives"))
        .withColumn("day", _day_of(F.col("departs")))
    )

    near = near_airports(airports, radius_km).groupBy("iata").agg(F.collect_list("other").alias("others"))
    near = broadcast_if_small(near)
    wishes = cancelled.withColumn("wanted", F.col("scheduled_departure_utc"))
    for end, name in (("Origin", "start"), ("Dest", "end")):
        around = near.select(F.col("iata").alias("_iata"), F.col("others").alias("_others"))
        here = F.array(F.col(end))
        wishes = wishes.join(around, F.col(end) == F.col("_iata"), "left").select(
            *wishes.columns, F.explode(F.coalesce(F.concat(here, "_others"), here)).alias(name)
        )
    asked = wishes.select("start", "end", "wanted").distinct()
    days = asked.withColumn("day", F.explode(F.array(_day_of(F.col("wanted")), _day_of(F.col("wanted")) + 1)))
    fits = (F.col("departs") >= F.col("wanted")) & (F.col("departs") <= later(F.col("wanted"), F.lit(DAY_MICROS)))
    first_report = F.col("reported").isNull() | (F.col("reported") < F.col("wanted"))
    answers = (
        days.join(minutes, ["start", "end", "day"])
        .where(fits)
        .groupBy("start", "end", "wanted")
        .agg(F.sum(F.when(first_report, F.col("flights"))).alias("flights"), F.min("arrives").alias("arrives"))
    )
    found = wishes.join(answers, ["start", "end", "wanted"], "left").groupBy(*cancelled.columns).agg(
        F.coalesce(F.sum("flights"), F.lit(0)).alias("alternatives"), F.min("arrives").alias("new_arrival_utc")
    )
    gained = (F.unix_micros("new_arrival_utc") - F.unix_micros("scheduled_arrival_utc")) / MINUTE_MICROS
    return found.withColumn("extra_minutes", gained)
