"""Flight times on one clock: departures and arrivals in UTC from local clock times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import clock
from aerolake.operators.airports import one_per_iata
from aerolake.operators.features import typed_columns
from aerolake.sources.sizing import broadcast_if_small

UTC_TIMES = ["scheduled_departure_utc", "actual_departure_utc", "scheduled_arrival_utc", "actual_arrival_utc"]

#: Delays beyond a century are no delays, and would leave the range of timestamps.
MAX_DELAY_MINUTES = 100 * 366 * 1440


def airport_zones(airports: DataFrame) -> DataFrame:
    """``iata, zone``: the time zone of every US airport that has a known one."""
    zones = one_per_iata(airports).select("iata", F.col("tz").alias("zone"))
    return zones.where(clock.is_time_zone(F.col("zone")))


def with_utc_times(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the four instants of ``UTC_TIMES`` and the zones of both airports to raw flight rows.

    A departure is the scheduled clock time on the flight date by the origin's clock,
    2400 being the midnight that ends the date; the actual one follows by the delay. An
    arrival is the first time from the departure on when the destination's clock shows
    the arrival time, so no arrival precedes its departure, across midnight, time zones
    and clock changes. An instant is null when a value it needs is null, no clock time
    (1275), or belongs to an airport without a known zone. Rows are neither added nor
    dropped; the zones are broadcast after a check of their size.
    """
    zones, typed = broadcast_if_small(airport_zones(airports)), typed_columns()
    rows = raw.join(zones.toDF("_origin", "origin_zone"), F.col("Origin") == F.col("_origin"), "left")
    rows = rows.join(zones.toDF("_dest", "dest_zone"), F.col("Dest") == F.col("_dest"), "left")

    def minutes(field: str, midnight: F.Column) -> F.Column:
        return F.when(clock.is_clock_time(typed[field]), midnight)

    departure = minutes("CRSDepTime", clock.hhmm_to_minutes(typed["CRSDepTime"]))
    delay = F.when(F.abs(typed["DepDelay"]) < MAX_DELAY_MINUTES, F.round(typed["DepDelay"] * 60e6).cast("long"))
    rows = rows.withColumns(
        {
            "scheduled_departure_utc": clock.instant(clock.wall_clock(typed["FlightDate"], departure), F.col("origin_zone")),
            "_scheduled_arrival": minutes("CRSArrTime", clock.hhmm_to_minutes_safe(typed["CRSArrTime"])),
            "_actual_arrival": minutes("ArrTime", clock.hhmm_to_minutes_safe(typed["ArrTime"])),
        }
    ).withColumn("actual_departure_utc", clock.later(F.col("scheduled_departure_utc"), delay))
    for kind in ("scheduled", "actual"):
        rows = _with_arrival(rows, f"{kind}_departure_utc", f"_{kind}_arrival", f"{kind}_arrival_utc")
    return rows.select(*[f"`{c}`" for c in raw.columns], *UTC_TIMES, "origin_zone", "dest_zone")


def _with_arrival(rows: DataFrame, departure: str, minutes: str, name: str) -> DataFrame:
    """Add the first time from ``departure`` on when the destination's clock shows ``minutes``.

    Around nearly all flights clocks do not change, so their offset from UTC gives the time; only
    where it changes from the day before to two days after do both offsets have to be tried.
    """
    start, zone, before, after = F.col(departure), F.col("dest_zone"), F.col("_before"), F.col("_after")
    rows = rows.withColumns(
        {
            "_before": clock.utc_offset(clock.later(start, F.lit(-clock.DAY_MICROS)), zone),
            "_after": clock.utc_offset(clock.later(start, F.lit(2 * clock.DAY_MICROS)), zone),
        }
    )
    steady = clock.next_time_at_offset(start, F.col(minutes), before)
    changing = clock.next_time_across_change(start, F.col(minutes), zone, before, after)
    return rows.withColumn(name, F.when(before == after, steady).otherwise(changing))
