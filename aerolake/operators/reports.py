"""Reports over the KPI tables: delay leaders, on-time ranks, hub shares, delay by departure hour.

Each report ranks or shares rows of an aggregated table (one row per route,
airline or airport and period), never individual flights, so its window
partitions hold at most one row per route or airport of a period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.clock import hhmm_to_minutes_safe
from aerolake.functions.dates import season
from aerolake.functions.numbers import percentage, r2
from aerolake.operators import kpis
from aerolake.schemas import FLIGHT_KEY


def route_delay_leaders(flights: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` routes of each year by average arrival delay (highest first, ties by route).

    Routes without a known average (all cancelled) are left out. Spark limits
    each year to ``top`` rows on both sides of the shuffle.
    """
    routes = kpis.route_performance(flights).filter(F.col("avg_arrival_delay").isNotNull())
    order = Window.partitionBy("flight_year").orderBy(
        F.col("avg_arrival_delay").desc(), "route", "origin_code", "destination_code"
    )
    ranked = routes.withColumn("route_rank", F.row_number().over(order)).filter(F.col("route_rank") <= top)
    return ranked.select(
        "flight_year", "route_rank", "route", "origin_code", "destination_code", "number_of_flights", "avg_arrival_delay"
    )


def airline_on_time_rank(flights: DataFrame) -> DataFrame:
    """Airlines ranked within each year and month by on-time share, highest first; ties share a rank."""
    ops = kpis.monthly_airline_ops(flights)
    order = Window.partitionBy("flight_year", "flight_month").orderBy(F.col("on_time_flight_percentage").desc_nulls_last())
    return ops.select(
        *kpis.AIRLINE_MONTH,
        "total_flights",
        "on_time_flight_percentage",
        F.rank().over(order).alias("on_time_rank"),
    )


def hub_departure_share(flights: DataFrame) -> DataFrame:
    """Departures per origin airport and month, with the airport's share of the month's departures."""
    per_airport = (
        flights.withColumns(
            {"flight_year": F.col("flight_year").cast("long"), "flight_month": F.col("flight_month").cast("long")}
        )
        .groupBy("flight_year", "flight_month", "origin_code")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    month = Window.partitionBy("flight_year", "flight_month")
    return per_airport.select(
        "flight_year",
        "flight_month",
        "origin_code",
        "departures",
        percentage(F.col("departures"), F.sum("departures").over(month)).alias("share_of_month_percentage"),
    )


def departure_hour_delay_profile(flights: DataFrame) -> DataFrame:
    """Arrival delay by carrier and scheduled departure hour (midnight, 2400 included, is hour 0)."""
    hour = F.floor(hhmm_to_minutes_safe(F.col("CRSDepTime")) / 60).cast("int")
    grouped = flights.withColumn("dep_hour", hour).groupBy("airline_code", "dep_hour").agg(
        F.count(F.lit(1)).alias("flights"),
        r2(F.avg(F.when(~F.col("is_cancelled"), F.col("ArrDelayMinutes")))).alias("avg_arr_delay_minutes"),
        F.count_if("is_arrival_delayed").alias("_delayed"),
    )
    return grouped.select(
        "airline_code",
        "dep_hour",
        "flights",
        "avg_arr_delay_minutes",
        percentage("_delayed", "flights").alias("arrival_delayed_percentage"),
    )


def tail_rotation_delay(flights: DataFrame) -> DataFrame:
    """Delay carried from one leg of an aircraft to its next leg the same day, per carrier and month.

    Legs of one aircraft (tail number) on one date are ordered by scheduled
    departure, then by flight number, route, file, carrier and the measures
    read, so the order is total and the result does not depend on the engine. A leg with an earlier leg
    that day counts in ``linked_legs``; ``after_late_legs`` are those whose
    previous leg arrived 15 or more minutes late. ``flights`` holds each flight
    once; a repeated line would follow itself. The window holds one
    aircraft-day, a handful of legs. Cancelled legs, which no aircraft flew, and
    legs without tail number or date are in no chain: they bypass the window
    (so they never pile up in one partition) and count only in ``legs``.
    """
    tail, day = F.col("Tail_Number"), F.col("FlightDate")
    order = Window.partitionBy("Tail_Number", "FlightDate").orderBy(
        F.col("_dep_minutes").asc_nulls_last(),
        F.col("Flight_Number_Reporting_Airline").asc_nulls_last(),
        F.col("Origin").asc_nulls_last(),
        F.col("Dest").asc_nulls_last(),
        "source_file",
        F.col("airline_code").asc_nulls_last(),
        F.col("ArrDelayMinutes").asc_nulls_last(),
        F.col("DepDelayMinutes").asc_nulls_last(),
    )
    legs = flights.withColumn("_dep_minutes", hhmm_to_minutes_safe(F.col("CRSDepTime")))
    linkable = tail.isNotNull() & day.isNotNull() & ~F.col("is_cancelled")
    prev_late = F.lag(F.col("ArrDelayMinutes") >= 15).over(order)
    chained = legs.filter(linkable).withColumns(
        {"_linked": F.lag(F.lit(1)).over(order).isNotNull(), "_prev_late": F.coalesce(prev_late, F.lit(False))}
    )
    single = legs.filter(~linkable).withColumns({"_linked": F.lit(False), "_prev_late": F.lit(False)})
    marked = chained.unionByName(single)
    dep = F.when(~F.col("is_cancelled"), F.col("DepDelayMinutes"))
    out = (
        marked.withColumns(
            {"flight_year": F.col("flight_year").cast("long"), "flight_month": F.col("flight_month").cast("long")}
        )
        .groupBy("flight_year", "flight_month", "airline_code")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count_if("_linked").alias("linked_legs"),
            F.count_if(F.col("_linked") & F.col("_prev_late")).alias("after_late_legs"),
            r2(F.avg(F.when(F.col("_linked") & F.col("_prev_late"), dep))).alias("avg_dep_delay_after_late"),
            r2(F.avg(F.when(F.col("_linked") & ~F.col("_prev_late"), dep))).alias("avg_dep_delay_after_on_time"),
        )
    )
    return out.withColumn("after_late_percentage", percentage("after_late_legs", "linked_legs"))


def weather_delay_by_season(flights: DataFrame) -> DataFrame:
    """Weather delay minutes of each origin airport and season, and the season's share of the airport's minutes.

    Only flights that were flown and arrived late count towards the minutes; flights
    without a date are left out.
    """
    late = ~F.col("is_cancelled") & (F.col("ArrDelayMinutes") > 0)
    seasons = (
        flights.where("FlightDate is not null")
        .groupBy("origin_code", season(F.col("flight_month")).alias("season_weather"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum(F.when(late, F.col("WeatherDelay"))), F.lit(0.0)).alias("weather_delay_minutes"),
        )
    )
    minutes, of_airport = F.col("weather_delay_minutes"), Window.partitionBy("origin_code")
    return seasons.select(
        "origin_code",
        "season_weather",
        "flights",
        "weather_delay_minutes",
        (minutes / F.col("flights")).alias("weather_minutes_per_flight"),
        (F.try_divide(minutes, F.sum(minutes).over(of_airport)) * 100).alias("season_share_percentage"),
    )


def month_completeness(flights: DataFrame, listing: DataFrame) -> DataFrame:
    """How much of each flight month was known by the number of months until its files arrived.

    ``flights`` has a typed ``FlightDate`` and ``source_file``; ``listing`` has ``path`` and
    ``modified_at``. A file arrives when it is first listed, in UTC. Flights without a date or
    from files never listed are left out. Flights are counted per file and month before
    anything is joined.
    """
    counted = (
        flights.where("FlightDate is not null")
        .groupBy("source_file", F.year("FlightDate").alias("flight_year"), F.month("FlightDate").alias("flight_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("modified_at")) / 86400).cast("int"))
    arrivals = listing.groupBy(F.col("path").alias("source_file")).agg(arrived.alias("arrived"))
    age = (F.year("arrived") - F.col("flight_year")) * 12 + F.month("arrived") - F.col("flight_month")
    ages = (
        counted.join(arrivals, "source_file")
        .groupBy("flight_year", "flight_month", age.alias("age_months"))
        .agg(F.sum("rows").alias("rows_arrived"))
    )
    month = Window.partitionBy("flight_year", "flight_month")
    known = F.sum("rows_arrived").over(month.orderBy("age_months"))
    return ages.withColumn("rows_known", known).withColumn(
        "known_percentage", F.col("rows_known") / F.sum("rows_arrived").over(month) * 100
    )


def monthly_restatements(flights: DataFrame) -> DataFrame:
    """Average arrival delay per airline and month as first and as last reported, and the flights that changed.

    ``flights`` holds the flight key as text, the folder ``year`` and ``month``, the typed
    ``flight_date``, ``ArrDelayMinutes`` and ``is_cancelled``. A flight's report in a folder is
    its lowest delay there; a cancelled flight has none. The earliest and the latest report
    of a flight are both minima, so one aggregation finds them, with partial results before
    the shuffle however often a flight is repeated.
    """
    folder = F.col("year") * 12 + F.col("month")
    delay = F.when(~F.col("is_cancelled"), F.col("ArrDelayMinutes"))

    def report(order: Column) -> Column:
        return F.min(F.struct(order.alias("folder"), delay.isNull().alias("unknown"), delay.alias("delay")))

    known = flights.where(F.col("flight_date").isNotNull()).dropna(subset=FLIGHT_KEY)
    reports = known.groupBy(*FLIGHT_KEY, "flight_date").agg(report(folder).alias("first"), report(-folder).alias("last"))
    return reports.groupBy(
        F.year("flight_date").alias("flight_year"),
        F.month("flight_date").alias("flight_month"),
        F.col("Reporting_Airline").alias("reporting_airline"),
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("first.folder") != -F.col("last.folder")).alias("flights_reported_again"),
        F.count_if(~F.col("first.delay").eqNullSafe(F.col("last.delay"))).alias("flights_changed"),
        F.avg("first.delay").alias("first_avg_arr_delay_minutes"),
        F.avg("last.delay").alias("last_avg_arr_delay_minutes"),
    )
