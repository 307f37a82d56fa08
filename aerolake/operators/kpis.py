"""KPI aggregations over typed, feature-enriched flights (see ``features.kpi_input``).

Each table is one ``groupBy().agg()``: Spark computes partial aggregates before
the shuffle, so a hub airport or a large carrier only sends one partial row per
task and key across the network. Conditional measures are ``sum``/``avg`` over
``when`` expressions rather than separate filtered passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.codes import airline_name
from aerolake.functions.dates import year_month
from aerolake.functions.numbers import percentage, r2
from aerolake.sources.sizing import broadcast_if_small

AIRLINE_MONTH = ["flight_year", "flight_month", "airline_code", "reporting_airline"]


def _airline_month_groups(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {
            "flight_year": F.col("flight_year").cast("long"),
            "flight_month": F.col("flight_month").cast("long"),
            "reporting_airline": F.col("Reporting_Airline"),
        }
    ).groupBy(*AIRLINE_MONTH)


def _not_cancelled(c: str) -> F.Column:
    return F.when(~F.col("is_cancelled"), F.col(c))


def monthly_airline(flights: DataFrame) -> DataFrame:
    """Gold 1: average and total distance per year, month, carrier code and reporting airline."""
    return _airline_month_groups(flights).agg(
        r2(F.avg("Distance")).alias("avg_distance_travelled"),
        r2(F.sum("Distance")).alias("total_distance_travelled"),
    )


def monthly_airline_ops(flights: DataFrame) -> DataFrame:
    """Flight, delay, cancellation and diversion counts and rates per airline and month."""
    out = _airline_month_groups(flights).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if("is_arrival_delayed").alias("delayed_flights"),
        F.count_if("is_cancelled").alias("total_flights_cancelled"),
        F.count_if("is_diverted").alias("total_diverted"),
        r2(F.avg(_not_cancelled("ArrDelayMinutes"))).alias("avg_arr_delay_minutes"),
        F.sum("on_time_flight").alias("_on_time"),
    )
    return out.select(
        *AIRLINE_MONTH,
        "total_flights",
        "delayed_flights",
        "total_flights_cancelled",
        "total_diverted",
        "avg_arr_delay_minutes",
        percentage("_on_time", "total_flights").alias("on_time_flight_percentage"),
        percentage("total_flights_cancelled", "total_flights").alias("cancelled_flight_percentage"),
    )


def median_arrival_delay(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the arrival delay minutes per airline and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/accuracy of the group size) and always returns one of the input values.
    """
    return _airline_month_groups(flights).agg(
        F.percentile_approx("ArrDelayMinutes", 0.5, accuracy).alias("is_medium_arrival_delay")
    )


def clean_flight_count(flights: DataFrame) -> DataFrame:
    """Flights neither cancelled nor arrival-delayed, beside the total."""
    return flights.agg(
        F.count_if(~F.col("is_cancelled") & ~F.col("is_arrival_delayed")).alias("clean_flights"),
        F.count(F.lit(1)).alias("total_flights"),
    )


def route_performance(flights: DataFrame) -> DataFrame:
    """Gold 2: yearly KPIs of each directed route, with the exact number of airlines on it.

    The distinct count is exact. Spark plans it as an aggregation on
    (route, airline) first, so the input is still reduced map-side.
    """
    keys = ["flight_year", "route", "origin_code", "destination_code"]
    out = (
        flights.withColumn("flight_year", F.col("flight_year").cast("long"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("number_of_flights"),
            r2(F.avg(_not_cancelled("ArrDelayMinutes"))).alias("avg_arrival_delay"),
            r2(F.avg("Distance")).alias("avg_distance_travelled"),
            F.count_if("is_arrival_delayed").alias("total_delayed_flights"),
            F.sum("on_time_flight").cast("long").alias("total_on_time_flights"),
            F.count_distinct("airline_code").alias("number_of_airlines_on_route"),
        )
    )
    return out.withColumn(
        "on_time_percentage_airline_percentage",
        percentage("total_on_time_flights", "number_of_flights"),
    )


def airport_departures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Gold 3: monthly departure KPIs of each known origin airport with its attributes.

    ``airports`` holds one row per ``iata``. Flights are aggregated per
    (year, month, origin) first and only then joined, so the join sees one row
    per airport and month instead of every flight; the inner join keeps only
    origins present in the airport list, as joining first would.
    """
    per_origin = (
        flights.withColumns(
            {
                "flight_year": F.col("flight_year").cast("long"),
                "flight_month": F.col("flight_month").cast("long"),
            }
        )
        .groupBy("flight_year", "flight_month", "origin_code")
        .agg(
            F.count(F.lit(1)).alias("total_departure"),
            F.count_if("is_cancelled").alias("total_cancelled_departure"),
            r2(F.avg(_not_cancelled("DepDelayMinutes"))).alias("avg_delayed_departure"),
            F.sum("departure_on_time_flight").cast("long").alias("total_on_time_departure"),
            r2(F.avg("Distance")).alias("avg_route_distance"),
            r2(F.avg(_not_cancelled("AirTime"))).alias("avg_airtime"),
        )
    )
    attrs = broadcast_if_small(airports.select("iata", "name", "city", "state", "lon", "lat"))
    joined = per_origin.join(attrs, per_origin["origin_code"] == attrs["iata"], "inner")
    return joined.select(
        "flight_year",
        "flight_month",
        "origin_code",
        "name",
        "city",
        "state",
        "lon",
        "lat",
        "total_departure",
        "total_cancelled_departure",
        "avg_delayed_departure",
        "total_on_time_departure",
        "avg_route_distance",
        F.col("total_departure").alias("number_of_flights_operating"),
        "avg_airtime",
        percentage("total_on_time_departure", "total_departure").alias("departure_on_time_percentage"),
        year_month(F.col("flight_year"), F.col("flight_month")).alias("year_month"),
    )


CAUSES = [
    ("weather", "WeatherDelay"),
    ("carrier", "CarrierDelay"),
    ("security", "SecurityDelay"),
    ("late_aircraft", "LateAircraftDelay"),
]


def delay_causes(flights: DataFrame) -> DataFrame:
    """Gold 4: arrival delay minutes per airline and month split by cause, with each share.

    Only flights not cancelled with a positive arrival delay take part. NAS delay
    is not a listed cause, so the shares need not add up to 100.
    """
    delayed = flights.filter(~F.col("is_cancelled") & (F.col("ArrDelayMinutes") > 0)).withColumns(
        {
            "flight_year": F.col("flight_year").cast("long"),
            "flight_month": F.col("flight_month").cast("long"),
        }
    )
    totals = delayed.groupBy("flight_year", "flight_month", "airline_code").agg(
        r2(F.sum("ArrDelayMinutes")).alias("total_minutes_delayed"),
        *[r2(F.sum(src)).alias(f"total_{name}_delayed_minutes") for name, src in CAUSES],
    )
    return totals.withColumns(
        {
            f"{name}_delay_percentage": percentage(f"total_{name}_delayed_minutes", "total_minutes_delayed")
            for name, _ in CAUSES
        }
    )


def monthly_rank(gold_airline: DataFrame) -> DataFrame:
    """Rank Gold 1 rows within each year and month by airline code, descending, with gaps.

    The window runs on the aggregated table (a few rows per airline and month),
    never on flights.
    """
    w = Window.partitionBy("flight_year", "flight_month").orderBy(F.col("airline_code").desc_nulls_last())
    return gold_airline.select(*AIRLINE_MONTH, F.rank().over(w).alias("monthly_rank"))


def airline_month_scorecard(flights: DataFrame) -> DataFrame:
    """One row per airline and month combining distance, operations, median delay and cause shares.

    All measures come from one aggregation of the flights. The delay causes are those of
    the carrier code, so their sums are totalled over the few rows that share it.
    """
    delayed = ~F.col("is_cancelled") & (F.col("ArrDelayMinutes") > 0)
    causes = {"_delayed": "ArrDelayMinutes", "_carrier": "CarrierDelay", "_late_aircraft": "LateAircraftDelay"}
    grouped = _airline_month_groups(flights).agg(
        r2(F.avg("Distance")).alias("avg_distance_travelled"),
        r2(F.sum("Distance")).alias("total_distance_travelled"),
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("on_time_flight").alias("_on_time"),
        F.count_if("is_cancelled").alias("_cancelled"),
        F.percentile_approx("ArrDelayMinutes", 0.5, 10000).alias("is_medium_arrival_delay"),
        *[F.sum(F.when(delayed, F.col(minutes))).alias(total) for total, minutes in causes.items()],
    )
    of_code = Window.partitionBy("flight_year", "flight_month", "airline_code")
    totals = grouped.withColumns({total: r2(F.sum(total).over(of_code)) for total in causes})
    return totals.select(
        *AIRLINE_MONTH,
        "avg_distance_travelled",
        "total_distance_travelled",
        "total_flights",
        percentage("_on_time", "total_flights").alias("on_time_flight_percentage"),
        percentage("_cancelled", "total_flights").alias("cancelled_flight_percentage"),
        "is_medium_arrival_delay",
        airline_name(F.col("airline_code")).alias("airline_name"),
        percentage("_carrier", "_delayed").alias("carrier_delay_percentage"),
        percentage("_late_aircraft", "_delayed").alias("late_aircraft_delay_percentage"),
    )
