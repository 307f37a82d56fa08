"""Report jobs over the KPI tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import network, profile, punctuality, reports
from aerolake.operators.duplicates import latest_outcomes, latest_report
from aerolake.operators.features import flight_features, kpi_input, status_flags, typed_columns
from aerolake.schemas import FLIGHT_KEY, TYPED_COLUMNS
from aerolake.sources.storage import stored_copy
from aerolake.sources.tables import ontime_raw, read_table


def route_delay_leaders(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten routes of each year with the highest average arrival delay."""
    return reports.route_delay_leaders(kpi_input(ontime_raw(spark, root)), top)


def airline_on_time_rank(spark: SparkSession, root: str) -> DataFrame:
    """Airlines ranked each month by on-time share."""
    return reports.airline_on_time_rank(kpi_input(ontime_raw(spark, root)))


def hub_departure_share(spark: SparkSession, root: str) -> DataFrame:
    """Each origin airport's departures and share of the month's departures."""
    return reports.hub_departure_share(kpi_input(ontime_raw(spark, root)))


def departure_hour_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay and delayed share by carrier and scheduled departure hour."""
    return reports.departure_hour_delay_profile(kpi_input(ontime_raw(spark, root)))


def tail_rotation_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delay carried between consecutive same-day legs of one aircraft, per carrier and month."""
    typed = typed_columns()
    measures = ["CRSDepTime", "Tail_Number", "IATA_CODE_Reporting_Airline", "Cancelled", "ArrDelayMinutes", "DepDelayMinutes"]
    raw = latest_report(ontime_raw(spark, root), ["source_file", *measures])
    flights = flight_features(raw.select(*[typed[c].alias(c) for c in TYPED_COLUMNS], "source_file"))
    return reports.tail_rotation_delay(flights)


def origin_weather_season_delay(spark: SparkSession, root: str) -> DataFrame:
    """Weather delay minutes per origin airport and season."""
    return reports.weather_delay_by_season(kpi_input(ontime_raw(spark, root)))


def month_completeness_by_age(spark: SparkSession, root: str) -> DataFrame:
    """How complete each flight month was, by months elapsed until its files arrived."""
    flights = ontime_raw(spark, root).select(typed_columns()["FlightDate"].alias("FlightDate"), "source_file")
    return reports.month_completeness(flights, read_table(spark, root, "landing_listing"))


def monthly_restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay per airline and month as first and as last reported."""
    typed = typed_columns()
    flights = ontime_raw(spark, root).select(
        *FLIGHT_KEY,
        "year",
        "month",
        typed["FlightDate"].alias("flight_date"),
        typed["ArrDelayMinutes"].alias("ArrDelayMinutes"),
        typed["Cancelled"].alias("Cancelled"),
    )
    return reports.monthly_restatements(flights.withColumn("is_cancelled", status_flags()["is_cancelled"]))


def airport_network_importance(spark: SparkSession, root: str) -> DataFrame:
    """Each airport's weight in the network of flown routes."""
    return network.airport_importance(kpi_input(ontime_raw(spark, root)))


def bronze_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Filled and missing values, distinct values, range and longest text of every raw column."""
    return profile.column_profile(ontime_raw(spark, root))


def rolling_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and worst arrival delays per airline over the last 3 and 12 months, from stored monthly summaries."""
    sketches = stored_copy(punctuality.monthly_delay_sketches(kpi_input(ontime_raw(spark, root))), "delay-sketches")
    return punctuality.rolling_delay_quantiles(sketches)


def route_punctuality_eras(spark: SparkSession, root: str) -> DataFrame:
    """Each route's history, split where its punctuality changed for good."""
    return punctuality.route_eras(kpi_input(ontime_raw(spark, root)))


def flight_latest_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per flight with its last reported outcome, however files write its key."""
    return latest_outcomes(ontime_raw(spark, root))
