"""Per-row feature jobs: each returns one row per raw flight row, repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import codes
from aerolake.operators import features
from aerolake.operators.airports import add_distance, join_coordinates, one_per_iata
from aerolake.schemas import FLIGHT_KEY
from aerolake.sources.tables import airport_records, ontime_raw


def flight_typing(spark: SparkSession, root: str) -> DataFrame:
    """The 37 Silver fields typed once, so no later step compares text with numbers."""
    return features.cast_flights(ontime_raw(spark, root))


def schedule_clock_features(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled departure and arrival as clock text and minutes after midnight."""
    raw = ontime_raw(spark, root)
    typed = features.with_typed(raw, ["CRSDepTime", "CRSArrTime"])
    out = typed.select(
        F.col("CRSDepTime").alias("_dep_text"),
        F.col("CRSArrTime").alias("_arr_text"),
        F.col("t_CRSDepTime").alias("CRSDepTime"),
        F.col("t_CRSArrTime").alias("CRSArrTime"),
    ).withColumns(features.schedule_clock())
    return out.select(
        F.col("_dep_text").alias("CRSDepTime"),
        F.col("_arr_text").alias("CRSArrTime"),
        "crs_dep_time_std",
        "crs_arr_time_std",
        "crs_dep_minutes_safe",
        "crs_arr_minutes_safe",
        "crs_dep_minutes",
        "crs_arr_minutes",
    )


def flight_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, quarter and day of week (Sunday 1) of each flight date."""
    raw = ontime_raw(spark, root)
    typed = raw.select(F.col("FlightDate").alias("_text"), features.typed_columns()["FlightDate"].alias("FlightDate"))
    return typed.select(F.col("_text").alias("FlightDate"), *[v.alias(k) for k, v in features.date_parts().items()])


def standard_codes_and_routes(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased carrier and airport codes and the directed route key."""
    raw = ontime_raw(spark, root)
    df = raw.select(*[v.alias(k) for k, v in features.standard_codes().items()])
    return df.withColumn("route", codes.route_key(F.col("origin_code"), F.col("destination_code")))


def _status_input(raw: DataFrame) -> DataFrame:
    typed = features.with_typed(raw, ["Cancelled", "Diverted", "DepDel15", "ArrivalDelayGroups"])
    return typed.withColumns(
        features.status_flags("t_Cancelled", "t_Diverted", "t_DepDel15", "t_ArrivalDelayGroups")
    )


def flight_status_flags(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled, diverted, departure- and arrival-delayed booleans; NULL inputs give false."""
    df = _status_input(ontime_raw(spark, root))
    return df.select(
        "Cancelled", "Diverted", "DepDel15", "ArrivalDelayGroups",
        "is_cancelled", "is_diverted", "is_departure_delayed", "is_arrival_delayed",
    )


def arrival_delay_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay category of each flight, cancelled flights first."""
    raw = ontime_raw(spark, root)
    typed = features.with_typed(raw, ["Cancelled", "ArrDelayMinutes"])
    return typed.select(
        "Cancelled",
        "ArrDelayMinutes",
        features.delay_bucket("t_Cancelled", "t_ArrDelayMinutes").alias("arrival_delay_category_bucket"),
    )


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The cancellation code decoded into a reason; unknown or lower-case codes give NULL."""
    raw = ontime_raw(spark, root)
    return raw.select("CancellationCode", codes.cancellation_reason(F.col("CancellationCode")).alias("cancellation_reason"))


def on_time_flags(spark: SparkSession, root: str) -> DataFrame:
    """0/1 arrival and departure on-time flags; cancelled flights are never on time."""
    df = _status_input(ontime_raw(spark, root)).withColumns(features.on_time_flags())
    return df.select(*FLIGHT_KEY, "on_time_flight", "departure_on_time_flight")


def _with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    raw = ontime_raw(spark, root).select("Origin", "Dest")
    return join_coordinates(raw, one_per_iata(airport_records(spark, root)))


def airport_coordinates_join(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination coordinates of every flight from the US airport list."""
    return _with_coordinates(spark, root).select("Origin", "Dest", "origin_lat", "origin_lon", "dest_lat", "dest_lon")


def great_circle_distance(spark: SparkSession, root: str) -> DataFrame:
    """Spherical distance in km between each flight's origin and destination airports."""
    return add_distance(_with_coordinates(spark, root)).select("Origin", "Dest", "haversine_distance_km")
