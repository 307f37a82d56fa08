"""Gold KPI jobs and the airline metrics explored beside them.

The four Gold tables are written to their own folders, replacing what was
there, and each job returns the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import kpis
from aerolake.operators.airports import one_per_iata
from aerolake.operators.features import kpi_input
from aerolake.schemas import (
    AIRPORT_KPI_SCHEMA,
    DELAY_CAUSE_SCHEMA,
    MONTHLY_AIRLINE_SCHEMA,
    ROUTE_KPI_SCHEMA,
)
from aerolake.sources.sinks import bind_by_name, write_overwrite
from aerolake.sources.storage import cut_lineage, table_path
from aerolake.sources.tables import airport_records, ontime_raw


def flights(spark: SparkSession, root: str) -> DataFrame:
    """Raw flights typed and enriched for the KPI tables (Silver's view, computed lazily).

    Only the columns a KPI reads are scanned (pruning passes through the spread).
    """
    return kpi_input(ontime_raw(spark, root))


def store_gold(spark: SparkSession, df: DataFrame, folder: str, schema) -> DataFrame:
    """Compute a Gold table once, write it to its folder (replacing what was there), and return it.

    The result is returned from its checkpointed copy rather than from the
    folder, so a later rewrite of the folder by another job never pulls the
    files from under a caller still reading this result.
    """
    stored = cut_lineage(bind_by_name(df, schema))
    write_overwrite(stored, table_path(spark, "gold", folder))
    return stored


def monthly_airline_distance(spark: SparkSession, root: str) -> DataFrame:
    """Gold 1: distance flown per airline and month, written to ``gold/gold_airline``."""
    df = kpis.monthly_airline(flights(spark, root))
    return store_gold(spark, df, "gold_airline", MONTHLY_AIRLINE_SCHEMA)


def annual_route_performance(spark: SparkSession, root: str) -> DataFrame:
    """Gold 2: yearly performance of each directed route, written to ``gold/gold_route_kpi``."""
    df = kpis.route_performance(flights(spark, root))
    return store_gold(spark, df, "gold_route_kpi", ROUTE_KPI_SCHEMA)


def airport_departure_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Gold 3: monthly departures of each known US origin airport, written to its folder."""
    df = kpis.airport_departures(flights(spark, root), one_per_iata(airport_records(spark, root)))
    return store_gold(spark, df, "gold_airport_departure_kpi", AIRPORT_KPI_SCHEMA)


def delay_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Gold 4: arrival delay minutes per airline and month split by cause, written to its folder."""
    df = kpis.delay_causes(flights(spark, root))
    return store_gold(spark, df, "gold_delay_cause", DELAY_CAUSE_SCHEMA)


def monthly_airline_operations(spark: SparkSession, root: str) -> DataFrame:
    """Flight, delay, cancellation and diversion counts and rates per airline and month."""
    return kpis.monthly_airline_ops(flights(spark, root))


def monthly_median_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median arrival delay per airline and month."""
    return kpis.median_arrival_delay(flights(spark, root))


def clean_flight_count(spark: SparkSession, root: str) -> DataFrame:
    """Flights neither cancelled nor arrival-delayed, and all flights."""
    return kpis.clean_flight_count(flights(spark, root))


def monthly_airline_rank(spark: SparkSession, root: str) -> DataFrame:
    """Gold 1 rows ranked within each year and month by airline code, descending."""
    return kpis.monthly_rank(kpis.monthly_airline(flights(spark, root)))


def airline_month_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per airline and month joining distance, operations, median delay and cause shares."""
    return kpis.airline_month_scorecard(flights(spark, root))
