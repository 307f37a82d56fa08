"""Incremental refresh: take in only new files and rewrite just the Gold months they touch."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import kpis, silver
from aerolake.operators.airports import one_per_iata
from aerolake.operators.features import kpi_input
from aerolake.plans.layers import gold_input
from aerolake.schemas import BRONZE_COLUMNS, MONTHLY_AIRLINE_SCHEMA
from aerolake.sources.sinks import bind_by_name, open_folders, write_partitions_dynamic
from aerolake.sources.storage import cut_lineage, stored_copy

MONTH_KEYS = ["flight_year", "flight_month"]


def new_rows(incoming: DataFrame, history: DataFrame, target: str = "bronze") -> DataFrame:
    """Rows of source files that the load history has no ``target`` load for."""
    loaded = history.filter(F.col("target") == target).select(F.col("path").alias("source_file")).distinct()
    return incoming.join(loaded, "source_file", "left_anti")


def touched_months(rows: DataFrame) -> DataFrame:
    """Distinct (flight_year, flight_month) of the flight dates in ``rows`` (NULL is one month)."""
    return kpi_input(rows).select(
        F.col("flight_year").cast("long").alias("flight_year"), F.col("flight_month").cast("long").alias("flight_month")
    ).distinct()


def rows_of_months(silver_rows: DataFrame, months: DataFrame) -> DataFrame:
    """Silver rows flown in the listed months.

    The months, a few dozen at most, become a filter that reaches the scan. A folder
    month's files hold few flight months, so the scan passes over most files unread.
    """
    wanted = [
        F.col("flight_year").eqNullSafe(F.lit(year).cast("int")) & F.col("flight_month").eqNullSafe(F.lit(month).cast("int"))
        for year, month in months.collect()
    ]
    return silver_rows.where(reduce(Column.__or__, wanted, F.lit(False)))


def read_gold_airline(spark: SparkSession, gold_path: str) -> DataFrame:
    """The monthly airline Gold table (stored partitioned by flight year and month)."""
    return bind_by_name(spark.read.parquet(gold_path), MONTHLY_AIRLINE_SCHEMA)


def write_gold_airline_months(flights: DataFrame, gold_path: str) -> None:
    """Rewrite the Gold months present in ``flights``, leaving every other month's files alone."""
    gold = bind_by_name(kpis.monthly_airline(flights), MONTHLY_AIRLINE_SCHEMA)
    write_partitions_dynamic(gold, gold_path, MONTH_KEYS)


def _planned_loads(spark: SparkSession, lists: str, history: DataFrame) -> DataFrame | None:
    """``load, source_file`` of loads that were begun but are not in the history; None if none ever was."""
    try:
        planned = spark.read.parquet(lists)
    except AnalysisException:
        return None
    loaded = history.filter(F.col("target") == "bronze").select(F.col("path").alias("source_file")).distinct()
    return cut_lineage(planned.join(loaded, "source_file", "left_anti").select(F.col("load").cast("string").alias("load"), "source_file"))


def _step_done(spark: SparkSession, marker: str) -> bool:
    try:
        spark.read.parquet(marker)
    except AnalysisException:
        return False
    return True


def _mark_step(spark: SparkSession, marker: str) -> None:
    spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(marker)


def refresh_gold_airline(
    spark: SparkSession,
    incoming: DataFrame,
    airports: DataFrame,
    history_path: str,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
) -> DataFrame:
    """Load new files into Bronze and Silver, then recompute only the Gold months they touch.

    1. New rows: those of files without a Bronze load in the history.
    2. They are appended to Bronze and Silver (both partitioned by folder month).
    3. Their flight months are recomputed from all Silver rows of those months;
       a row filed late lands in the month it flew, so Silver is filtered on
       the flight month, not the folder. Only those Gold partitions are rewritten.
    4. The new files are recorded in the load history.

    The files of a load are listed under ``bronze_path/_loads`` before anything is
    appended, and each append leaves a marker. A rerun after a failure first finishes
    the listed load, skipping appends already made, and only then takes in files that
    have arrived since; the Gold rewrite is safe to repeat. A run with no new file
    writes nothing and leaves Gold unchanged. Returns the refreshed Gold table.
    """
    loads = f"{bronze_path}/_loads"
    incoming = incoming.select(*BRONZE_COLUMNS)
    stores = (airports, history_path, bronze_path, silver_path, gold_path)
    begun = _planned_loads(spark, f"{loads}/files", spark.read.parquet(history_path))
    for (load,) in begun.select("load").distinct().orderBy("load").collect() if begun is not None else []:
        files = begun.where(F.col("load") == load).select("source_file")
        _take_in(spark, incoming.join(files, "source_file", "left_semi"), f"{loads}/{load}", *stores)
    fresh = new_rows(incoming, spark.read.parquet(history_path))
    files = cut_lineage(fresh.select("source_file").distinct())
    if not files.isEmpty():
        load = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        files.write.parquet(f"{loads}/files/load={load}")
        _take_in(spark, fresh, f"{loads}/{load}", *stores)
    return read_gold_airline(spark, gold_path)


def _take_in(
    spark: SparkSession,
    rows: DataFrame,
    markers: str,
    airports: DataFrame,
    history_path: str,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
) -> None:
    """Steps 2 to 4 for the rows of one load."""
    fresh = stored_copy(rows.select(*BRONZE_COLUMNS), "fresh_flights")
    touched = cut_lineage(touched_months(fresh))
    if not _step_done(spark, f"{markers}/bronze"):
        with open_folders(spark):
            fresh.write.mode("append").partitionBy("year", "month").parquet(bronze_path)
        _mark_step(spark, f"{markers}/bronze")
    if not _step_done(spark, f"{markers}/silver"):
        with open_folders(spark):
            silver.silver_rows(fresh, one_per_iata(airports)).write.mode("append").partitionBy("year", "month").parquet(
                silver_path
            )
        _mark_step(spark, f"{markers}/silver")
    write_gold_airline_months(gold_input(rows_of_months(spark.read.parquet(silver_path), touched)), gold_path)
    (
        fresh.select(F.lit("bronze").alias("target"), F.col("source_file").alias("path"))
        .distinct()
        .withColumn("loaded_at", F.current_timestamp())
        .write.mode("append")
        .parquet(history_path)
    )
