"""The warehouse: its namespaces and typed tables, the loads that fill them, and a report over them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators import calendar, dimensions
from aerolake.plans.layers import gold_build
from aerolake.schemas import AIRLINE_DIMENSION_SCHEMA, DATE_DIMENSION_SCHEMA, GOLD_TABLES
from aerolake.sources.sinks import bind_by_name, materialize
from aerolake.sources.storage import cut_lineage, table_path

NAMESPACES = ["staging", "dimensions", "flight_analytics"]


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_typed_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Declare a Parquet table with fixed column types at ``location`` unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) USING parquet LOCATION '{location}'")


def setup_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespaces and tables under ``root``; returns every table created or found."""
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{root}/{ns}.db'")
    for table, schema in GOLD_TABLES.values():
        create_typed_table(spark, f"staging.{table}", schema, f"{root}/staging.db/{table.lower()}")
    for table, schema in (("airline_dimension", AIRLINE_DIMENSION_SCHEMA), ("date_dimension", DATE_DIMENSION_SCHEMA)):
        create_typed_table(spark, f"dimensions.{table}", schema, f"{root}/dimensions.db/{table}")
    listings = [spark.sql(f"SHOW TABLES IN {ns}").select("namespace", "tableName") for ns in NAMESPACES]
    return reduce(DataFrame.unionByName, listings)


def warehouse_schema_setup(spark: SparkSession, data_root: str) -> DataFrame:
    """Create the warehouse namespaces and tables under the session's warehouse folder.

    The data root is not read: the setup depends only on the declared schemas.
    """
    return setup_warehouse(spark, table_path(spark, "warehouse"))


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace the rows of a declared table with ``df``, its columns bound by name."""
    bind_by_name(df, df.sparkSession.table(table).schema).write.insertInto(table, overwrite=True)


def load_warehouse(spark: SparkSession, gold_root: str) -> None:
    """Fill the declared tables: the four KPI tables from their Gold folders, the airlines and the calendar.

    The KPI tables and the calendar are replaced whole. The carrier codes of the monthly
    table are staged as the view ``airline_stage`` and merged into the airline dimension,
    which keeps its history. Loading the same Gold folders again changes no table.
    """
    for folder, (table, _) in GOLD_TABLES.items():
        replace_rows(spark.read.parquet(f"{gold_root}/{folder}"), f"staging.{table}")
    today = dt.date.today().isoformat()
    codes = spark.table("staging.MONTHLY_AIRLINE_API").select(F.col("airline_code").alias("IATA_CODE_Reporting_Airline"))
    stage = materialize(dimensions.stage_from_flights(codes, today), "airline_stage")
    # The merge reads the table that it replaces, so its result is stored first.
    merged = cut_lineage(dimensions.merge(spark.table("dimensions.airline_dimension"), stage, today))
    replace_rows(merged, "dimensions.airline_dimension")
    replace_rows(calendar.date_dimension(spark), "dimensions.date_dimension")


def season_report(spark: SparkSession) -> DataFrame:
    """Delay minutes per distance flown by airline, year and season, read from the warehouse tables alone.

    A year's winter is its own January, February and December. Months that the calendar
    lacks are left out.
    """
    months = spark.table("dimensions.date_dimension").select(
        F.col("year_number").alias("flight_year"), F.col("month_number").alias("flight_month"), "season_weather"
    )
    keys = ["flight_year", "season_weather", "airline_code"]

    def per_season(table: str, measure: str) -> DataFrame:
        rows = spark.table(f"staging.{table}").join(months.distinct(), ["flight_year", "flight_month"])
        return rows.groupBy(*keys).agg(F.coalesce(F.sum(measure), F.lit(0.0)).alias(measure))

    flown = per_season("MONTHLY_AIRLINE_API", "total_distance_travelled").alias("f")
    late = per_season("DELAY_CAUSE_TABLE", "total_minutes_delayed").alias("l")
    names = spark.table("dimensions.airline_dimension").where("is_current").alias("n")
    same_season = reduce(lambda a, b: a & b, [F.col(f"f.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys])
    minutes, miles = F.coalesce("total_minutes_delayed", F.lit(0.0)), F.col("total_distance_travelled")
    return (
        flown.join(late, same_season, "left")
        .join(names, F.col("f.airline_code").eqNullSafe(F.col("n.airline_code")), "left")
        .select(
            F.col("f.flight_year").cast("long").alias("flight_year"),
            "f.season_weather",
            "f.airline_code",
            "n.airline_name",
            miles.alias("total_distance_travelled"),
            minutes.alias("total_minutes_delayed"),
            F.try_divide(1000 * minutes, miles).alias("delay_minutes_per_1000_miles"),
        )
    )


def warehouse_season_report(spark: SparkSession, root: str) -> DataFrame:
    """Build Gold, load all warehouse tables from it, and report delay by airline and season from them."""
    setup_warehouse(spark, table_path(spark, "warehouse"))
    gold_build(spark, root)
    load_warehouse(spark, table_path(spark, "gold"))
    return cut_lineage(season_report(spark))
