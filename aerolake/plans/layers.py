"""Layer jobs: Bronze, Silver and Gold builds, and the row-count checks across layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import duplicates, kpis, silver
from aerolake.operators.airports import one_per_iata, us_airports
from aerolake.operators.features import flight_features, kpi_input
from aerolake.operators.strict import offending_values
from aerolake.schemas import BRONZE_COLUMNS, FLIGHT_KEY, GOLD_TABLES, SILVER_COLUMNS
from aerolake.sources.files import header_differences, scan_flights_csv
from aerolake.sources.sinks import bind_by_name, write_overwrite, write_partitioned
from aerolake.sources.storage import cut_lineage, stored_copy, table_path
from aerolake.sources.tables import airport_records, ontime_raw


def build_bronze(spark: SparkSession, csv_tree: str, dst: str, differences: str | None = None) -> DataFrame:
    """Read the whole ``year=/month=`` CSV tree as text and store it unchanged as Bronze.

    Bronze is partitioned by the folder year and month and replaces the
    previous table. Returns the stored rows, known fields first. Files whose
    header lacks a known field or has an unknown one are listed in the table
    ``differences``, when it is given.
    """
    if differences:
        write_overwrite(header_differences(spark, csv_tree), differences)
    rows = scan_flights_csv(spark, csv_tree)
    write_partitioned(rows, dst, ["year", "month"], rebalance=False)
    return read_layer(spark, dst, rows.columns)


def read_layer(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned layer back with its columns in their documented order."""
    return spark.read.parquet(path).select(*[f"`{c}`" for c in columns])


def build_silver(
    spark: SparkSession, bronze: DataFrame, airports: DataFrame, silver_path: str, airports_path: str, checks_path: str
) -> DataFrame:
    """Store the airport list whole, then Silver (72 columns) partitioned by year and month.

    Silver replaces the previous table and its schema. The duplicate-key check
    runs beside it and is stored under ``checks_path``; no row is dropped.
    Returns the rows per folder year and month, counted from the stored table.
    """
    write_overwrite(airports, airports_path)
    stored_airports = one_per_iata(spark.read.parquet(airports_path))
    # Spread the narrow text rows, not the wide typed ones: one shuffle serves both the typing and the files.
    months = ["year", "month"]
    write_partitioned(silver.silver_rows(bronze.hint("rebalance", *months), stored_airports), silver_path, months, rebalance=False)
    write_overwrite(duplicates.duplicate_keys(bronze.select(*FLIGHT_KEY, "source_file")), checks_path)
    counts = spark.read.parquet(silver_path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("silver_rows"))
    return cut_lineage(counts)


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Silver from the raw rows (standing for Bronze) and the airport list; rows per folder month."""
    return build_silver(
        spark,
        ontime_raw(spark, root),
        airport_records(spark, root),
        table_path(spark, "silver"),
        table_path(spark, "airports", "all"),
        table_path(spark, "checks", "duplicate_keys"),
    )


def gold_input(silver_df: DataFrame) -> DataFrame:
    """Silver rows with the on-time flags and route the KPI tables count by."""
    missing = {"on_time_flight", "departure_on_time_flight", "route"} - set(silver_df.columns)
    return flight_features(silver_df) if missing else silver_df


def build_gold(spark: SparkSession, flights: DataFrame, airports: DataFrame, gold_root: str) -> DataFrame:
    """Write the four Gold tables to their folders under ``gold_root``; return rows per table.

    ``flights`` are Silver rows (or typed raw rows with the same features);
    ``airports`` is the US list with one row per IATA code.
    """
    tables = {
        "gold_airline": kpis.monthly_airline(flights),
        "gold_route_kpi": kpis.route_performance(flights),
        "gold_airport_departure_kpi": kpis.airport_departures(flights, airports),
        "gold_delay_cause": kpis.delay_causes(flights),
    }
    counts = []
    for folder, df in tables.items():
        path = f"{gold_root}/{folder}"
        write_overwrite(bind_by_name(df, GOLD_TABLES[folder][1]), path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(folder).alias("table_name"), "rows"
            )
        )
    return cut_lineage(reduce(DataFrame.unionByName, counts))


# The typed and derived columns the four Gold tables read.
GOLD_INPUT_COLUMNS = [
    "flight_year", "flight_month", "airline_code", "Reporting_Airline", "route", "origin_code",
    "destination_code", "Distance", "ArrDelayMinutes", "DepDelayMinutes", "AirTime", "is_cancelled",
    "is_arrival_delayed", "is_diverted", "on_time_flight", "departure_on_time_flight", "WeatherDelay",
    "CarrierDelay", "SecurityDelay", "LateAircraftDelay",
]


def gold_columns(spark: SparkSession, root: str) -> DataFrame:
    """What the KPI tables read of the raw rows, typed once and stored as Parquet."""
    return stored_copy(kpi_input(ontime_raw(spark, root)).select(*GOLD_INPUT_COLUMNS), "gold-input")


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """The four Gold KPI tables from the raw rows (standing for Silver), written as Parquet folders.

    The raw text is typed once: the narrow typed projection the four tables read
    is stored as Parquet, and every aggregation scans the columns it needs of
    that copy instead of parsing the raw text again.
    """
    typed = gold_columns(spark, root)
    airports = one_per_iata(airport_records(spark, root))
    return build_gold(spark, typed, airports, table_path(spark, "gold"))


def _count(df: DataFrame, layer: str, columns: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), "row_count", F.lit(columns).alias("column_count")
    )


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every layer, from raw rows to the Gold tables.

    Bronze keeps the raw rows as they are, so one count serves both.
    """
    raw = ontime_raw(spark, root)
    airports = airport_records(spark, root)
    flights = gold_columns(spark, root)
    unique_airports = one_per_iata(airports)
    silver_df = silver.silver_rows(raw, unique_airports)
    raw_layers = F.array(F.struct(F.lit("raw"), F.lit(len(raw.columns))), F.struct(F.lit("bronze"), F.lit(len(BRONZE_COLUMNS))))
    parts = [
        raw.agg(F.count(F.lit(1)).alias("row_count"))
        .select("row_count", F.inline(raw_layers).alias("layer", "column_count"))
        .select("layer", "row_count", "column_count"),
        _count(silver_df, "silver", len(SILVER_COLUMNS)),
        _count(airports, "airports", len(airports.columns)),
        _count(us_airports(airports), "airports_us", len(airports.columns)),
    ]
    gold = {
        "gold_airline": kpis.monthly_airline(flights),
        "gold_route_kpi": kpis.route_performance(flights),
        "gold_airport_departure_kpi": kpis.airport_departures(flights, unique_airports),
        "gold_delay_cause": kpis.delay_causes(flights),
    }
    for name, df in gold.items():
        parts.append(_count(df, name, len(GOLD_TABLES[name][1].fields)))
    return reduce(DataFrame.unionByName, parts)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per flight year: Silver rows, flights in the route KPIs, departures in the airport KPIs.

    Each count reads only the date and codes that it needs from the raw rows.
    """
    flights = kpi_input(ontime_raw(spark, root))
    airports = one_per_iata(airport_records(spark, root))
    per_year = flights.groupBy(F.col("flight_year").cast("long").alias("flight_year")).agg(
        F.count(F.lit(1)).alias("silver_rows")
    )
    routes = kpis.route_performance(flights).groupBy(F.col("flight_year").alias("_ry")).agg(
        F.sum("number_of_flights").alias("route_flights")
    )
    deps = kpis.airport_departures(flights, airports).groupBy(F.col("flight_year").alias("_ay")).agg(
        F.sum("total_departure").alias("airport_departures")
    )
    out = per_year.join(routes, per_year["flight_year"].eqNullSafe(routes["_ry"]), "left").join(
        deps, per_year["flight_year"].eqNullSafe(deps["_ay"]), "left"
    )
    airport_deps = F.coalesce(F.col("airport_departures"), F.lit(0)).cast("long")
    return out.select(
        "flight_year",
        "silver_rows",
        F.coalesce(F.col("route_flights"), F.lit(0)).cast("long").alias("route_flights"),
        airport_deps.alias("airport_departures"),
        (F.col("silver_rows") - airport_deps).alias("unmatched_departures"),
    )


def strict_year_validation(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Every value of folder ``year`` that a strictly typed read rejects.

    :func:`aerolake.operators.strict.read_year_strict` is the run that fails on
    any of them and otherwise returns the year typed.
    """
    return offending_values(ontime_raw(spark, root).filter(F.col("year") == year))
