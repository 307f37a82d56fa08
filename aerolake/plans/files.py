"""Landing-zone jobs: listings, load history, row counts and filing monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import landing
from aerolake.operators.airports import us_airports
from aerolake.sources.files import scan_airports_json
from aerolake.sources.sinks import open_folders, write_overwrite
from aerolake.sources.storage import cut_lineage, table_path
from aerolake.sources.tables import airport_records, ontime_raw, read_table


def file_inventory(spark: SparkSession, root: str, prefix: str = "drop/") -> DataFrame:
    """Files under a landing prefix: one row per path with its latest size and time."""
    return landing.latest_listing(read_table(spark, root, "landing_listing"), prefix)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Monthly files in the landing folders that no earlier run loaded into Bronze."""
    return landing.pending_files(read_table(spark, root, "landing_listing"), read_table(spark, root, "load_history"))


def file_row_counts(spark: SparkSession, root: str, min_rows: int = 400_000) -> DataFrame:
    """Data rows per source file, flagging files at or below the expected monthly volume."""
    return landing.file_row_counts(ontime_raw(spark, root).select("source_file"), min_rows)


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed CSV file: loaded or pending, how often and when, and its rows."""
    return landing.ingest_status(
        read_table(spark, root, "landing_listing"),
        read_table(spark, root, "load_history"),
        ontime_raw(spark, root).select("source_file"),
    )


def land_files(rows: DataFrame, dst: str) -> tuple[DataFrame, DataFrame]:
    """File rows of monthly CSVs under ``dst/year=YYYY/month=MM`` (CSV with a header).

    Returns (rows per landed file, files skipped because their names do not fit);
    the skipped list is also stored beside the tree, under ``dst/_skipped``.
    """
    monthly = landing.monthly_folders(rows)
    data_cols = [c for c in rows.columns if c not in ("year", "month")]
    with open_folders(rows.sparkSession):
        (
            monthly.select(*data_cols, F.col("year_folder").alias("year"), F.col("month_folder").alias("month"))
            .write.mode("overwrite")
            .partitionBy("year", "month")
            .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(dst)
        )
    skipped = (
        rows.filter(~landing.is_monthly_file(F.col("source_file")))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    write_overwrite(skipped, f"{dst}/_skipped")
    landed = monthly.groupBy("source_file", "year_folder", "month_folder").agg(F.count(F.lit(1)).alias("rows"))
    return landed, skipped


def land_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Monthly files filed under year=YYYY/month=MM folders taken from their names."""
    landed, _ = land_files(ontime_raw(spark, root), table_path(spark, "landing", "flights"))
    return landed


def ingest_airports(spark: SparkSession, airports: DataFrame, all_path: str, us_path: str) -> DataFrame:
    """Store the airport list whole, then the US airports the flight joins use; returns the US rows."""
    write_overwrite(airports, all_path)
    write_overwrite(us_airports(spark.read.parquet(all_path)), us_path)
    return cut_lineage(spark.read.parquet(us_path))


def ingest_airports_json(spark: SparkSession, json_path: str, all_path: str, us_path: str) -> DataFrame:
    """Read the airport JSON (an array of records) with its eleven-column schema, then store it as above."""
    return ingest_airports(spark, scan_airports_json(spark, json_path), all_path, us_path)


def airport_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store the airport table whole, then the US airports used by the flight joins."""
    return ingest_airports(
        spark, airport_records(spark, root), table_path(spark, "airports", "all"), table_path(spark, "airports", "us")
    )
