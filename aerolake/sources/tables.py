"""The input tables, one Parquet folder or file per table under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ontime_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw flight rows: one row per CSV line, text fields, folder year and month, file name."""
    return read_table(spark, root, "ontime_raw")


def airport_records(spark: SparkSession, root: str) -> DataFrame:
    """Airport records as parsed from the airport JSON."""
    return read_table(spark, root, "airport_records")
