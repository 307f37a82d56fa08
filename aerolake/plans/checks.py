"""Quality and duplicate-check jobs over the raw flight rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.codes import standard_code
from aerolake.operators import duplicates, landing, quality
from aerolake.operators.features import cast_flights
from aerolake.schemas import FLIGHT_KEY
from aerolake.sources.sinks import write_overwrite
from aerolake.sources.storage import cut_lineage, table_path
from aerolake.sources.tables import ontime_raw


def quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """The seven 0/1 checks, their sums and a VALID/INVALID label per flight row."""
    return quality.quality_flags(ontime_raw(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows per quality label."""
    return quality.quality_summary(ontime_raw(spark, root))


def corrupt_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows without a flight number, each kept as one comma-joined record.

    Only these records are stored; the rows that go on are the others of the table.
    """
    _, bad = quality.split_corrupt(ontime_raw(spark, root))
    quarantine = table_path(spark, "quarantine", "flights_without_number")
    write_overwrite(bad, quarantine)
    return cut_lineage(spark.read.parquet(quarantine))


def duplicate_flight_marking(spark: SparkSession, root: str) -> DataFrame:
    """Every row numbered within its five-part flight key, so copies beyond the first show."""
    return duplicates.mark_duplicates(ontime_raw(spark, root))


def deduplicated_flights(spark: SparkSession, root: str) -> DataFrame:
    """One whole input row per five-part flight key."""
    return duplicates.deduplicate(ontime_raw(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Flight keys held by two or more rows, with copies and distinct files."""
    return duplicates.duplicate_keys(ontime_raw(spark, root).select(*FLIGHT_KEY, "source_file"))


def distinct_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct upper-cased carrier codes (untrimmed) in the flight data."""
    raw = ontime_raw(spark, root)
    return raw.select(standard_code(F.col("IATA_CODE_Reporting_Airline")).alias("airline_code")).distinct()


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed under a folder month other than the month flown."""
    return landing.late_rows(cast_flights(ontime_raw(spark, root)).select("year", "month", "FlightDate"))
