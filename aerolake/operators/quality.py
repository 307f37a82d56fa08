"""Row-level quality checks: null and rule flags, a VALID/INVALID label, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numbers import decimal_text_to_double, iso_text_to_date
from aerolake.schemas import BRONZE_COLUMNS, FLIGHT_KEY

NULL_FLAGS = ["FlightDate_null", "Reporting_Airline_null", "Origin_null", "Dest_null"]
RULE_FLAGS = ["dep_delay_flag", "same_origin_destination", "is_domestic_flag"]
QUALITY_FLAGS = NULL_FLAGS + RULE_FLAGS


def quality_flag_columns(typed_date: F.Column, typed_dep_delay: F.Column) -> dict[str, F.Column]:
    """The seven 0/1 checks, given the typed flight date and departure delay."""
    origin, dest = F.col("Origin"), F.col("Dest")
    return {
        "FlightDate_null": typed_date.isNull().cast("int"),
        "Reporting_Airline_null": F.col("Reporting_Airline").isNull().cast("int"),
        "Origin_null": origin.isNull().cast("int"),
        "Dest_null": dest.isNull().cast("int"),
        "dep_delay_flag": typed_dep_delay.isNull().cast("int"),
        "same_origin_destination": F.coalesce(origin == dest, F.lit(False)).cast("int"),
        "is_domestic_flag": (F.col("OriginState").isNotNull() & F.col("DestState").isNotNull()).cast("int"),
    }


def add_quality_flags(df: DataFrame, typed_date: F.Column, typed_dep_delay: F.Column, max_flags: int = 2) -> DataFrame:
    """Add the seven checks, their helper sums and ``is_data_clean``; no row is dropped."""
    df = df.withColumns(quality_flag_columns(typed_date, typed_dep_delay))
    total = sum((F.col(c) for c in QUALITY_FLAGS), F.lit(0))
    df = df.withColumns(
        {
            "flightnull": F.col("dep_delay_flag"),
            "originnull": F.col("Origin_null"),
            "total_nulls": F.col("dep_delay_flag") + F.col("Origin_null"),
            "total_null_count": total.cast("int"),
        }
    )
    return df.withColumn(
        "is_data_clean", F.when(F.col("total_null_count") <= max_flags, "VALID").otherwise("INVALID")
    )


def flag_raw(raw: DataFrame, max_flags: int = 2) -> DataFrame:
    """Quality flags on raw rows, typing only the two fields the checks read."""
    return add_quality_flags(
        raw, iso_text_to_date(F.col("FlightDate")), decimal_text_to_double(F.col("DepDelay")), max_flags
    )


def quality_flags(raw: DataFrame, max_flags: int = 2) -> DataFrame:
    """Key fields, file name, the seven flags, their sums and the label."""
    flagged = flag_raw(raw, max_flags)
    return flagged.select(
        *FLIGHT_KEY, "source_file", *QUALITY_FLAGS,
        "flightnull", "originnull", "total_nulls", "total_null_count", "is_data_clean",
    )


def quality_summary(raw: DataFrame, max_flags: int = 2) -> DataFrame:
    """Row count per quality label (partial aggregation map-side, two groups at most)."""
    return flag_raw(raw, max_flags).groupBy("is_data_clean").agg(F.count(F.lit(1)).alias("rows"))


def corrupt_record(columns: list[str] | None = None) -> F.Column:
    """The row as one comma-joined text, NULL fields skipped with their comma."""
    cols = columns or [c for c in BRONZE_COLUMNS if c != "source_file"]
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def split_corrupt(raw: DataFrame, required: str = "Flight_Number_Reporting_Airline") -> tuple[DataFrame, DataFrame]:
    """Split rows into (rows that go on, quarantined rows) on a NULL required field."""
    bad = raw.filter(F.col(required).isNull()).select(
        "source_file", corrupt_record().alias("_corrupt_record")
    )
    good = raw.filter(F.col(required).isNotNull())
    return good, bad
