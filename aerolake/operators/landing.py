"""Landing-zone bookkeeping: monthly file names, listings, load history and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A monthly on-time file name ends with this: the year and the 1- or 2-digit month.
MONTHLY_FILE_NAME = r"1987_present_([0-9]{4})_([0-9]{1,2})\.csv$"


def file_name(path: F.Column) -> F.Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_monthly_file(path: F.Column) -> F.Column:
    return file_name(path).rlike(MONTHLY_FILE_NAME)


def monthly_year(path: F.Column) -> F.Column:
    """Four-digit year of a monthly file name, as text."""
    return F.regexp_extract(file_name(path), MONTHLY_FILE_NAME, 1)


def monthly_month(path: F.Column) -> F.Column:
    """Month digits of a monthly file name, as text (not range-checked)."""
    return F.regexp_extract(file_name(path), MONTHLY_FILE_NAME, 2)


def latest_listing(listing: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per path: its latest listed modification time and the size then."""
    if prefix is not None:
        listing = listing.filter(F.col("path").startswith(prefix))
    latest = listing.groupBy("path").agg(F.max(F.struct("modified_at", "size_bytes")).alias("_l"))
    return latest.select("path", F.col("_l.size_bytes").alias("size_bytes"), F.col("_l.modified_at").alias("modified_at"))


def pending_files(listing: DataFrame, history: DataFrame, target: str = "bronze") -> DataFrame:
    """Monthly files of the listing that no recorded run loaded into ``target``.

    A file rewritten after it was loaded is not pending: the match is on the path.
    """
    loaded = history.filter(F.col("target") == target).select("path").distinct()
    monthly = latest_listing(listing).filter(is_monthly_file(F.col("path")))
    pending = monthly.join(loaded, "path", "left_anti")
    return pending.select(
        "path",
        monthly_year(F.col("path")).cast("int").alias("year"),
        monthly_month(F.col("path")).cast("int").alias("month"),
        "modified_at",
    )


def file_row_counts(rows: DataFrame, min_rows: int = 400_000) -> DataFrame:
    """Data rows per source file; a file passes with strictly more than ``min_rows``."""
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("data_rows"))
    return counts.withColumn("passes", F.col("data_rows") > F.lit(min_rows))


def ingest_status(listing: DataFrame, history: DataFrame, rows: DataFrame, target: str = "bronze") -> DataFrame:
    """Per landed CSV path: loaded or pending, how often and when, and its row count."""
    paths = listing.filter(F.col("path").endswith(".csv")).select("path").distinct()
    loads = (
        history.filter(F.col("target") == target)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("times_loaded"), F.max("loaded_at").alias("last_loaded_at"))
    )
    counts = rows.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("rows_in_file"))
    out = paths.join(loads, "path", "left").join(counts, "path", "left")
    return out.select(
        "path",
        F.when(F.col("times_loaded") > 0, "loaded").otherwise("pending").alias("status"),
        F.coalesce(F.col("times_loaded"), F.lit(0)).alias("times_loaded"),
        "last_loaded_at",
        F.coalesce(F.col("rows_in_file"), F.lit(0)).alias("rows_in_file"),
    )


def monthly_folders(rows: DataFrame) -> DataFrame:
    """Rows of monthly files with ``year_folder`` and two-digit ``month_folder`` from the name."""
    monthly = rows.filter(is_monthly_file(F.col("source_file")))
    return monthly.withColumns(
        {
            "year_folder": monthly_year(F.col("source_file")),
            "month_folder": F.lpad(monthly_month(F.col("source_file")), 2, "0"),
        }
    )


def late_rows(typed_rows: DataFrame) -> DataFrame:
    """Rows filed under a folder month other than the month flown, counted per folder and flight month."""
    dated = typed_rows.filter(F.col("FlightDate").isNotNull()).withColumns(
        {"flight_year": F.year("FlightDate"), "flight_month": F.month("FlightDate")}
    )
    late = dated.filter((F.col("flight_year") != F.col("year")) | (F.col("flight_month") != F.col("month")))
    return late.groupBy("year", "month", "flight_year", "flight_month").agg(F.count(F.lit(1)).alias("rows"))
