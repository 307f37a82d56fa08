"""The date dimension and the calendar attributes it carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import iso_day_of_week, season


def generate_numbers(spark: SparkSession, n: int) -> DataFrame:
    """``num`` = 1 .. n, generated in parallel."""
    return spark.range(1, n + 1).select(F.col("id").alias("num"))


def generate_dates(spark: SparkSession, start: str, days: int) -> DataFrame:
    """``days`` consecutive dates from ``start`` as ``full_date``."""
    return spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date"))


def calendar_attributes(dates: DataFrame) -> DataFrame:
    """Year, month, names, ISO day of week (Monday 1), quarter, weekend, season and padded year-month."""
    d = F.col("full_date")
    dow = iso_day_of_week(d)
    return dates.select(
        "full_date",
        F.year(d).alias("year_number"),
        F.month(d).alias("month_number"),
        F.monthname(d).alias("month_name"),
        dow.alias("day_of_week_number"),
        F.dayname(d).alias("day_of_week_name"),
        F.quarter(d).alias("quarter_number"),
        dow.isin(6, 7).alias("weekend_flag"),
        season(F.month(d)).alias("season_weather"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def date_dimension(
    spark: SparkSession, start: str = "2021-01-01", days: int = 750, end_before: str = "2023-01-01"
) -> DataFrame:
    """One row per day from ``start``, ``days`` generated and cut before ``end_before``."""
    dates = generate_dates(spark, start, days).filter(F.col("full_date") < F.lit(end_before).cast("date"))
    return calendar_attributes(dates)
