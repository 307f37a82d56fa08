"""Calendar parts of flight dates and of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(year: Column, month: Column) -> Column:
    """Unpadded 'YYYY-M' label ('2021-1'), as the airport KPI table stores it."""
    return F.concat_ws("-", year.cast("string"), month.cast("string"))


def season(month: Column) -> Column:
    """Season of a month number: Dec-Feb Winter, Mar-Apr Spring, May-Jul Summer, else Monsoon."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4), "Spring")
        .when(month.isin(5, 6, 7), "Summer")
        .otherwise("Monsoon")
    )


def iso_day_of_week(d: Column) -> Column:
    """Day of week numbered Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")
