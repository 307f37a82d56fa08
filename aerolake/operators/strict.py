"""Strict validation of one year of raw rows: every value that would not parse, listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numbers import STRICT_DECIMAL_TEXT, iso_text_to_date
from aerolake.operators.features import cast_flights
from aerolake.schemas import DOUBLE_FIELDS, INTEGER_FIELDS


class StrictParseError(ValueError):
    """Raised when a strictly typed read meets values that do not parse."""

    def __init__(self, offenders: DataFrame, sample: list):
        self.offenders = offenders
        super().__init__(f"values that do not parse, e.g. {sample}")


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (c == "")


def offending_values(rows: DataFrame) -> DataFrame:
    """One row per value that a strict read would reject: source_file, column_name, value.

    FlightDate must be a real ``YYYY-MM-DD`` date and every numeric Silver field
    a plain decimal (sign, digits, optional fraction); empty or NULL is allowed.
    All checked fields of every row are tested in one pass: each row yields an
    array of its failures, which is exploded, so valid rows produce nothing.
    """
    checks = []
    date = F.col("FlightDate")
    checks.append(F.when(~_blank(date) & iso_text_to_date(date).isNull(), F.struct(F.lit("FlightDate").alias("column_name"), date.alias("value"))))
    for name in [*INTEGER_FIELDS, *DOUBLE_FIELDS]:
        c = F.col(name)
        bad = ~_blank(c) & ~c.rlike(STRICT_DECIMAL_TEXT)
        checks.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), c.alias("value"))))
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    exploded = rows.select("source_file", F.explode(failures).alias("f"))
    return exploded.select("source_file", F.col("f.column_name").alias("column_name"), F.col("f.value").alias("value"))


def read_year_strict(rows: DataFrame, year: int = 2021) -> DataFrame:
    """Rows of folder ``year``, typed, after checking that every value parses.

    Raises :class:`StrictParseError` (carrying the offenders) when any value
    is rejected; the check reads every field, not only those a count touches.
    """
    year_rows = rows.filter(F.col("year") == year)
    offenders = offending_values(year_rows)
    sample = offenders.limit(20).collect()
    if sample:
        raise StrictParseError(offenders, [tuple(r) for r in sample])
    return cast_flights(year_rows)
