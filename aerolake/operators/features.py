"""Typing of raw flight rows and the per-row features Silver stores.

Every step is a projection of built-in column expressions, so a chain of them
collapses into one whole-stage-codegen span and the Parquet scan reads only the
raw fields the chosen outputs need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import clock, codes
from aerolake.functions.numbers import decimal_text_to_double, decimal_text_to_int, iso_text_to_date
from aerolake.schemas import DOUBLE_FIELDS, INTEGER_FIELDS, STRING_FIELDS, TYPED_COLUMNS


def typed_columns(prefix: str = "") -> dict[str, F.Column]:
    """Typed expressions for the 37 Silver fields, read from raw text columns.

    Integers are cut toward zero ('1.00' -> 1), doubles parsed as decimals,
    FlightDate kept only as a real ``YYYY-MM-DD`` date; text is copied unchanged.
    """
    out: dict[str, F.Column] = {"FlightDate": iso_text_to_date(F.col(prefix + "FlightDate"))}
    for c in STRING_FIELDS:
        out[c] = F.col(prefix + c)
    out["year"] = F.col(prefix + "year")
    out["month"] = F.col(prefix + "month")
    for c in INTEGER_FIELDS:
        out[c] = decimal_text_to_int(F.col(prefix + c))
    for c in DOUBLE_FIELDS:
        out[c] = decimal_text_to_double(F.col(prefix + c))
    return out


def cast_flights(raw: DataFrame) -> DataFrame:
    """The typed view of raw flight rows: 37 columns, one row per input row."""
    exprs = typed_columns()
    return raw.select(*[exprs[c].alias(c) for c in TYPED_COLUMNS])


def with_typed(raw: DataFrame, columns: list[str], prefix: str = "t_") -> DataFrame:
    """Add typed copies of some raw fields under ``prefix`` without dropping the raw text."""
    exprs = typed_columns()
    return raw.withColumns({prefix + c: exprs[c] for c in columns})


def date_parts(date_col: str = "FlightDate") -> dict[str, F.Column]:
    """Year, month, quarter and day of week (Sunday 1) of a typed date."""
    d = F.col(date_col)
    return {
        "flight_year": F.year(d),
        "flight_month": F.month(d),
        "flight_quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
    }


def status_flags(
    cancelled: str = "Cancelled",
    diverted: str = "Diverted",
    dep_del15: str = "DepDel15",
    arr_groups: str = "ArrivalDelayGroups",
) -> dict[str, F.Column]:
    """Cancelled, diverted and delayed booleans of typed fields; a NULL input gives false."""
    return {
        "is_cancelled": F.coalesce(F.col(cancelled) == 1, F.lit(False)),
        "is_diverted": F.coalesce(F.col(diverted) == 1, F.lit(False)),
        "is_departure_delayed": F.coalesce(F.col(dep_del15) == 1, F.lit(False)),
        "is_arrival_delayed": F.coalesce(F.col(arr_groups) > 0, F.lit(False)),
    }


def on_time_flags() -> dict[str, F.Column]:
    """0/1 on-time flags from the status booleans; cancelled flights are never on time."""
    cancelled = F.col("is_cancelled")
    return {
        "on_time_flight": (~cancelled & ~F.col("is_arrival_delayed")).cast("int"),
        "departure_on_time_flight": (~cancelled & ~F.col("is_departure_delayed")).cast("int"),
    }


def delay_bucket(cancelled: str = "Cancelled", minutes: str = "ArrDelayMinutes") -> F.Column:
    """Arrival delay category; fractional minutes in a gap (14.5) fall in no bucket."""
    m = F.col(minutes)
    return (
        F.when(F.col(cancelled) == 1, "Cancelled")
        .when(m < 0, "Early")
        .when(m.between(0, 14), "On Time")
        .when(m.between(15, 44), "Minor Delay")
        .when(m.between(45, 120), "Major Delay")
        .when(m > 120, "Severe Delay")
    )


def standard_codes() -> dict[str, F.Column]:
    """Upper-cased carrier and airport codes, untrimmed."""
    return {
        "airline_code": codes.standard_code(F.col("IATA_CODE_Reporting_Airline")),
        "origin_code": codes.standard_code(F.col("Origin")),
        "destination_code": codes.standard_code(F.col("Dest")),
    }


def schedule_clock() -> dict[str, F.Column]:
    """Clock text and minutes after midnight of the scheduled departure and arrival."""
    dep, arr = F.col("CRSDepTime"), F.col("CRSArrTime")
    return {
        "crs_dep_time_std": clock.hhmm_to_clock(dep),
        "crs_arr_time_std": clock.hhmm_to_clock(arr),
        "crs_dep_minutes": clock.hhmm_to_minutes(dep),
        "crs_arr_minutes": clock.hhmm_to_minutes(arr),
        "crs_dep_minutes_safe": clock.hhmm_to_minutes_safe(dep),
        "crs_arr_minutes_safe": clock.hhmm_to_minutes_safe(arr),
    }


def flight_features(typed: DataFrame) -> DataFrame:
    """Add the derived KPI inputs to typed flights: date parts, codes, route, status and on-time flags."""
    df = typed.withColumns({**date_parts(), **standard_codes(), **status_flags()})
    return df.withColumns(
        {
            **on_time_flags(),
            "route": codes.route_key(F.col("origin_code"), F.col("destination_code")),
        }
    )


def kpi_input(raw: DataFrame) -> DataFrame:
    """Raw flight rows typed and enriched with everything the KPI tables group and count by."""
    return flight_features(cast_flights(raw))
