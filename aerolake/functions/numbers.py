"""Reading numbers written as text, and the rounding used by every KPI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strict form a typed read accepts: sign, digits, optional ".digits".
STRICT_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An ISO calendar date.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(c: Column | str) -> Column:
    """Text read as a decimal number, surrounding spaces ignored; anything else is NULL.

    Parsing goes through an exact decimal, which (unlike a direct cast to
    double) rejects 'NaN', 'Infinity' and Java literal suffixes, and is then
    rounded once to the nearest double. No regular expression is evaluated:
    with some forty typed columns per row, a regex per field makes the
    generated code too large for the JIT and several times slower.
    """
    return _col(c).try_cast("decimal(38,18)").try_cast("double")


def decimal_text_to_int(c: Column | str) -> Column:
    """Text read as a decimal number and cut toward zero ('1.00' -> 1, '-9.00' -> -9).

    The value goes through an exact decimal so no binary rounding creeps in, and
    ``try_cast`` turns empty, non-numeric or out-of-range text into NULL
    instead of failing the job.
    """
    return _col(c).try_cast("decimal(38,9)").try_cast("int")


def iso_text_to_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text naming a real date; any other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def r2(c: Column | str) -> Column:
    """Round half up to two decimals (Spark rounds the decimal form of a double)."""
    return F.round(_col(c), 2)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded to two decimals; NULL when ``whole`` is 0 or NULL."""
    return F.round(F.try_divide(_col(part).cast("double"), _col(whole)) * F.lit(100.0), 2)
