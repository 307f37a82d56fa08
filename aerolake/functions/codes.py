"""Carrier, airport and cancellation codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting carrier code -> airline name, the 17 carriers of the on-time data.
AIRLINE_NAMES = {
    "9E": "Endeavor Air",
    "AA": "American Airlines",
    "AS": "Alaska Airlines",
    "B6": "JetBlue Airways",
    "DL": "Delta Air Lines",
    "F9": "Frontier Airlines",
    "G4": "Allegiant Air",
    "HA": "Hawaiian Airlines",
    "MQ": "Envoy Air",
    "NK": "Spirit Airlines",
    "OH": "PSA Airlines",
    "OO": "SkyWest Airlines",
    "QX": "Horizon Air",
    "UA": "United Airlines",
    "WN": "Southwest Airlines",
    "YV": "Mesa Airlines",
    "YX": "Republic Airways",
}
UNKNOWN_AIRLINE = "Unknown Airline"

# One-letter cancellation code -> reason.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National_Security",
    "D": "Security_Concern",
}


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def airline_name(code: Column) -> Column:
    """Decoded airline name; any other code, NULL included, is 'Unknown Airline'."""
    known = F.when(code.isNotNull(), F.try_element_at(_lookup(AIRLINE_NAMES), code))
    return F.coalesce(known, F.lit(UNKNOWN_AIRLINE))


def cancellation_reason(code: Column) -> Column:
    """Reason for a cancellation code, matched exactly; anything else is NULL."""
    return F.when(code.isNotNull(), F.try_element_at(_lookup(CANCELLATION_REASONS), code))


def standard_code(c: Column) -> Column:
    """Upper-cased code, untrimmed, so ' aa' becomes ' AA' and stays apart from 'AA'."""
    return F.upper(c)


def route_key(origin: Column, dest: Column) -> Column:
    """Directed route 'ORG-DST'; a NULL side is left out with its dash."""
    return F.concat_ws("-", origin, dest)
