"""The airport list: US filter, one row per IATA code, and the coordinate joins."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from aerolake.sources.sizing import broadcast_if_small

ATTRIBUTES = ["icao", "lat", "lon", "name", "city", "state", "code", "country", "elevation", "tz"]


def us_airports(airports: DataFrame, country: str = "US") -> DataFrame:
    """Airports of one country, matched exactly; rows are kept as they are."""
    return airports.filter(F.col("country") == country)


def one_per_iata(airports: DataFrame, country: str = "US") -> DataFrame:
    """One airport per non-empty IATA code of a country: the lowest ICAO, NULLs last.

    Rows tied on ICAO are told apart by their other attributes, NULLs last.

    A minimum over a struct picks the row deterministically and aggregates
    map-side, so repeated codes never multiply the flights joined to them.
    """
    ranked = F.struct(
        *[x for c in ATTRIBUTES for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c))]
    )
    return (
        us_airports(airports, country)
        .filter(F.col("iata").isNotNull() & (F.length("iata") > 0))
        .groupBy("iata")
        .agg(F.min(ranked).alias("a"))
        .select("iata", *[F.col("a." + c).alias(c) for c in ATTRIBUTES])
    )


def join_coordinates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Left-join origin and destination coordinates on the raw codes, exactly.

    ``airports`` must hold one row per ``iata`` (see :func:`one_per_iata`), so the
    row count never changes. The airport side is broadcast once, after its size is
    checked, and both joins reuse that broadcast.
    """
    coords = broadcast_if_small(airports.select("iata", "lat", "lon"))
    o, d = coords.alias("o"), coords.alias("d")
    out = flights.alias("f").join(o, F.col("f.Origin") == F.col("o.iata"), "left")
    out = out.join(d, F.col("f.Dest") == F.col("d.iata"), "left")
    return out.select(
        "f.*",
        F.col("o.lat").alias("origin_lat"),
        F.col("o.lon").alias("origin_lon"),
        F.col("d.lat").alias("dest_lat"),
        F.col("d.lon").alias("dest_lon"),
    )


def add_distance(flights: DataFrame) -> DataFrame:
    """Add ``haversine_distance_km`` from the four joined coordinates."""
    return flights.withColumn(
        "haversine_distance_km",
        great_circle_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon")),
    )


def near_airports(airports: DataFrame, radius_km: float) -> DataFrame:
    """``iata, other``: pairs of different airports at most ``radius_km`` apart, in both directions.

    ``airports`` holds one row per ``iata``. Airports are put into cubes of the radius' size by
    their place in space, so those near each other lie in neighbouring cubes, at the date
    line and the poles as well, and only these are compared.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(x * EARTH_RADIUS_KM / radius_km) for x in place]
    placed = airports.where("lat is not null and lon is not null").select("iata", "lat", "lon", F.array(*cube).alias("cube"))
    around = F.array(*[F.array(*[F.lit(s) for s in shift]) for shift in product((-1, 0, 1), repeat=3)])
    asking = placed.select("iata", "lat", "lon", "cube", F.explode(around).alias("shift")).select(
        "iata", "lat", "lon", F.zip_with("cube", "shift", lambda c, s: c + s).alias("cube")
    )
    others = placed.select(F.col("iata").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "cube")
    apart = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    return asking.join(others, "cube").where((F.col("iata") != F.col("other")) & (apart <= radius_km)).select("iata", "other")
