"""Distances on the sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_RAD = math.pi / 180.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines distance in km, rounded to 5 places.

    The cosine is clamped to [-1, 1] so a point to itself gives 0 rather than NaN;
    any NULL coordinate gives NULL (tested first, as ``least``/``greatest`` skip NULLs).
    """
    a1, a2 = lat1 * _RAD, lat2 * _RAD
    x = F.sin(a1) * F.sin(a2) + F.cos(a1) * F.cos(a2) * F.cos(lon2 * _RAD - lon1 * _RAD)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(~any_null, F.round(F.acos(clamped) * F.lit(EARTH_RADIUS_KM), 5))
