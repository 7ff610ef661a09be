"""Null-safe arithmetic, safe division, unit conversions and distances."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, as_column

# Conversion factors, and the Earth radius used for great-circle distances.
SQUARE_METRES_PER_SQUARE_FOOT = 0.092903
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}
EARTH_RADIUS_MILES = 3961


def safe_add(*terms: Expression) -> Column:
    """Add the terms, treating null as 0."""
    return reduce(operator.add, map(zero_if_null, terms))


def safe_subtract(*terms: Expression) -> Column:
    """Subtract the remaining terms from the first, treating null as 0."""
    return reduce(operator.sub, map(zero_if_null, terms))


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def stable_sum(value: Expression) -> Column:
    """Sum a double column without floating-point error that depends on row order.

    With a plain sum, that error would determine how equal totals are ranked. Each value is split into
    an integer part, 32 fractional bits and a remainder. Each component sums without rounding for
    millions of rows, with totals up to 2^53.
    """
    integer_part = F.rint(as_column(value))
    fraction = F.nanvl(as_column(value) - integer_part, F.lit(0.0))
    rounded_fraction = F.rint(fraction * 2.0**32) / 2.0**32
    return F.sum(integer_part) + (
        F.sum(rounded_fraction) + F.sum(fraction - rounded_fraction)
    )


def zero_if_null(value: Expression) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers without loss of precision, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def is_finite(value: Expression) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(as_column(value)) < float("inf")


def natural_log(value: Expression) -> Column:
    """Return the natural logarithm, or null if the value is not positive."""
    return F.ln(as_column(value))


def square_feet_to_square_metres(square_feet: Expression) -> Column:
    """Convert square feet to square metres, rounding half away from zero to 2 decimal places."""
    return F.round(as_column(square_feet) * SQUARE_METRES_PER_SQUARE_FOOT, 2)


def great_circle_distance(
    lat1: Expression,
    lon1: Expression,
    lat2: Expression,
    lon2: Expression,
    unit: str = "mi",
) -> Column:
    """Return the haversine distance in miles (``mi``) or kilometres (``km``). Coordinates are in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    # Rounding can push the haversine of antipodal points just above 1, where arcsine is undefined.
    central_angle = 2 * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
