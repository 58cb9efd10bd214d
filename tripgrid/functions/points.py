"""Point text parsing, whole-degree grid cells and GeoJSON rendering.

The helpers are meant to be materialised as columns of their own, one step
after the other, so that each regular expression runs once per row instead of
once per reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent. Written so that
# each digit can only match one way, which keeps failed matches linear.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# POINT in any case, optional spaces, then "(lon lat)" and nothing else.
POINT_PATTERN = rf"^(?i:POINT) *\(({NUMBER} +{NUMBER})\)\z"

EARTH_RADIUS_KM = 6371.0088

INT_MIN = -2147483648
INT_MAX = 2147483647


def point_numbers(text: Column) -> Column:
    """First and last element: longitude and latitude of POINT text, found by one match; null for other text.

    A single space splits without a regular expression; further spaces leave nulls in between.
    """
    return F.split(F.regexp_extract(text, POINT_PATTERN, 1), " ").try_cast("array<double>")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def point_of(lon: Column, lat: Column) -> Column:
    """``struct<lon, lat>`` when both numbers are finite, else null."""
    return F.when(is_finite(lon) & is_finite(lat), F.struct(lon.alias("lon"), lat.alias("lat")))


def rounded_axis(x: Column) -> Column:
    """A coordinate rounded to the nearest integer, exact halves to even."""
    return F.bround(x, 0)


def cell_of(lon_rounded: Column, lat_rounded: Column) -> Column:
    """Integer cell of two rounded coordinates; null unless both fit an int."""
    fits = lon_rounded.between(INT_MIN, INT_MAX) & lat_rounded.between(INT_MIN, INT_MAX)
    return F.when(
        fits, F.struct(lon_rounded.cast("int").alias("lon"), lat_rounded.cast("int").alias("lat"))
    )


def fits_cell(x: Column) -> Column:
    """True when ``x`` is finite and rounds (halves to even) into int range.

    ``x`` is referenced once, so the test stays small when Catalyst inlines
    it into a pushed-down filter. For an integer-valued r, the int range
    [-2^31, 2^31 - 1] is exactly |r + 0.5| <= 2^31 - 0.5; NaN, infinity and
    null all fail.
    """
    return F.coalesce(F.abs(F.bround(x, 0) + F.lit(0.5)) <= F.lit(2147483647.5), F.lit(False))


def parse_point(text: Column) -> Column:
    """``struct<lon double, lat double>`` of WKT ``POINT (lon lat)`` text, else null.

    Three numbers, one number, EMPTY, NaN, infinity, decimal commas and other
    geometry types give null, as does a number too large to be finite.
    """
    numbers = point_numbers(text)
    return point_of(F.element_at(numbers, 1), F.element_at(numbers, -1))


def cell_geojson(cell: Column) -> Column:
    """GeoJSON ``Point`` text of an integer cell, without spaces."""
    return F.to_json(
        F.struct(
            F.lit("Point").alias("type"),
            F.array(cell["lon"], cell["lat"]).alias("coordinates"),
        )
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Length of the shortest way between two points on a sphere of the earth's mean radius."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    north = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    east = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    share = north * north + F.cos(lat_a) * F.cos(lat_b) * (east * east)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))
