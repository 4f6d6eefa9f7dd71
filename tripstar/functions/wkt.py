"""WKT point text to decimal coordinates.

A point is accepted only in the exact form ``POINT (x y)``: upper-case
``POINT``, one space, a bracket, two numbers made of an optional ``-``, digits
and optional ``.digits``, separated by one space. ``x`` is the longitude and
``y`` the latitude. Each text is parsed on its own, so a bad destination never
shifts the origin.

The shape is checked with one anchored ``rlike`` without capture groups;
the numbers are then cut out with ``substring_index`` and cast, so a row
costs one pattern match per point. ``point_valid`` is the whole rule as one
boolean, for filters; ``point_lon``/``point_lat`` are the bare casts, for
rows already known to be valid.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of an accepted point: POINT (x y), x the longitude and y the latitude.
POINT_PATTERN = r"^POINT \(-?[0-9]+(?:\.[0-9]+)? -?[0-9]+(?:\.[0-9]+)?\)\z"

# Stored coordinate type: three integer digits and 15 decimals, rounded half-up.
COORD_TYPE = "decimal(18,15)"

# Longest accepted text field, in characters.
MAX_FIELD_CHARS = 50

LON_MIN, LON_MAX = Decimal("-180"), Decimal("180")
LAT_MIN, LAT_MAX = Decimal("-90"), Decimal("90")

_PREFIX = len("POINT (")


def _inner(text: Column) -> Column:
    """The 'x y' part between 'POINT (' and the closing bracket."""
    return text.substr(F.lit(_PREFIX + 1), F.length(text) - (_PREFIX + 1))


def point_lon(text: Column) -> Column:
    """Longitude of a text that has the point shape (cast only)."""
    return F.substring_index(_inner(text), " ", 1).try_cast(COORD_TYPE)


def point_lat(text: Column) -> Column:
    """Latitude of a text that has the point shape (cast only)."""
    return F.substring_index(_inner(text), " ", -1).try_cast(COORD_TYPE)


# Holds every digit that a point of at most 50 characters can have, so that a
# value just out of range is not rounded into it.
UNROUNDED_TYPE = "decimal(38,35)"


def point_shape(text: Column) -> Column:
    """True when the text is a point of at most 50 characters (null for null)."""
    return (F.length(text) <= MAX_FIELD_CHARS) & text.rlike(POINT_PATTERN)


def in_lon_range(lon: Column) -> Column:
    return lon.between(F.lit(LON_MIN), F.lit(LON_MAX))


def in_lat_range(lat: Column) -> Column:
    return lat.between(F.lit(LAT_MIN), F.lit(LAT_MAX))


def point_valid(text: Column) -> Column:
    """The whole point rule as one boolean, never null: the shape, numbers
    that fit the coordinate type, and both values in range."""
    lon, lat = (F.substring_index(_inner(text), " ", end).try_cast(UNROUNDED_TYPE) for end in (1, -1))
    rule = point_shape(text) & in_lon_range(lon) & in_lat_range(lat)
    return F.coalesce(rule, F.lit(False))


def point_coordinates(text: Column) -> tuple[Column, Column]:
    """Return (lon, lat) as ``decimal(18,15)``; both are null unless the text is
    a well-formed point of at most 50 characters whose numbers fit the type.
    The range of the values is not checked here."""
    lon, lat = point_lon(text), point_lat(text)
    ok = point_shape(text) & lon.isNotNull() & lat.isNotNull()
    return F.when(ok, lon), F.when(ok, lat)
