"""Validation rules of a raw trip row.

A raw row has five text fields. It is valid when every field is present,
non-empty and at most 50 characters long, the time has the exact shape
``yyyy-MM-dd HH:mm:ss`` and names a real date and time, and both points are
well-formed ``POINT (x y)`` texts with the longitude in [-180, 180] and the
latitude in [-90, 90]. Text is never trimmed or folded.

Each field is judged on its own, so the rules also tell which field broke
(``field_failure``) and why (``reject_reason``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.functions.temporal import parse_trip_ts
from tripstar.functions.wkt import MAX_FIELD_CHARS, point_coordinates, point_valid

# The five text fields of a landed trip row, in file order.
RAW_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
POINT_FIELDS = ["origin_coord", "destination_coord"]


def _presence_failure(text: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(text == "", F.lit("empty"))
        .when(F.length(text) > MAX_FIELD_CHARS, F.lit("longer than 50 characters"))
    )


def field_failure(field: str) -> Column:
    """Reason the field breaks its own rule, or null when it passes."""
    text = F.col(field)
    failure = _presence_failure(text)
    if field == "datetime":
        failure = failure.when(parse_trip_ts(text).isNull(), F.lit("not a real yyyy-MM-dd HH:mm:ss time"))
    elif field in POINT_FIELDS:
        lon, lat = point_coordinates(text)
        failure = failure.when(lon.isNull(), F.lit("not a POINT (x y) text")).when(
            ~point_valid(text), F.lit("coordinate out of range")
        )
    return failure


def reject_reason() -> Column:
    """All failing fields with their reasons joined by '; ', or null for a
    valid row."""
    parts = [F.when(field_failure(f).isNotNull(), F.concat(F.lit(f + ": "), field_failure(f))) for f in RAW_FIELDS]
    reason = F.concat_ws("; ", *parts)
    return F.when(reason != "", reason)
