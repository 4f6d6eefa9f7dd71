"""Validation and typing of raw trip rows.

``conform_trips`` keeps the valid rows and types them; ``rejected_rows`` keeps
the others with their original text and a reason. The two split the input
exactly: every row, repeats included, lands in one of them. Both are narrow
transformations (no shuffle) that run inside one code-generated stage right
after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.temporal import parse_trip_ts
from tripstar.functions.validation import RAW_FIELDS, field_failure, reject_reason
from tripstar.functions.wkt import MAX_FIELD_CHARS, point_lat, point_lon, point_valid

# Columns of a validated trip, in order.
TRIP_COLUMNS = [
    "file_id", "region", "datasource", "trip_ts",
    "origin_lon", "origin_lat", "dest_lon", "dest_lat",
]
COORD_COLUMNS = ["origin_lon", "origin_lat", "dest_lon", "dest_lat"]


def raw_trip_rows(df: DataFrame, id_col: str = "file_id") -> DataFrame:
    """The fixed raw schema: the batch id as bigint and the five fields as text.

    Fails when a field is missing, instead of reading a column under the
    wrong name."""
    missing = [c for c in [id_col, *RAW_FIELDS] if c not in df.columns]
    if missing:
        raise ValueError(f"raw trip rows lack the columns {missing}")
    return df.select(F.col(id_col).cast("bigint").alias(id_col), *[F.col(c).cast("string").alias(c) for c in RAW_FIELDS])


def _present(field: str):
    text = F.col(field)
    return text.isNotNull() & (text != "") & (F.length(text) <= MAX_FIELD_CHARS)


def valid_row():
    """True for a raw row that passes every rule; never null. Each point is
    checked by one boolean expression, so a filter on this predicate runs one
    pattern match per text."""
    return F.coalesce(
        _present("region")
        & _present("datasource")
        & parse_trip_ts(F.col("datetime")).isNotNull()
        & point_valid(F.col("origin_coord"))
        & point_valid(F.col("destination_coord")),
        F.lit(False),
    )


def typed_columns() -> dict:
    """Typed time and coordinates of a row already known to be valid: plain
    casts, no pattern matching."""
    origin, dest = F.col("origin_coord"), F.col("destination_coord")
    return {
        "trip_ts": F.col("datetime").try_cast("timestamp_ntz"),
        "origin_lon": point_lon(origin),
        "origin_lat": point_lat(origin),
        "dest_lon": point_lon(dest),
        "dest_lat": point_lat(dest),
    }


def conform_trips(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid rows typed as trips: ``keep`` columns (default ``file_id``), region
    and datasource unchanged, ``trip_ts`` as ``timestamp_ntz`` and four
    ``decimal(18,15)`` coordinates. Repeated rows stay separate trips."""
    keep = ["file_id"] if keep is None else keep
    typed = typed_columns()
    return raw.where(valid_row()).select(
        *keep, "region", "datasource", *[typed[c].alias(c) for c in TRIP_COLUMNS[3:]]
    )


def rejected_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Invalid rows with their five original texts (nulls included) and a
    non-empty ``reject_reason`` naming every failing field."""
    keep = ["file_id"] if keep is None else keep
    return raw.where(~valid_row()).select(*keep, *RAW_FIELDS, reject_reason().alias("reject_reason"))


def classified_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a boolean ``is_valid``, for counts that need both sides
    from one scan."""
    return raw.withColumn("is_valid", valid_row())


def field_failures(raw: DataFrame, id_col: str = "file_id") -> DataFrame:
    """One row per raw row and failing field: ``id_col``, ``field``. Each field is
    judged alone by its own rule."""
    failures = F.array(
        *[F.when(field_failure(f).isNotNull(), F.lit(f)) for f in RAW_FIELDS]
    )
    return (
        raw.select(id_col, F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("field"))
    )
