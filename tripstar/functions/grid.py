"""Grid cells of 0.1 degree.

A coordinate is rounded to the nearest multiple of 0.1 on its decimal value,
with exact ties away from zero (14.45 gives 14.5, -14.45 gives -14.5), by a
cast to ``decimal(4,1)``; Spark rounds decimal casts half-up. No binary float
is involved, so 14.45 never becomes 14.4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_TYPE = "decimal(4,1)"

# Coordinate column -> grid cell column written by ``with_cells``.
CELL_COLUMNS = {
    "origin_lon": "origin_cell_lon",
    "origin_lat": "origin_cell_lat",
    "dest_lon": "dest_cell_lon",
    "dest_lat": "dest_cell_lat",
}

# The five values that identify a trip group.
GROUP_KEY = ["origin_cell_lon", "origin_cell_lat", "dest_cell_lon", "dest_cell_lat", "time_of_day"]


def snap(coord: Column) -> Column:
    """Nearest 0.1-degree cell of a ``decimal(18,15)`` coordinate."""
    return coord.cast(CELL_TYPE)


def with_cells(df: DataFrame) -> DataFrame:
    """Add the four cell columns for the four coordinates."""
    return df.withColumns({cell: snap(F.col(coord)) for coord, cell in CELL_COLUMNS.items()})


def cell_text(cell: Column) -> Column:
    """A cell printed with one decimal place, such as ``-9.1``."""
    return cell.cast("string")
