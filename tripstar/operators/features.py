"""Derived trip columns: grid cells, time of day, trip group and ISO week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.grid import GROUP_KEY, with_cells
from tripstar.functions.temporal import time_of_day, with_week


def with_time_of_day(trips: DataFrame) -> DataFrame:
    return trips.withColumn("time_of_day", time_of_day(F.col("trip_ts")))


def with_trip_group(trips: DataFrame) -> DataFrame:
    """Add the four grid cells and the time of day, the five group values."""
    return with_time_of_day(with_cells(trips))


def with_trip_week(trips: DataFrame) -> DataFrame:
    return with_week(trips, "trip_ts")


def trip_groups(trips: DataFrame) -> DataFrame:
    """Distinct groups of similar trips: origin cell, destination cell and time
    of day. Region, datasource and date play no part."""
    return with_trip_group(trips).select(*GROUP_KEY).distinct()
