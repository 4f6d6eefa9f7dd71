"""Grouped counts over validated trips.

Every aggregate here is a hash aggregation with a partial (map-side) step, so
a hot region or datasource only costs one partial row per input partition
before the shuffle. Where two distinct counts are needed, the trips are first
reduced to one row per combination, so the distinct step runs over the
reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripstar.functions.grid import GROUP_KEY
from tripstar.operators.features import with_time_of_day, with_trip_group, with_trip_week


def n_rows():
    """count(*) as a bigint."""
    return F.count(F.lit(1))


def region_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per exact region name: region, qty_trips."""
    return trips.groupBy("region").agg(n_rows().alias("qty_trips"))


def datasource_last_seen(trips: DataFrame) -> DataFrame:
    """Latest trip time of each datasource: datasource, last_seen."""
    return trips.groupBy("datasource").agg(F.max("trip_ts").alias("last_seen"))


def datasource_first_last_seen(trips: DataFrame) -> DataFrame:
    return trips.groupBy("datasource").agg(
        F.min("trip_ts").alias("first_seen"),
        F.max("trip_ts").alias("last_seen"),
        n_rows().alias("qty_trips"),
    )


def datasource_region_presence(trips: DataFrame) -> DataFrame:
    """One row per datasource and region it has trips in, with the count."""
    return trips.groupBy("datasource", "region").agg(n_rows().alias("qty_trips"))


def regions_for_datasource(trips: DataFrame, name: str) -> DataFrame:
    """Distinct regions, as spelled, where the datasource has trips."""
    return trips.where(F.col("datasource") == F.lit(name)).select("region").distinct()


def daily_trips_by_region(trips: DataFrame) -> DataFrame:
    return trips.groupBy("region", F.to_date("trip_ts").alias("trip_date")).agg(n_rows().alias("qty_trips"))


def region_time_of_day_mix(trips: DataFrame) -> DataFrame:
    """Each region's trips by time of day with the share of the region's total.
    The window runs over at most four rows per region."""
    counts = with_time_of_day(trips).groupBy("region", "time_of_day").agg(n_rows().alias("qty_trips"))
    total = F.sum("qty_trips").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("qty_trips") / total)


def trip_group_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per trip group, with how many regions and datasources it spans."""
    combos = (
        with_trip_group(trips)
        .groupBy(*GROUP_KEY, "region", "datasource")
        .agg(n_rows().alias("n"))
    )
    return combos.groupBy(*GROUP_KEY).agg(
        F.sum("n").alias("qty_trips"),
        F.count_distinct("region").alias("n_regions"),
        F.count_distinct("datasource").alias("n_datasources"),
    )


def origin_cells_by_datasource(trips: DataFrame) -> DataFrame:
    """Distinct origin cells and trips per datasource."""
    per_cell = (
        with_trip_group(trips)
        .groupBy("datasource", "origin_cell_lon", "origin_cell_lat")
        .agg(n_rows().alias("n"))
    )
    return per_cell.groupBy("datasource").agg(
        n_rows().alias("n_origin_cells"), F.sum("n").alias("qty_trips")
    )


def weekly_cell_flows(trips: DataFrame) -> DataFrame:
    """Origin-destination cell matrix per ISO week."""
    cells = with_trip_week(with_trip_group(trips))
    return cells.groupBy(
        "week_start", "trip_week", "origin_cell_lon", "origin_cell_lat", "dest_cell_lon", "dest_cell_lat"
    ).agg(n_rows().alias("qty_trips"))


def trip_group_weekly_trend(trips: DataFrame) -> DataFrame:
    """Trips per trip group and ISO week, with the same group's count in the
    calendar week before (0 when it had none) and the change. The previous
    week is found by an equi-join on (group, Monday - 7 days), not by a
    window, so a group's weeks never have to meet in one task."""
    weekly = (
        with_trip_week(with_trip_group(trips))
        .groupBy(*GROUP_KEY, "week_start", "trip_week")
        .agg(n_rows().alias("qty_trips"))
    )
    before = weekly.select(
        *GROUP_KEY, F.date_add("week_start", 7).alias("week_start"), F.col("qty_trips").alias("prev_qty_trips")
    )
    return (
        weekly.join(before, [*GROUP_KEY, "week_start"], "left")
        .fillna(0, ["prev_qty_trips"])
        .withColumn("change", F.col("qty_trips") - F.col("prev_qty_trips"))
        .select(*GROUP_KEY, "week_start", "trip_week", "qty_trips", "prev_qty_trips", "change")
    )
