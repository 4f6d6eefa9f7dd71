"""Jobs over the existing dimensions: unseen members, key lookups and new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import dimensions
from tripstar.plans.reference_sql import with_trips
from tripstar.sources.tables import read_table, trips as load_trips


def unseen_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.new_names(load_trips(spark, tables_dir), read_table(spark, tables_dir, "region_dim"), "region")


UNSEEN_REGIONS_SQL = with_trips(
    "SELECT DISTINCT region FROM trips t WHERE NOT EXISTS (SELECT 1 FROM region_dim d WHERE d.region = t.region)"
)


def unseen_datasources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.new_names(
        load_trips(spark, tables_dir), read_table(spark, tables_dir, "datasource_dim"), "datasource"
    )


UNSEEN_DATASOURCES_SQL = with_trips(
    """SELECT DISTINCT datasource FROM trips t
       WHERE NOT EXISTS (SELECT 1 FROM datasource_dim d WHERE d.datasource = t.datasource)"""
)


def unseen_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.new_trip_groups(load_trips(spark, tables_dir), read_table(spark, tables_dir, "trip_group_dim"))


_UNSEEN_GROUPS_SQL = """
, unseen AS (
  SELECT DISTINCT origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day FROM grouped_trips g
  WHERE NOT EXISTS (
    SELECT 1 FROM trip_group_dim d
    WHERE d.origin_cell_lon = g.origin_cell_lon AND d.origin_cell_lat = g.origin_cell_lat
      AND d.dest_cell_lon = g.dest_cell_lon AND d.dest_cell_lat = g.dest_cell_lat AND d.time_of_day = g.time_of_day)
)
"""

UNSEEN_TRIP_GROUPS_SQL = with_trips(_UNSEEN_GROUPS_SQL + "SELECT * FROM unseen")


def resolve_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = dimensions.resolve_dimension_keys(
        load_trips(spark, tables_dir),
        read_table(spark, tables_dir, "region_dim"),
        read_table(spark, tables_dir, "datasource_dim"),
    )
    return keyed.select(
        "region_id", "datasource_id", "trip_ts", "origin_lon", "origin_lat", "dest_lon", "dest_lat"
    )


RESOLVE_DIMENSION_KEYS_SQL = with_trips(
    """SELECT r.region_id, d.datasource_id, t.trip_ts, t.origin_lon, t.origin_lat, t.dest_lon, t.dest_lat
       FROM trips t JOIN region_dim r ON r.region = t.region JOIN datasource_dim d ON d.datasource = t.datasource"""
)


def resolve_trip_group_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = dimensions.resolve_trip_group_keys(
        load_trips(spark, tables_dir), read_table(spark, tables_dir, "trip_group_dim")
    )
    return keyed.select(
        "trip_group_id", "file_id", "region", "datasource", "trip_ts", "origin_lon", "origin_lat", "dest_lon", "dest_lat"
    )


RESOLVE_TRIP_GROUP_KEYS_SQL = with_trips(
    """SELECT d.trip_group_id, g.file_id, g.region, g.datasource, g.trip_ts,
              g.origin_lon, g.origin_lat, g.dest_lon, g.dest_lat
       FROM grouped_trips g JOIN trip_group_dim d
         ON d.origin_cell_lon = g.origin_cell_lon AND d.origin_cell_lat = g.origin_cell_lat
        AND d.dest_cell_lon = g.dest_cell_lon AND d.dest_cell_lat = g.dest_cell_lat AND d.time_of_day = g.time_of_day"""
)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.assign_group_keys(load_trips(spark, tables_dir), read_table(spark, tables_dir, "trip_group_dim"))


ASSIGN_SURROGATE_KEYS_SQL = with_trips(
    _UNSEEN_GROUPS_SQL
    + """SELECT (SELECT coalesce(max(trip_group_id), 0) FROM trip_group_dim)
              + row_number() OVER (ORDER BY origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat,
                                            time_of_day COLLATE "binary") AS trip_group_id,
              origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day
       FROM unseen"""
)

