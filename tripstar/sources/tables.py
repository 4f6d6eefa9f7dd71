"""The project tables, one Parquet file or folder per table under a folder.

Raw rows and deliveries:
  trip_files(file_id, file_name, landed_at, declared_rows)
  trip_rows(file_id, region, origin_coord, destination_coord, datetime, datasource)
Existing dimensions:
  region_dim(region_id, region), datasource_dim(datasource_id, datasource),
  trip_group_dim(trip_group_id, origin_cell_lon, origin_cell_lat, dest_cell_lon,
                 dest_cell_lat, time_of_day)
Report parameters:
  area_polygons(polygon_id, area_name, vertices), report_requests(request_id,
  requested_at, regions, polygon_id)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.conform import conform_trips, raw_trip_rows


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_rows under the fixed raw schema."""
    return raw_trip_rows(read_table(spark, tables_dir, "trip_rows"))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, typed trips of trip_rows."""
    return conform_trips(raw_rows(spark, tables_dir))
