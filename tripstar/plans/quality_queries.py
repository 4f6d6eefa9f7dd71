"""Jobs that check deliveries and rows: reconciliation, failures, repeats,
resends, late rows, first appearances and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import quality
from tripstar.plans.reference_sql import with_trips
from tripstar.sources.tables import raw_rows, read_table, trips as load_trips


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_reconciliation(read_table(spark, tables_dir, "trip_files"), raw_rows(spark, tables_dir))


FILE_RECONCILIATION_SQL = with_trips(
    """, counts AS (SELECT file_id, count(*) AS rows_read, count(*) FILTER (WHERE is_valid) AS rows_valid
                    FROM checked GROUP BY file_id)
       SELECT f.file_id, f.file_name, f.landed_at, f.declared_rows,
              coalesce(c.rows_read, 0) AS rows_read, coalesce(c.rows_valid, 0) AS rows_valid,
              coalesce(c.rows_read, 0) - coalesce(c.rows_valid, 0) AS rows_rejected,
              f.declared_rows = coalesce(c.rows_read, 0) AS count_matches
       FROM trip_files f LEFT JOIN counts c USING (file_id)"""
)


def field_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.field_failure_counts(raw_rows(spark, tables_dir))


FIELD_FAILURE_COUNTS_SQL = with_trips(
    """, fails AS (
         SELECT file_id, 'region' AS field FROM checked WHERE region IS NULL OR region = '' OR length(region) > 50
         UNION ALL
         SELECT file_id, 'datasource' FROM checked
         WHERE datasource IS NULL OR datasource = '' OR length(datasource) > 50
         UNION ALL
         SELECT file_id, 'datetime' FROM checked WHERE trip_ts IS NULL
         UNION ALL
         SELECT file_id, 'origin_coord' FROM checked
         WHERE o_lon IS NULL OR o_lat IS NULL OR NOT (o_lon BETWEEN -180 AND 180 AND o_lat BETWEEN -90 AND 90)
         UNION ALL
         SELECT file_id, 'destination_coord' FROM checked
         WHERE d_lon IS NULL OR d_lat IS NULL OR NOT (d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90))
       SELECT file_id, field, count(*) AS failures FROM fails GROUP BY ALL"""
)


def repeated_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_trip_rows(load_trips(spark, tables_dir))


REPEATED_TRIP_ROWS_SQL = with_trips(
    """SELECT region, datasource, trip_ts, origin_lon, origin_lat, dest_lon, dest_lat,
              count(*) AS copies, count(DISTINCT file_id) AS n_files
       FROM trips GROUP BY ALL HAVING count(*) >= 2"""
)


def late_trip_rows(spark: SparkSession, tables_dir: str, late_hours: int = 48) -> DataFrame:
    return quality.late_trip_rows(read_table(spark, tables_dir, "trip_files"), load_trips(spark, tables_dir), late_hours)


LATE_TRIP_ROWS_SQL = with_trips(
    """SELECT t.file_id, f.landed_at, count(*) AS qty_trips,
              count(*) FILTER (WHERE t.trip_ts < f.landed_at - INTERVAL 48 HOUR) AS late_trips,
              count(*) FILTER (WHERE t.trip_ts > f.landed_at) AS future_trips,
              min(t.trip_ts) AS oldest_trip_ts
       FROM trips t JOIN trip_files f USING (file_id) GROUP BY t.file_id, f.landed_at"""
)


def region_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.region_first_seen(read_table(spark, tables_dir, "trip_files"), load_trips(spark, tables_dir))


REGION_FIRST_SEEN_SQL = with_trips(
    """SELECT t.region, arg_min(f.file_id, (f.landed_at, f.file_id)) AS first_file_id,
              min(f.landed_at) AS first_landed_at, min(t.trip_ts) AS first_trip_ts
       FROM trips t JOIN trip_files f USING (file_id) GROUP BY t.region"""
)


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resent_files(read_table(spark, tables_dir, "trip_files"), read_table(spark, tables_dir, "trip_rows"))


RESENT_FILES_SQL = """
WITH sig AS (
  SELECT f.file_id, f.landed_at, regexp_extract(f.file_name, '[^/]*$') AS base_name,
         (SELECT count(*) FROM trip_rows r WHERE r.file_id = f.file_id) AS row_count,
         (SELECT list(struct_pack(a := r.region, b := r.origin_coord, c := r.destination_coord, d := r.datetime,
                                  e := r.datasource)
                      ORDER BY r.region NULLS FIRST, r.origin_coord NULLS FIRST, r.destination_coord NULLS FIRST,
                               r.datetime NULLS FIRST, r.datasource NULLS FIRST)
          FROM trip_rows r WHERE r.file_id = f.file_id) AS row_list
  FROM trip_files f
)
SELECT s.file_id, s.base_name, arg_min(o.file_id, (o.landed_at, o.file_id)) AS original_file_id, s.row_count
FROM sig s JOIN sig o
  ON o.base_name = s.base_name
 AND (o.landed_at < s.landed_at OR (o.landed_at = s.landed_at AND o.file_id < s.file_id))
 AND o.row_count = s.row_count
 AND o.row_list IS NOT DISTINCT FROM s.row_list
GROUP BY s.file_id, s.base_name, s.row_count
"""


def region_name_folding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.region_name_folding(load_trips(spark, tables_dir), read_table(spark, tables_dir, "region_dim"))


def region_spelling_repair_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.region_spelling_repair_preview(
        load_trips(spark, tables_dir), read_table(spark, tables_dir, "region_dim")
    )
