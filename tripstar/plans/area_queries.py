"""Jobs over saved report areas and saved report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import areas as area_ops
from tripstar.plans.reference_sql import with_trips
from tripstar.sources.tables import read_table, trips as load_trips


def area_polygon_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_ops.area_polygon_check(read_table(spark, tables_dir, "area_polygons"))


AREA_POLYGON_CHECK_SQL = """
SELECT polygon_id, area_name, CAST(len(vertices) AS INTEGER) AS vertex_count,
       coalesce(vertices IS NOT NULL AND len(vertices) >= 3
                AND NOT list_bool_or(list_transform(vertices, lambda v: v IS NULL OR v.lon IS NULL OR v.lat IS NULL)),
                false) AS usable
FROM area_polygons
"""


def weekly_trips_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_ops.weekly_trips_per_area(load_trips(spark, tables_dir), read_table(spark, tables_dir, "area_polygons"))


# Trips whose origin is strictly inside each usable stored area (even-odd rule,
# edges outside), computed on coordinates scaled to 128-bit integers.
_AREA_TRIPS_SQL = """
, areas AS (
  SELECT polygon_id, area_name, vertices FROM area_polygons
  WHERE vertices IS NOT NULL AND len(vertices) >= 3
    AND NOT list_bool_or(list_transform(vertices, lambda v: v IS NULL OR v.lon IS NULL OR v.lat IS NULL))
), numbered AS (
  SELECT polygon_id, vertices, unnest(range(1, len(vertices) + 1)) AS i FROM areas
), edges AS (
  SELECT polygon_id,
    CAST(CAST(vertices[i].lon AS DECIMAL(18,15)) * 1000000000000000 AS HUGEINT) AS axs,
    CAST(CAST(vertices[i].lat AS DECIMAL(18,15)) * 1000000000000000 AS HUGEINT) AS ays,
    CAST(CAST(vertices[i % len(vertices) + 1].lon AS DECIMAL(18,15)) * 1000000000000000 AS HUGEINT) AS bxs,
    CAST(CAST(vertices[i % len(vertices) + 1].lat AS DECIMAL(18,15)) * 1000000000000000 AS HUGEINT) AS bys
  FROM numbered
), boxes AS (
  SELECT polygon_id, min(least(axs, bxs)) AS minx, max(greatest(axs, bxs)) AS maxx,
         min(least(ays, bys)) AS miny, max(greatest(ays, bys)) AS maxy
  FROM edges GROUP BY polygon_id
), scaled AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, t.*,
         CAST(origin_lon * 1000000000000000 AS HUGEINT) AS pxs, CAST(origin_lat * 1000000000000000 AS HUGEINT) AS pys
  FROM grouped_trips t
), candidates AS (
  SELECT s.rid, b.polygon_id, s.pxs, s.pys FROM scaled s
  JOIN boxes b ON s.pxs BETWEEN b.minx AND b.maxx AND s.pys BETWEEN b.miny AND b.maxy
), tests AS (
  SELECT c.rid, c.polygon_id, e.axs, e.ays, e.bxs, e.bys, c.pxs, c.pys,
         (e.bxs - e.axs) * (c.pys - e.ays) - (e.bys - e.ays) * (c.pxs - e.axs) AS cross_v
  FROM candidates c JOIN edges e USING (polygon_id)
), tally AS (
  SELECT rid, polygon_id,
    sum(CASE WHEN (ays <= pys AND pys < bys AND cross_v > 0) OR (bys <= pys AND pys < ays AND cross_v < 0)
             THEN 1 ELSE 0 END) % 2 = 1 AS odd,
    bool_or(cross_v = 0 AND pxs BETWEEN least(axs, bxs) AND greatest(axs, bxs)
                        AND pys BETWEEN least(ays, bys) AND greatest(ays, bys)) AS on_edge
  FROM tests GROUP BY rid, polygon_id
), area_trips AS (
  SELECT v.polygon_id, s.* EXCLUDE (rid, pxs, pys) FROM tally v JOIN scaled s USING (rid)
  WHERE v.odd AND NOT v.on_edge
), area_weekly AS (
  SELECT polygon_id, trip_week, week_start, week_end, count(*) AS qty_trips, round(count(*) / 7, 2) AS avg_trips
  FROM area_trips GROUP BY ALL
)
"""

WEEKLY_TRIPS_PER_AREA_SQL = with_trips(_AREA_TRIPS_SQL + "SELECT * FROM area_weekly")


def area_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_ops.area_trip_totals(load_trips(spark, tables_dir), read_table(spark, tables_dir, "area_polygons"))


AREA_TRIP_TOTALS_SQL = with_trips(
    _AREA_TRIPS_SQL
    + """SELECT a.polygon_id, a.area_name, count(t.polygon_id) AS qty_trips,
                min(t.trip_ts) AS first_trip_ts, max(t.trip_ts) AS last_trip_ts
         FROM areas a LEFT JOIN area_trips t USING (polygon_id) GROUP BY a.polygon_id, a.area_name"""
)


def area_region_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_ops.area_region_breakdown(load_trips(spark, tables_dir), read_table(spark, tables_dir, "area_polygons"))


AREA_REGION_BREAKDOWN_SQL = with_trips(
    _AREA_TRIPS_SQL + "SELECT polygon_id, region, count(*) AS qty_trips FROM area_trips GROUP BY ALL"
)


def report_request_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_ops.report_request_regions(read_table(spark, tables_dir, "report_requests"))


# Kept items of each request's region text, numbered from 1.
_REQUEST_ITEMS_SQL = """
, item_lists AS (
  SELECT request_id,
         list_filter(list_transform(string_split(regions, ','), lambda s: trim(s, ' ' || chr(9))), lambda s: s <> '')
           AS items
  FROM report_requests WHERE regions IS NOT NULL
), items AS (
  SELECT request_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS region_name
  FROM item_lists
)
"""

REPORT_REQUEST_REGIONS_SQL = with_trips(
    _REQUEST_ITEMS_SQL
    + "SELECT request_id, position, region_name, position = 1 AND region_name = 'all' AS selects_all FROM items"
)


def run_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_ops.run_report_requests(
        load_trips(spark, tables_dir),
        read_table(spark, tables_dir, "area_polygons"),
        read_table(spark, tables_dir, "report_requests"),
    )


RUN_REPORT_REQUESTS_SQL = with_trips(
    _AREA_TRIPS_SQL
    + _REQUEST_ITEMS_SQL
    + """, all_requests AS (SELECT DISTINCT request_id FROM items WHERE position = 1 AND region_name = 'all'),
         named AS (SELECT DISTINCT request_id, region_name FROM items
                   WHERE request_id NOT IN (SELECT request_id FROM all_requests)),
         weekly AS (SELECT region, trip_week, week_start, week_end, count(*) AS qty_trips,
                           round(count(*) / 7, 2) AS avg_trips FROM grouped_trips GROUP BY ALL)
       SELECT n.request_id, 'region' AS report_kind, w.region, w.trip_week, w.week_start, w.week_end,
              w.qty_trips, w.avg_trips
       FROM named n JOIN weekly w ON w.region = n.region_name
       UNION ALL
       SELECT a.request_id, 'region', w.region, w.trip_week, w.week_start, w.week_end, w.qty_trips, w.avg_trips
       FROM all_requests a CROSS JOIN weekly w
       UNION ALL
       SELECT r.request_id, 'polygon', NULL, aw.trip_week, aw.week_start, aw.week_end, aw.qty_trips, aw.avg_trips
       FROM report_requests r JOIN area_weekly aw ON aw.polygon_id = r.polygon_id
       WHERE r.regions IS NULL"""
)
