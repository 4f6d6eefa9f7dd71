"""Jobs over validated trips: counts, rankings, weekly reports and groups.

Every job reads ``trip_rows`` (and other tables where named), validates it
with ``conform_trips`` and runs one lazy plan. Parameters take their
documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.names import RegionsParam
from tripstar.operators import aggregates, estimates, rankings, reports
from tripstar.operators.conform import TRIP_COLUMNS
from tripstar.operators.features import trip_groups, with_time_of_day, with_trip_group, with_trip_week
from tripstar.operators.filters import DEFAULT_POLYGON, datasource_filter, polygon_filter, region_filter
from tripstar.plans.reference_sql import with_trips
from tripstar.sources.tables import raw_rows, read_table, trips as load_trips
from tripstar.functions.wkt import point_coordinates

DEFAULT_DATASOURCE = "cheap_mobile"


# --- validation and per-trip columns -------------------------------------------------


def conform_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of trip_rows, typed."""
    return load_trips(spark, tables_dir)


CONFORM_TRIP_ROWS_SQL = with_trips("SELECT * FROM trips")


def parse_trip_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four decimal coordinates per raw row, each point parsed on its own."""
    raw = raw_rows(spark, tables_dir)
    o_lon, o_lat = point_coordinates(F.col("origin_coord"))
    d_lon, d_lat = point_coordinates(F.col("destination_coord"))
    return raw.select(
        "file_id", "origin_coord", "destination_coord",
        o_lon.alias("origin_lon"), o_lat.alias("origin_lat"), d_lon.alias("dest_lon"), d_lat.alias("dest_lat"),
    )


PARSE_TRIP_POINTS_SQL = with_trips(
    """SELECT file_id, origin_coord, destination_coord,
         CASE WHEN o_lat IS NOT NULL THEN o_lon END AS origin_lon,
         CASE WHEN o_lon IS NOT NULL THEN o_lat END AS origin_lat,
         CASE WHEN d_lat IS NOT NULL THEN d_lon END AS dest_lon,
         CASE WHEN d_lon IS NOT NULL THEN d_lat END AS dest_lat
       FROM parsed"""
)


def snap_trip_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = with_trip_group(load_trips(spark, tables_dir))
    return cells.select(
        "origin_lon", "origin_lat", "dest_lon", "dest_lat",
        "origin_cell_lon", "origin_cell_lat", "dest_cell_lon", "dest_cell_lat",
    )


SNAP_TRIP_CELLS_SQL = with_trips(
    """SELECT origin_lon, origin_lat, dest_lon, dest_lat,
              origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat FROM grouped_trips"""
)


def label_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_time_of_day(load_trips(spark, tables_dir)).select("trip_ts", "time_of_day")


LABEL_TIME_OF_DAY_SQL = with_trips("SELECT trip_ts, time_of_day FROM grouped_trips")


def trip_week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_trip_week(load_trips(spark, tables_dir)).select("trip_ts", *reports.WEEK)


TRIP_WEEK_CALENDAR_SQL = with_trips("SELECT trip_ts, trip_week, week_start, week_end FROM grouped_trips")


# --- filters --------------------------------------------------------------------------


def filter_trips_by_region(spark: SparkSession, tables_dir: str, regions: RegionsParam = "all") -> DataFrame:
    return region_filter(load_trips(spark, tables_dir), regions)


FILTER_TRIPS_BY_REGION_SQL = CONFORM_TRIP_ROWS_SQL


def trips_starting_in_polygon(spark: SparkSession, tables_dir: str, vertices=DEFAULT_POLYGON) -> DataFrame:
    return polygon_filter(load_trips(spark, tables_dir), vertices)


# Default polygon (14,50), (14,51), (15,51), (15,50) as scaled-integer edges; inside by even-odd, edges out.
_DEFAULT_POLYGON_EDGES_SQL = """
, poly(i, x1, y1, x2, y2) AS (
  VALUES (0, 14, 50, 14, 51), (1, 14, 51, 15, 51), (2, 15, 51, 15, 50), (3, 15, 50, 14, 50)
), edges AS (
  SELECT i, CAST(x1 AS HUGEINT) * 1000000000000000 AS axs, CAST(y1 AS HUGEINT) * 1000000000000000 AS ays,
         CAST(x2 AS HUGEINT) * 1000000000000000 AS bxs, CAST(y2 AS HUGEINT) * 1000000000000000 AS bys
  FROM poly
), scaled AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, t.*,
         CAST(origin_lon * 1000000000000000 AS HUGEINT) AS pxs, CAST(origin_lat * 1000000000000000 AS HUGEINT) AS pys
  FROM trips t
), tests AS (
  SELECT s.rid,
    (bxs - axs) * (pys - ays) - (bys - ays) * (pxs - axs) AS cross_v, axs, ays, bxs, bys, pxs, pys
  FROM scaled s, edges
), tally AS (
  SELECT rid,
    sum(CASE WHEN (ays <= pys AND pys < bys AND cross_v > 0) OR (bys <= pys AND pys < ays AND cross_v < 0)
             THEN 1 ELSE 0 END) % 2 = 1 AS odd,
    bool_or(cross_v = 0 AND pxs BETWEEN least(axs, bxs) AND greatest(axs, bxs)
                        AND pys BETWEEN least(ays, bys) AND greatest(ays, bys)) AS on_edge
  FROM tests GROUP BY rid
), inside AS (
  SELECT s.* EXCLUDE (rid, pxs, pys) FROM scaled s JOIN tally v USING (rid) WHERE v.odd AND NOT v.on_edge
)
"""

TRIPS_STARTING_IN_POLYGON_SQL = with_trips(_DEFAULT_POLYGON_EDGES_SQL + "SELECT * FROM inside")


def trips_from_datasource(spark: SparkSession, tables_dir: str, name: str = DEFAULT_DATASOURCE) -> DataFrame:
    return datasource_filter(load_trips(spark, tables_dir), name)


TRIPS_FROM_DATASOURCE_SQL = with_trips("SELECT * FROM trips WHERE datasource = 'cheap_mobile'")


def trips_in_top_regions(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return rankings.trips_in_top_regions(load_trips(spark, tables_dir), k).select(*TRIP_COLUMNS)


TRIPS_IN_TOP_REGIONS_SQL = with_trips(
    """, top AS (SELECT region FROM trips GROUP BY region ORDER BY count(*) DESC, region LIMIT 2)
       SELECT * FROM trips WHERE region IN (SELECT region FROM top)"""
)


# --- counts and rankings --------------------------------------------------------------


def region_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.region_trip_counts(load_trips(spark, tables_dir))


REGION_TRIP_COUNTS_SQL = with_trips("SELECT region, count(*) AS qty_trips FROM trips GROUP BY region")


def datasource_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.datasource_last_seen(load_trips(spark, tables_dir))


DATASOURCE_LAST_SEEN_SQL = with_trips("SELECT datasource, max(trip_ts) AS last_seen FROM trips GROUP BY datasource")


def datasource_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.datasource_first_last_seen(load_trips(spark, tables_dir))


DATASOURCE_FIRST_LAST_SEEN_SQL = with_trips(
    """SELECT datasource, min(trip_ts) AS first_seen, max(trip_ts) AS last_seen, count(*) AS qty_trips
       FROM trips GROUP BY datasource"""
)


def datasource_region_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.datasource_region_presence(load_trips(spark, tables_dir))


DATASOURCE_REGION_PRESENCE_SQL = with_trips(
    "SELECT datasource, region, count(*) AS qty_trips FROM trips GROUP BY datasource, region"
)


def regions_for_datasource(spark: SparkSession, tables_dir: str, name: str = DEFAULT_DATASOURCE) -> DataFrame:
    return aggregates.regions_for_datasource(load_trips(spark, tables_dir), name)


REGIONS_FOR_DATASOURCE_SQL = with_trips("SELECT DISTINCT region FROM trips WHERE datasource = 'cheap_mobile'")


def top_regions(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return rankings.top_regions(load_trips(spark, tables_dir), k)


TOP_REGIONS_SQL = with_trips(
    """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region,
              count(*) AS qty_trips
       FROM trips GROUP BY region ORDER BY rank LIMIT 2"""
)


def latest_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.latest_datasource(load_trips(spark, tables_dir))


LATEST_DATASOURCE_SQL = with_trips(
    "SELECT datasource FROM trips GROUP BY datasource ORDER BY max(trip_ts) DESC, datasource LIMIT 1"
)


def latest_datasource_in_top_regions(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return rankings.latest_datasource_in_top_regions(load_trips(spark, tables_dir), k)


LATEST_DATASOURCE_IN_TOP_REGIONS_SQL = with_trips(
    """, top AS (SELECT region FROM trips GROUP BY region ORDER BY count(*) DESC, region LIMIT 2)
       SELECT datasource FROM trips WHERE region IN (SELECT region FROM top)
       GROUP BY datasource ORDER BY max(trip_ts) DESC, datasource LIMIT 1"""
)


def latest_datasource_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.latest_datasource_per_region(load_trips(spark, tables_dir))


LATEST_DATASOURCE_PER_REGION_SQL = with_trips(
    """SELECT region, max(trip_ts) AS last_trip_ts, arg_min(datasource, (-epoch_us(trip_ts), datasource)) AS datasource
       FROM trips GROUP BY region"""
)


def top_corridors_per_region(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return rankings.top_corridors_per_region(load_trips(spark, tables_dir), k)


TOP_CORRIDORS_PER_REGION_SQL = with_trips(
    """, counts AS (
         SELECT region, origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day,
                count(*) AS qty_trips
         FROM grouped_trips GROUP BY ALL),
       ranked AS (
         SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY qty_trips DESC, origin_cell_lon,
                origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day) AS INTEGER) AS rank FROM counts)
       SELECT region, rank, origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day, qty_trips
       FROM ranked WHERE rank <= 5"""
)


# --- trip groups ----------------------------------------------------------------------


def distinct_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_groups(load_trips(spark, tables_dir))


DISTINCT_TRIP_GROUPS_SQL = with_trips(
    """SELECT DISTINCT origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day
       FROM grouped_trips"""
)


def trip_group_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.trip_group_trip_counts(load_trips(spark, tables_dir))


TRIP_GROUP_TRIP_COUNTS_SQL = with_trips(
    """SELECT origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day,
              count(*) AS qty_trips, count(DISTINCT region) AS n_regions, count(DISTINCT datasource) AS n_datasources
       FROM grouped_trips GROUP BY ALL"""
)


def origin_cells_by_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.origin_cells_by_datasource(load_trips(spark, tables_dir))


ORIGIN_CELLS_BY_DATASOURCE_SQL = with_trips(
    """SELECT datasource, count(DISTINCT (origin_cell_lon, origin_cell_lat)) AS n_origin_cells, count(*) AS qty_trips
       FROM grouped_trips GROUP BY datasource"""
)


def weekly_cell_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.weekly_cell_flows(load_trips(spark, tables_dir))


WEEKLY_CELL_FLOWS_SQL = with_trips(
    """SELECT week_start, trip_week, origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat,
              count(*) AS qty_trips
       FROM grouped_trips GROUP BY ALL"""
)


def region_time_of_day_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.region_time_of_day_mix(load_trips(spark, tables_dir))


REGION_TIME_OF_DAY_MIX_SQL = with_trips(
    """SELECT region, time_of_day, count(*) AS qty_trips,
              count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
       FROM grouped_trips GROUP BY region, time_of_day"""
)


def daily_trips_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.daily_trips_by_region(load_trips(spark, tables_dir))


DAILY_TRIPS_BY_REGION_SQL = with_trips(
    "SELECT region, CAST(trip_ts AS DATE) AS trip_date, count(*) AS qty_trips FROM trips GROUP BY ALL"
)


def trip_group_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.trip_group_weekly_trend(load_trips(spark, tables_dir))


TRIP_GROUP_WEEKLY_TREND_SQL = with_trips(
    """, weekly AS (
         SELECT origin_cell_lon, origin_cell_lat, dest_cell_lon, dest_cell_lat, time_of_day, week_start, trip_week,
                count(*) AS qty_trips
         FROM grouped_trips GROUP BY ALL)
       SELECT w.origin_cell_lon, w.origin_cell_lat, w.dest_cell_lon, w.dest_cell_lat, w.time_of_day, w.week_start,
              w.trip_week, w.qty_trips, coalesce(p.qty_trips, 0) AS prev_qty_trips,
              w.qty_trips - coalesce(p.qty_trips, 0) AS change
       FROM weekly w LEFT JOIN weekly p
         ON p.origin_cell_lon = w.origin_cell_lon AND p.origin_cell_lat = w.origin_cell_lat
        AND p.dest_cell_lon = w.dest_cell_lon AND p.dest_cell_lat = w.dest_cell_lat
        AND p.time_of_day = w.time_of_day AND p.week_start = CAST(w.week_start - 7 AS DATE)"""
)


# --- weekly reports -------------------------------------------------------------------


def weekly_region_report(spark: SparkSession, tables_dir: str, regions: RegionsParam = "all") -> DataFrame:
    return reports.weekly_by_region(load_trips(spark, tables_dir), regions)


WEEKLY_REGION_REPORT_SQL = with_trips(
    """SELECT region, trip_week, week_start, week_end, count(*) AS qty_trips, round(count(*) / 7, 2) AS avg_trips
       FROM grouped_trips GROUP BY region, trip_week, week_start, week_end"""
)


def datasource_weekly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which datasources carry which regions, week by week."""
    return reports.datasource_share(load_trips(spark, tables_dir))


DATASOURCE_WEEKLY_SHARE_SQL = with_trips(
    """SELECT region, datasource, trip_week, week_start, week_end, count(*) AS qty_trips,
              CAST(sum(count(*)) OVER (PARTITION BY region, week_start) AS BIGINT) AS region_trips,
              count(*) / sum(count(*)) OVER (PARTITION BY region, week_start) AS share
       FROM grouped_trips GROUP BY region, datasource, trip_week, week_start, week_end"""
)


def weekly_report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far published weeks moved because of trips that landed later."""
    return reports.restatements(load_trips(spark, tables_dir), read_table(spark, tables_dir, "trip_files"))


WEEKLY_REPORT_RESTATEMENTS_SQL = with_trips(
    """, counted AS (
         SELECT region, trip_week, week_start, week_end,
                count(*) FILTER (WHERE landed_at < CAST(week_end + 1 AS TIMESTAMP)) AS first_qty_trips,
                count(*) AS qty_trips, max(landed_at) AS last_changed_at
         FROM grouped_trips LEFT JOIN trip_files USING (file_id) GROUP BY region, trip_week, week_start, week_end)
       SELECT region, trip_week, week_start, week_end, first_qty_trips, round(first_qty_trips / 7, 2) AS first_avg_trips,
              qty_trips, round(qty_trips / 7, 2) AS avg_trips, last_changed_at
       FROM counted"""
)


def weekly_polygon_report(spark: SparkSession, tables_dir: str, vertices=DEFAULT_POLYGON) -> DataFrame:
    return reports.weekly_in_polygon(load_trips(spark, tables_dir), vertices)


WEEKLY_POLYGON_REPORT_SQL = with_trips(
    _DEFAULT_POLYGON_EDGES_SQL
    + """, weeks AS (
           SELECT CAST(weekofyear(trip_ts) AS INTEGER) AS trip_week,
                  CAST(CAST(trip_ts AS DATE) - CAST(isodow(trip_ts) - 1 AS INTEGER) AS DATE) AS week_start
           FROM inside)
         SELECT trip_week, week_start, CAST(week_start + 6 AS DATE) AS week_end, count(*) AS qty_trips,
                round(count(*) / 7, 2) AS avg_trips
         FROM weeks GROUP BY ALL"""
)


def weekly_trips_by_region_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_by_region_datasource(load_trips(spark, tables_dir))


WEEKLY_TRIPS_BY_REGION_DATASOURCE_SQL = with_trips(
    """SELECT region, datasource, trip_week, week_start, week_end, count(*) AS qty_trips,
              round(count(*) / 7, 2) AS avg_trips
       FROM grouped_trips GROUP BY ALL"""
)


def report_week_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.week_legend(reports.weekly_by_region(load_trips(spark, tables_dir)))


REPORT_WEEK_LEGEND_SQL = with_trips(
    """, weeks AS (SELECT DISTINCT trip_week, week_start, week_end FROM grouped_trips)
       SELECT CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS position, trip_week, week_start, week_end
       FROM weeks"""
)


def busiest_week_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_week_per_region(reports.weekly_by_region(load_trips(spark, tables_dir)))


BUSIEST_WEEK_PER_REGION_SQL = with_trips(
    """, weekly AS (
         SELECT region, trip_week, week_start, week_end, count(*) AS qty_trips, round(count(*) / 7, 2) AS avg_trips
         FROM grouped_trips GROUP BY ALL)
       SELECT region, trip_week, week_start, week_end, qty_trips, avg_trips FROM weekly
       QUALIFY row_number() OVER (PARTITION BY region ORDER BY qty_trips DESC, week_start) = 1"""
)


def top_regions_by_week(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return reports.top_regions_by_week(reports.weekly_by_region(load_trips(spark, tables_dir)), k)


TOP_REGIONS_BY_WEEK_SQL = with_trips(
    """, weekly AS (SELECT region, trip_week, week_start, count(*) AS qty_trips FROM grouped_trips GROUP BY ALL),
       ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY qty_trips DESC, region)
                                 AS INTEGER) AS rank FROM weekly)
       SELECT week_start, trip_week, rank, region, qty_trips FROM ranked WHERE rank <= 3"""
)


# --- estimates ------------------------------------------------------------------------


def approx_distinct_trip_groups_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_trip_groups_by_region(load_trips(spark, tables_dir))


def approx_distinct_origin_cells_by_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_origin_cells_by_datasource(load_trips(spark, tables_dir))


def approx_daily_trip_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_daily_trip_percentiles(load_trips(spark, tables_dir))


def sampled_weekly_region_report(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    return estimates.sampled_weekly_region_report(load_trips(spark, tables_dir), fraction)

