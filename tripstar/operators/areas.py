"""Saved report areas and saved report requests.

Areas are polygons stored one per row. Trips are matched to areas without a
cross join: every usable area is expanded into the grid cells (0.1 degree) that
hold a part of it, each trip gets the cell of its origin, and the two meet in an
equi-join on the cell. Trips in a cell that lies wholly inside the area are in;
only those in a cell at its border run the exact even-odd test. Spark's planner
broadcasts the area tables by their size; otherwise the joins shuffle on the cell
and adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.names import ALL_REGIONS, split_region_text
from tripstar.functions.polygon import (
    AREA_CELLS_PER_DEGREE,
    cell_index,
    cell_is_inside,
    edges_column,
    strictly_inside_edges,
    usable_vertices,
)
from tripstar.operators.aggregates import n_rows
from tripstar.operators.reports import WEEK, weekly_counts

DEC = "decimal(18,15)"


def area_polygon_check(areas: DataFrame) -> DataFrame:
    """polygon_id, area_name, vertex_count (null for a null list) and usable."""
    v = F.col("vertices")
    return areas.select(
        "polygon_id",
        "area_name",
        F.when(v.isNotNull(), F.size(v)).cast("int").alias("vertex_count"),
        F.coalesce(usable_vertices(v), F.lit(False)).alias("usable"),
    )


def prepared_areas(areas: DataFrame) -> DataFrame:
    """Usable areas with their edge array and decimal envelope."""
    v = F.col("vertices")
    lons = F.transform(v, lambda p: p["lon"].cast(DEC))
    lats = F.transform(v, lambda p: p["lat"].cast(DEC))
    return areas.where(usable_vertices(v)).select(
        "polygon_id",
        edges_column(v).alias("edges"),
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )


def area_cells(prepared: DataFrame, cells_per_degree: int = AREA_CELLS_PER_DEGREE) -> DataFrame:
    """One row per usable area and grid cell that holds a part of it, with
    ``is_inner``: the whole cell lies inside."""
    xs = F.sequence(cell_index(F.col("min_lon"), cells_per_degree), cell_index(F.col("max_lon"), cells_per_degree))
    ys = F.sequence(cell_index(F.col("min_lat"), cells_per_degree), cell_index(F.col("max_lat"), cells_per_degree))
    cells = prepared.select("polygon_id", "edges", F.explode(xs).alias("cell_x"), ys.alias("ys")).select(
        "polygon_id", "edges", "cell_x", F.explode("ys").alias("cell_y")
    )
    inside = cell_is_inside(F.col("cell_x"), F.col("cell_y"), F.col("edges"), cells_per_degree)
    placed = cells.select("polygon_id", "cell_x", "cell_y", inside.alias("inside"))
    return placed.where("inside IS NOT FALSE").select("polygon_id", "cell_x", "cell_y", F.expr("inside IS NOT NULL").alias("is_inner"))


def trips_in_areas(trips: DataFrame, areas: DataFrame, cells_per_degree: int = AREA_CELLS_PER_DEGREE) -> DataFrame:
    """One row per trip and usable area whose interior holds the trip's origin:
    the trip's columns plus ``polygon_id``. Areas overlap, so a trip may
    appear for several areas."""
    prepared = prepared_areas(areas)
    cells = area_cells(prepared, cells_per_degree)
    located = trips.withColumns(
        {
            "cell_x": cell_index(F.col("origin_lon"), cells_per_degree),
            "cell_y": cell_index(F.col("origin_lat"), cells_per_degree),
        }
    )
    px, py = F.col("origin_lon"), F.col("origin_lat")
    candidates = located.join(cells, ["cell_x", "cell_y"]).join(prepared, "polygon_id")
    inside = (
        px.between(F.col("min_lon"), F.col("max_lon"))
        & py.between(F.col("min_lat"), F.col("max_lat"))
        & strictly_inside_edges(px, py, F.col("edges"))
    )
    return candidates.where(F.col("is_inner") | inside).drop("cell_x", "cell_y", "is_inner", "edges", "min_lon", "max_lon", "min_lat", "max_lat")


def weekly_trips_per_area(trips: DataFrame, areas: DataFrame) -> DataFrame:
    return weekly_counts(trips_in_areas(trips, areas), ["polygon_id"]).select(
        "polygon_id", *WEEK, "qty_trips", "avg_trips"
    )


def area_trip_totals(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Every usable area with its trip count (0 when none) and first and last
    trip times (null when none)."""
    totals = trips_in_areas(trips, areas).groupBy("polygon_id").agg(
        n_rows().alias("qty_trips"), F.min("trip_ts").alias("first_trip_ts"), F.max("trip_ts").alias("last_trip_ts")
    )
    usable = areas.where(usable_vertices(F.col("vertices"))).select("polygon_id", "area_name")
    return usable.join(totals, "polygon_id", "left").select(
        "polygon_id",
        "area_name",
        F.coalesce(F.col("qty_trips"), F.lit(0).cast("bigint")).alias("qty_trips"),
        "first_trip_ts",
        "last_trip_ts",
    )


def area_region_breakdown(trips: DataFrame, areas: DataFrame) -> DataFrame:
    return trips_in_areas(trips, areas).groupBy("polygon_id", "region").agg(n_rows().alias("qty_trips"))


def report_request_regions(requests: DataFrame) -> DataFrame:
    """One row per kept item of each request's region text, numbered from 1."""
    items = requests.where(F.col("regions").isNotNull()).select(
        "request_id", F.posexplode(split_region_text(F.col("regions"))).alias("pos", "region_name")
    )
    return items.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "region_name",
        ((F.col("pos") == 0) & (F.col("region_name") == ALL_REGIONS)).alias("selects_all"),
    )


def run_report_requests(trips: DataFrame, areas: DataFrame, requests: DataFrame) -> DataFrame:
    """Every saved request's rows: a region report when the request has region
    text (even empty), else a polygon report for a usable saved area.

    Each report is computed once for all requests: the weekly region counts
    are keyed both by region and by an all-regions selector, so a request
    meets its rows in one equi-join."""
    weekly = weekly_counts(trips, ["region"])
    selected_by = F.array(
        F.struct(F.lit(False).alias("sel_all"), F.col("region").alias("sel_name")),
        F.struct(F.lit(True).alias("sel_all"), F.lit("").alias("sel_name")),
    )
    keyed = weekly.select("*", F.inline(selected_by))
    items = report_request_regions(requests)
    selects_all = items.where("selects_all").select("request_id").distinct()
    selectors = (
        items.join(selects_all, "request_id", "left_anti")
        .select("request_id", F.lit(False).alias("sel_all"), F.col("region_name").alias("sel_name"))
        .unionByName(selects_all.select("request_id", F.lit(True).alias("sel_all"), F.lit("").alias("sel_name")))
        .distinct()
    )
    region_rows = selectors.join(keyed, ["sel_all", "sel_name"]).select(
        "request_id", F.lit("region").alias("report_kind"), "region", *WEEK, "qty_trips", "avg_trips"
    )
    polygon_requests = requests.where(F.col("regions").isNull() & F.col("polygon_id").isNotNull()).select(
        "request_id", "polygon_id"
    )
    requested = areas.join(polygon_requests, "polygon_id", "left_semi")
    polygon_rows = polygon_requests.join(weekly_trips_per_area(trips, requested), "polygon_id").select(
        "request_id",
        F.lit("polygon").alias("report_kind"),
        F.lit(None).cast("string").alias("region"),
        *WEEK,
        "qty_trips",
        "avg_trips",
    )
    return region_rows.unionByName(polygon_rows)
