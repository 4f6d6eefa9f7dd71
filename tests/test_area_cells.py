"""Trips are matched to saved areas through grid cells. Whatever the cells say must
agree with the exact test of each trip against each area."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripstar.functions.polygon import strictly_inside
from tripstar.operators.areas import area_cells, prepared_areas, trips_in_areas

AREAS = {
    1: [(-0.53, -0.41), (1.02, -0.37), (0.9, 1.13), (-0.35, 0.84)],
    2: [(0.1, 0.1), (0.8, 0.1), (0.8, 0.8), (0.1, 0.8)],  # its edges are cell bounds
    3: [(-0.5, -0.5), (1.0, 1.0), (1.0, -0.5), (-0.5, 1.0)],  # crosses itself
    4: [(-0.6, -0.6), (1.1, -0.6), (1.1, 1.1), (0.25, -0.45), (-0.6, 1.1), (-0.6, -0.6)],  # concave, first vertex repeated
    5: [(0.41, 0.42), (0.43, 0.42), (0.42, 0.44)],  # within one cell
}


def test_cells_change_no_result(spark):
    chosen = random.Random(3)
    points = [(round(chosen.uniform(-0.7, 1.2), 4), round(chosen.uniform(-0.7, 1.2), 4)) for _ in range(3000)]
    points += [(x / 10, y / 10) for x in range(-6, 12) for y in range(-6, 12)]
    trips = spark.createDataFrame(
        [(i, str(x), str(y)) for i, (x, y) in enumerate(points)], "trip long, lon string, lat string"
    ).select("trip", F.col("lon").cast("decimal(18,15)").alias("origin_lon"), F.col("lat").cast("decimal(18,15)").alias("origin_lat"))
    areas = spark.createDataFrame(list(AREAS.items()), "polygon_id long, vertices array<struct<lon double, lat double>>")
    found = {(row.polygon_id, row.trip) for row in trips_in_areas(trips, areas).collect()}
    exact = {
        (area, row.trip)
        for area, vertices in AREAS.items()
        for row in trips.where(strictly_inside(F.col("origin_lon"), F.col("origin_lat"), vertices)).collect()
    }
    assert found == exact
    cells = area_cells(prepared_areas(areas)).groupBy("polygon_id").agg(F.count_if("is_inner").alias("inner"), F.count("*").alias("all"))
    counts = {row.polygon_id: (row["inner"], row["all"]) for row in cells.collect()}
    assert counts[1][0] > 80 and counts[2][0] >= 25 and counts[5] == (0, 1)
    assert counts[3][1] < 16 * 16  # cells of the envelope that lie outside are left out
