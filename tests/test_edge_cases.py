"""Edge cases of the scalar rules on rows built here: cells, hours, ISO weeks,
polygons, validation and report parameters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tripstar.functions.polygon import PolygonError, strictly_inside
from tripstar.operators.conform import conform_trips, rejected_rows
from tripstar.operators.features import with_trip_group, with_trip_week
from tripstar.operators.rankings import latest_datasource, top_regions

RAW = "file_id bigint, region string, origin_coord string, destination_coord string, datetime string, datasource string"


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def one_trip(region="Oslo", origin="POINT (10.74 59.91)", dest="POINT (10.81 59.94)", ts="2024-01-01 06:59:59", ds="app"):
    return (1, region, origin, dest, ts, ds)


@pytest.mark.parametrize(
    "text,cell",
    [
        ("POINT (10.75 59.95)", (Decimal("10.8"), Decimal("60.0"))),
        ("POINT (-9.15 38.749999999999999)", (Decimal("-9.2"), Decimal("38.7"))),
        ("POINT (151.2093 -33.85)", (Decimal("151.2"), Decimal("-33.9"))),
        ("POINT (-0.04 0)", (Decimal("0.0"), Decimal("0.0"))),
        ("POINT (14.45 -14.45)", (Decimal("14.5"), Decimal("-14.5"))),
    ],
)
def test_cells_round_half_away_from_zero(spark, text, cell):
    trips = conform_trips(raw_rows(spark, [one_trip(origin=text)]))
    row = with_trip_group(trips).select("origin_cell_lon", "origin_cell_lat").first()
    assert (row[0], row[1]) == cell


def test_long_decimals_round_half_up_to_15_places(spark):
    trips = conform_trips(raw_rows(spark, [one_trip(origin="POINT (-6.2779081380000985 0.0000000000000005)")]))
    row = trips.select("origin_lon", "origin_lat").first()
    assert row[0] == Decimal("-6.277908138000099") and row[1] == Decimal("0.000000000000001")


@pytest.mark.parametrize(
    "ts,label",
    [
        ("2024-01-01 00:00:00", "DAWN"), ("2024-01-01 06:59:59", "DAWN"),
        ("2024-01-01 07:00:00", "MORNING"), ("2024-01-01 12:59:59", "MORNING"),
        ("2024-01-01 13:00:00", "AFTERNOON"), ("2024-01-01 18:59:59", "AFTERNOON"),
        ("2024-01-01 19:00:00", "NIGHT"), ("2024-01-01 23:59:59", "NIGHT"),
    ],
)
def test_time_of_day_bounds(spark, ts, label):
    trips = conform_trips(raw_rows(spark, [one_trip(ts=ts)]))
    assert with_trip_group(trips).select("time_of_day").first()[0] == label


@pytest.mark.parametrize(
    "ts,week,monday,sunday",
    [
        ("2024-01-07 23:59:59", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 7)),
        ("2024-01-08 00:00:00", 2, dt.date(2024, 1, 8), dt.date(2024, 1, 14)),
        ("2024-12-30 12:00:00", 1, dt.date(2024, 12, 30), dt.date(2025, 1, 5)),
        ("2021-01-03 12:00:00", 53, dt.date(2020, 12, 28), dt.date(2021, 1, 3)),
    ],
)
def test_iso_weeks(spark, ts, week, monday, sunday):
    trips = conform_trips(raw_rows(spark, [one_trip(ts=ts)]))
    row = with_trip_week(trips).select("trip_week", "week_start", "week_end").first()
    assert tuple(row) == (week, monday, sunday)


POLYGONS = {
    "square": ([(0, 0), (0, 4), (4, 4), (4, 0)], [(2, 2), (0.5, 0.5)], [(0, 2), (0, 0)], [(-1, 2)]),
    "diamond": ([(2, 0), (4, 2), (2, 4), (0, 2)], [(2, 2), (2, 0.5)], [(1, 1), (0, 2)], [(0.5, 0.5), (-1, 2)]),
    "concave": ([(0, 0), (2, 1), (4, 0), (2, 4)], [(2, 2), (1, 1)], [(2, 1), (0, 0)], [(2, 0.5), (0, 2)]),
    "bow tie": ([(0, 0), (2, 2), (2, 0), (0, 2)], [(0.5, 1), (1.5, 1)], [(1, 1)], [(1, 0.5), (1, 1.5)]),
}


def _points(spark, pts):
    rows = [(Decimal(str(x)), Decimal(str(y))) for x, y in pts]
    return spark.createDataFrame(rows, "px decimal(18,15), py decimal(18,15)")


@pytest.mark.parametrize("name", list(POLYGONS))
def test_polygon_inside_boundary_outside(spark, name):
    vertices, inside, boundary, outside = POLYGONS[name]
    variants = [vertices, vertices[::-1], vertices[1:] + vertices[:1], vertices + vertices[:1]]
    for verts in variants:
        df = _points(spark, inside + boundary + outside)
        got = [r[0] for r in df.select(strictly_inside(F.col("px"), F.col("py"), verts)).collect()]
        assert got == [True] * len(inside) + [False] * (len(boundary) + len(outside)), (name, verts)


def test_polygon_needs_three_vertices():
    with pytest.raises(PolygonError):
        strictly_inside(F.col("x"), F.col("y"), [(0, 0), (1, 1)])


REJECTS = [
    one_trip(region=None), one_trip(region=""), one_trip(origin=""), one_trip(dest=None), one_trip(ts=""),
    one_trip(ds=""), one_trip(region="x" * 51), one_trip(ts="2024-02-30 00:00:00"), one_trip(ts="2024"),
    one_trip(ts="2024-01-01T06:00:00"), one_trip(origin="POINT (181 0)"), one_trip(origin="POINT (0 91)"),
    one_trip(origin="POINT (1 2 3)"), one_trip(dest="POINT EMPTY"), one_trip(origin="POINT (1234 5)"),
    one_trip(origin="point (1 2)"), one_trip(origin="POINT(1 2)"), one_trip(dest="POINT (1,5 2)"),
]


def test_rejects_split_exactly(spark):
    good = [one_trip(), one_trip(region="x" * 50), one_trip(origin="POINT (180 -90)")]
    raw = raw_rows(spark, REJECTS + good + good[:1])
    kept, rejected = conform_trips(raw), rejected_rows(raw)
    assert kept.count() == len(good) + 1
    reasons = [r["reject_reason"] for r in rejected.collect()]
    assert len(reasons) == len(REJECTS) and all(reasons)


def test_ties_break_by_name(spark):
    rows = [one_trip(region="B"), one_trip(region="C"), one_trip(region="A"), one_trip(region="A")]
    ranked = top_regions(conform_trips(raw_rows(spark, rows)), 2).collect()
    assert [(r["rank"], r["region"], r["qty_trips"]) for r in ranked] == [(1, "A", 2), (2, "B", 1)]
    same_time = [one_trip(ds="zeta"), one_trip(ds="alpha"), one_trip(ds="mid", ts="2023-01-01 00:00:00")]
    assert latest_datasource(conform_trips(raw_rows(spark, same_time))).collect()[0][0] == "alpha"


def test_no_trips_gives_no_rows(spark):
    empty = conform_trips(raw_rows(spark, [one_trip(region=None)]))
    assert latest_datasource(empty).count() == 0
    assert top_regions(empty).count() == 0
