"""Corrected, withdrawn and repaired deliveries and merged regions, on small
warehouses built here. The rows are made up for these tests."""

from __future__ import annotations

import os
import uuid

import pytest

from tripstar.plans import trip_queries, warehouse_jobs
from tripstar.warehouse.ingest import ingest
from tripstar.warehouse.layout import Warehouse
from tripstar.warehouse.load import fact_view, load

RAW = "file_id bigint, region string, origin_coord string, destination_coord string, datetime string, datasource string"
A, B, TIME = "POINT (10.74 59.91)", "POINT (10.81 59.94)", "2024-01-01 06:59:59"


@pytest.fixture
def wh(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}")).create()


def deliver(wh, *rows, run=True):
    raw = wh.spark.createDataFrame(rows, RAW)
    ingest(wh, raw, raw.select("file_id").distinct())
    if run:
        load(wh)


def facts(wh):
    return sorted((r.batch_id, r.region, r.datasource, str(r.trip_ts)) for r in fact_view(wh).collect())


REPAIRABLE = [
    (1, "Oslo", "point(10,74 59,91)", B, "2024-01-01T06:59:59.25", "app"),
    (1, "Oslo", "point(10,74 59,91)", B, "2024-01-01T06:59:59.25", "app"),
    (1, "Tromsø", A, "POINT(10.81 59.94)", "01/02/2024 08:30", "kiosk"),
]
HOPELESS = [(1, "Oslo", "POINT EMPTY", B, "2024-01-01T06:59:59", "app"), (2, "", A, B, TIME, "app"), (2, "Oslo", A, B, "2024-02-30 10:00:00", None)]


def test_merge_on_tables(spark, sf_small):
    rows = warehouse_jobs.merge_region_spellings(spark, sf_small).collect()
    assert sum(r.qty_trips for r in rows) == trip_queries.conform_trip_rows(spark, sf_small).count()
    assert len({r.region for r in rows}) == len({r.region_id for r in rows}) == len(rows)


def test_step_times(spark, sf_small):
    steps = {r.step: r for r in warehouse_jobs.load_step_times(spark, sf_small).collect()}
    assert steps.keys() == {"ingested", "new_regions", "new_datasources", "new_trip_groups", "facts"}
    assert all(r.started_at <= r.ended_at for r in steps.values())
    dimensions = [r for step, r in steps.items() if step.startswith("new_")]
    assert all(steps["ingested"].ended_at <= r.started_at and r.ended_at <= steps["facts"].started_at for r in dimensions)
    assert steps["facts"].row_count == trip_queries.conform_trip_rows(spark, sf_small).count()


def test_profile_equals_plain_counts(spark, sf_small):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in warehouse_jobs.profile_warehouse_tables(spark, sf_small).collect()}
    trips = trip_queries.conform_trip_rows(spark, sf_small)
    n = trips.count()
    assert found["fact_trips", "trip_id"] == ("bigint", n, 0, n)
    assert found["fact_trips", "origin_lon"] == ("decimal(18,15)", n, 0, trips.select("origin_lon").distinct().count())
    assert found["fact_trips", "trip_ts"] == ("timestamp_ntz", n, 0, trips.select("trip_ts").distinct().count())
    assert found["staging_trips", "trip_ts"] == ("timestamp_ntz", 0, 0, 0)
    assert len(found) == 2 + 2 + 6 + 10 + 6
