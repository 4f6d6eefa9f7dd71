"""Deliveries that come again with other rows, and files that land in unusual ways.

The trips and file names are made up for these tests.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripstar.functions.validation import RAW_FIELDS
from tripstar.operators.conform import conform_trips
from tripstar.warehouse.ingest import ingest
from tripstar.warehouse.layout import Warehouse
from tripstar.warehouse.load import load

GOOD = ("Alpha", "POINT (1.5 2.5)", "POINT (3.5 4.5)", "2024-03-05 08:00:00", "app")
BAD = ("Alpha", "POINT EMPTY", "POINT (3.5 4.5)", "2024-03-05 08:00:00", "app")
SCHEMA = "file_id bigint, " + ", ".join(f"{name} string" for name in RAW_FIELDS)


@pytest.fixture
def warehouse(spark, scratch) -> Warehouse:
    return Warehouse(spark, os.path.join(scratch, f"warehouse-{uuid.uuid4().hex}")).create()


def deliver(wh: Warehouse, file_id: int, *rows: tuple) -> None:
    raw = wh.spark.createDataFrame([(file_id, *row) for row in rows], SCHEMA)
    ingest(wh, raw, wh.spark.createDataFrame([(file_id,)], "file_id bigint"))


def test_redelivery_replaces_rows_of_every_kind(warehouse):
    deliver(warehouse, 1, GOOD, BAD)
    deliver(warehouse, 2, GOOD)
    load(warehouse)
    assert warehouse.table("fact_trips").count() == 2
    deliver(warehouse, 1, GOOD)
    assert warehouse.table("rejected_trips").count() == 0
    deliver(warehouse, 1, BAD)
    load(warehouse, [1])
    assert [row.batch_id for row in warehouse.table("fact_trips").collect()] == [2]
    audit = {(row.batch_id, row.step): row.row_count for row in warehouse.audit().collect()}
    assert audit[1, "ingested"] == 1 and audit[1, "rejected"] == 1 and audit[1, "facts"] == 0


def test_clearing_keeps_other_batches_in_any_overwrite_mode(spark, warehouse):
    deliver(warehouse, 1, GOOD)
    deliver(warehouse, 2, GOOD)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        warehouse.clear_batches("staging_trips", [1])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [row.batch_id for row in warehouse.table("staging_trips").collect()] == [2]


def test_clearing_a_batch_does_not_list_the_others(spark, warehouse):
    raw = spark.createDataFrame([(i, *GOOD) for i in range(8)], SCHEMA)
    ingest(warehouse, raw, raw.select("file_id"))
    staged = warehouse.table("staging_trips").where("batch_id IN (0, 1, 2, 3, 4, 5, 6, 7)").persist()
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "0")  # each listing of folders is a job

    def jobs_to_clear(batches: list[int]) -> int:
        last = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        warehouse.clear_batches("staging_trips", batches)
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - last

    try:
        assert staged.count() == 8
        assert jobs_to_clear(list(range(8))) < 2 * 8  # one to write each, none to list
    finally:
        spark.conf.set(threshold, before)
        staged.unpersist()
    assert warehouse.table("staging_trips").isEmpty()


def test_range_is_checked_before_rounding(spark):
    row = (1, "Alpha", "POINT (-180.0000000000000001 2.5)", *GOOD[2:])
    assert conform_trips(spark.createDataFrame([row], SCHEMA)).count() == 0


def test_small_batches_share_files(spark, warehouse):
    raw = spark.createDataFrame([(i, *row) for i in range(40) for row in (GOOD, BAD)], SCHEMA).coalesce(1)
    ingest(warehouse, raw, raw.select("file_id"))
    for table in ("staging_trips", "rejected_trips"):
        assert len(warehouse.table(table).inputFiles()) < 10
    last = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    warehouse.clear_batches("staging_trips", list(range(39)))
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - last < 20
    assert [row.batch_id for row in warehouse.table("staging_trips").collect()] == [39]
    assert warehouse.table("rejected_trips").count() == 40


def test_loaded_batches_share_files_and_are_replaced_alone(spark, warehouse):
    raw = spark.createDataFrame([(i, *GOOD) for i in range(200)], SCHEMA).coalesce(1)
    ingest(warehouse, raw, raw.select("file_id"))
    load(warehouse)
    files = set(warehouse.table("fact_trips").inputFiles())
    assert len(files) < 50 and len(warehouse.table("weekly_counts").inputFiles()) < 10
    deliver(warehouse, 7, GOOD, GOOD)
    deliver(warehouse, 8, BAD)
    load(warehouse, [7, 8])
    assert len(files - set(warehouse.table("fact_trips").inputFiles())) <= 2
    for table, n in (("fact_trips", F.count("*")), ("weekly_counts", F.sum("qty_trips"))):
        loaded = {row.batch_id: row.n for row in warehouse.table(table).groupBy("batch_id").agg(n.alias("n")).collect()}
        assert loaded == {i: 1 for i in range(200) if i != 8} | {7: 2}
