"""Warehouse loads on a two-batch scenario built here: members and facts per
batch, stable keys, harmless replays, and recovery after a load that stopped
after any step."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripstar.operators.dimensions import keyed_rows
from tripstar.warehouse.ingest import ingest, valid_rows
from tripstar.warehouse.layout import Warehouse, seed_dimensions
from tripstar.warehouse.load import STEPS, fact_view, load, load_members, staged_trips

RAW = "file_id bigint, region string, origin_coord string, destination_coord string, datetime string, datasource string"

BATCH_1 = [
    (1, "Oslo", "POINT (10.74 59.91)", "POINT (10.81 59.94)", "2024-01-01 06:59:59", "app"),
    (1, "Oslo", "POINT (10.66 59.86)", "POINT (10.75 59.85)", "2024-01-07 00:00:00", "kiosk"),
    (1, "Oslo", "POINT (10.74 59.91)", "POINT (10.81 59.94)", "2024-01-08 07:00:00", "app"),
    (1, "Lisbon", "POINT (-9.1 38.7)", "POINT (-9.1512 38.7634)", "2024-01-20 19:00:00", "meter"),
    (1, "Lisbon", "POINT EMPTY", "POINT (-9.1512 38.7634)", "2024-01-20 19:00:00", "meter"),
]
BATCH_2 = [
    (2, "Sydney", "POINT (151.2093 -33.85)", "POINT (151.1 -33.9)", "2024-01-09 13:00:00", "kiosk"),
    (2, "Sydney", "POINT (151.2093 -33.85)", "POINT (151.1 -33.9)", "2024-01-09 13:00:00", "kiosk"),
    (2, "Oslo", "POINT (10.65 59.9)", "POINT (10.8 59.9)", "2024-01-08 12:59:59", "app"),
]
BATCH_3 = [(3, "Oslo", "POINT (10.65 59.9)", "POINT (10.8 59.9)", "2024-01-08 12:59:59", "app")]


@pytest.fixture
def wh(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}")).create()


def _ingest(spark, wh, rows, batch):
    ingest(wh, spark.createDataFrame(rows, RAW), spark.createDataFrame([(batch,)], "file_id bigint"))


def _audit(wh, batch):
    rows = wh.audit().where(F.col("batch_id") == batch).collect()
    return {r["step"]: r["row_count"] for r in rows}


def _snapshot(wh):
    facts = fact_view(wh).drop("trip_id")
    dims = {t: sorted(tuple(r) for r in wh.table(t).collect()) for t in ("dim_region", "dim_datasource", "dim_trip_group")}
    return sorted(tuple(r) for r in facts.collect()), dims


def test_two_batches(spark, wh):
    _ingest(spark, wh, BATCH_1, 1)
    load(wh, [1])
    assert _audit(wh, 1) == {"ingested": 5, "accepted": 4, "rejected": 1, "new_regions": 2, "new_datasources": 3,
                             "new_trip_groups": 3, "facts": 4}
    regions = {r["region"]: r["region_id"] for r in wh.table("dim_region").collect()}
    assert regions == {"Lisbon": 1, "Oslo": 2}
    _ingest(spark, wh, BATCH_2, 2)
    load(wh, [2])
    assert _audit(wh, 2) == {"ingested": 3, "accepted": 3, "rejected": 0, "new_regions": 1, "new_datasources": 0,
                             "new_trip_groups": 1, "facts": 3}
    regions = {r["region"]: r["region_id"] for r in wh.table("dim_region").collect()}
    assert regions == {"Lisbon": 1, "Oslo": 2, "Sydney": 3}
    facts = wh.table("fact_trips")
    assert facts.count() == 7 and facts.select("trip_id").distinct().count() == 7
    assert wh.table("staging_trips").count() == 0

    audit = _audit(wh, 2)
    before = _snapshot(wh), sorted(tuple(r) for r in wh.table("fact_trips").collect())
    _ingest(spark, wh, BATCH_2, 2)
    load(wh, [2])
    after = _snapshot(wh), sorted(tuple(r) for r in wh.table("fact_trips").collect())
    assert before == after
    assert _audit(wh, 2) == audit  # a replay keeps the members that the batch brought first


def test_existing_members_keep_their_keys(spark, wh):
    seed_dimensions(
        wh,
        spark.createDataFrame([(10, "Oslo"), (40, "Unused")], "region_id bigint, region string"),
        spark.createDataFrame([(7, "app")], "datasource_id bigint, datasource string"),
        spark.createDataFrame([], wh.table("dim_trip_group").schema),
    )
    _ingest(spark, wh, BATCH_1 + BATCH_2, 1)
    load(wh)
    regions = {r["region"]: r["region_id"] for r in wh.table("dim_region").collect()}
    assert regions["Oslo"] == 10 and regions["Unused"] == 40
    assert sorted(v for k, v in regions.items() if k not in ("Oslo", "Unused")) == [41, 42]
    assert {r["datasource"]: r["datasource_id"] for r in wh.table("dim_datasource").collect()}["app"] == 7


@pytest.mark.parametrize("stop_after", [s for s in STEPS if s != "clear"])
def test_resume_after_each_step_equals_clean_load(spark, scratch, stop_after):
    clean = Warehouse(spark, os.path.join(scratch, f"clean-{uuid.uuid4().hex}")).create()
    _ingest(spark, clean, BATCH_1, 1)
    _ingest(spark, clean, BATCH_2, 2)
    load(clean)

    resumed = Warehouse(spark, os.path.join(scratch, f"resumed-{uuid.uuid4().hex}")).create()
    _ingest(spark, resumed, BATCH_1, 1)
    _ingest(spark, resumed, BATCH_2, 2)
    load(resumed, stop_after=stop_after)
    _ingest(spark, resumed, BATCH_3, 3)  # staged after the stop: must survive the resumed load
    load(resumed, [1, 2])
    assert _snapshot(resumed) == _snapshot(clean)
    facts = resumed.table("fact_trips")
    assert facts.select("trip_id").distinct().count() == facts.count() == 7
    assert resumed.table("staging_trips").groupBy("batch_id").count().collect() == [(3, 1)]


def test_batches_loaded_separately_or_together_agree(spark, scratch):
    one = Warehouse(spark, os.path.join(scratch, f"one-{uuid.uuid4().hex}")).create()
    _ingest(spark, one, BATCH_1, 1)
    _ingest(spark, one, BATCH_2, 2)
    load(one)
    two = Warehouse(spark, os.path.join(scratch, f"two-{uuid.uuid4().hex}")).create()
    for rows, batch in ((BATCH_1, 1), (BATCH_2, 2)):
        _ingest(spark, two, rows, batch)
        load(two, [batch])
    key = ["region", "datasource", "trip_ts", "origin_lon", "origin_lat", "dest_lon", "dest_lat", "batch_id"]
    assert sorted(fact_view(one).select(*key).collect()) == sorted(fact_view(two).select(*key).collect())


def test_clear_keeps_definition_and_other_batches(spark, wh):
    _ingest(spark, wh, BATCH_1, 1)
    _ingest(spark, wh, BATCH_2, 2)
    wh.clear_batches("staging_trips", [1])
    wh.clear_batches("staging_trips", [1])
    counts = dict(wh.table("staging_trips").groupBy("batch_id").count().collect())
    assert counts == {2: 3}
    assert wh.table("staging_trips").columns == [
        "region", "origin_coord", "destination_coord", "trip_ts", "datasource", "batch_id"
    ]


def test_stored_definition_decides_the_columns(spark, wh):
    expected = [("region", "string"), ("origin_coord", "string"), ("destination_coord", "string"),
                ("trip_ts", "timestamp_ntz"), ("datasource", "string"), ("batch_id", "bigint")]
    stored = wh.definition("staging_trips").orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in stored] == expected
    spark.sql(f"ALTER TABLE {wh.name('staging_trips')} ADD COLUMNS (sender string)")
    reopened = Warehouse(spark, wh.root).create()
    assert "sender" in reopened.table("staging_trips").columns
    assert "sender" in [r.column_name for r in reopened.definition("staging_trips").collect()]


def test_other_readers_see_the_same_rows(spark, wh):
    _ingest(spark, wh, BATCH_1, 1)
    _ingest(spark, wh, BATCH_2, 2)
    wh.clear_batches("staging_trips", [1])
    assert spark.read.parquet(wh.path("staging_trips")).count() == 3


def test_folders_are_taken_over_by_a_new_catalogue(spark, wh):
    _ingest(spark, wh, BATCH_1, 1)
    load(wh)
    before = _snapshot(wh)
    spark.sql(f"DROP DATABASE {wh.database} CASCADE")
    assert _snapshot(Warehouse(spark, wh.root).create()) == before


def test_unreadable_table_is_an_error(spark, wh):
    os.makedirs(wh.path("dim_region"), exist_ok=True)
    with open(os.path.join(wh.path("dim_region"), "part-0.parquet"), "w", encoding="utf-8") as file:
        file.write("made up for this test: not a Parquet file")
    with pytest.raises(Exception):
        wh.table("dim_region").collect()


def test_ids_of_many_copies_have_no_gap(spark, wh, monkeypatch):
    monkeypatch.setattr("tripstar.warehouse.load.COPIES_AT_ONCE", 4)
    _ingest(spark, wh, BATCH_3 * 11 + [(3, *row[1:]) for row in BATCH_1], 3)
    load(wh)
    assert sorted(r.trip_id for r in wh.table("fact_trips").collect()) == list(range(1, 16))


@pytest.mark.parametrize("dimension", ["region", "datasource", "trip_group"])
def test_members_load_once_without_staging(spark, wh, dimension):
    trips = staged_trips(valid_rows(spark.createDataFrame(BATCH_1 + BATCH_2, RAW)))
    assert load_members(wh, trips, dimension).count() == {"region": 3, "datasource": 3, "trip_group": 4}[dimension]
    before = sorted(wh.table(f"dim_{dimension}").collect())
    assert load_members(wh, trips, dimension).count() == 0
    assert sorted(wh.table(f"dim_{dimension}").collect()) == before
    assert wh.table("staging_trips").isEmpty()


def test_rows_of_one_partition_are_staged_by_several_tasks(spark, wh):
    numbered = F.concat(F.lit("region "), F.col("id").cast("string")).alias("region")
    values = [F.lit(value).alias(name) for name, value in zip(["origin_coord", "destination_coord", "datetime", "datasource"], BATCH_3[0][2:])]
    ingest(wh, spark.range(0, 60_000, 1, 1).select(F.lit(1).alias("file_id"), numbered, *values), spark.createDataFrame([(1,)], "file_id bigint"))
    assert wh.table("staging_trips").count() == 60_000
    assert len(wh.table("staging_trips").inputFiles()) > 1


def test_few_and_many_new_members_get_the_same_keys(spark, monkeypatch):
    new = spark.range(0, 1000, 1, 4).select(F.sha2(F.col("id").cast("string"), 256).alias("region"))
    few, n_few = keyed_rows(new, "region_id", ["region"], 7)
    assert "LocalTableScan" in few._jdf.queryExecution().toString()  # numbered without a further job
    monkeypatch.setattr("tripstar.operators.dimensions.FEW_ROWS", 10)
    many, n_many = keyed_rows(new, "region_id", ["region"], 7)
    assert n_few == n_many == 1000
    assert sorted(few.collect()) == sorted(many.collect())
    assert few.agg(F.min("region_id"), F.max("region_id")).first() == (8, 1007)
