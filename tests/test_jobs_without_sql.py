"""Jobs whose answer has no reference SQL, checked by brute force or by their
laws: name folding, delivery-by-delivery loads and their audit, staging
against facts, orphan keys and the staging schema."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tripstar.plans import quality_queries, trip_queries, warehouse_jobs

RAW = "file_id bigint, region string, origin_coord string, destination_coord string, datetime string, datasource string"


def _fold(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).casefold()


def test_region_name_folding_on_tables(spark, sf_mid):
    got = quality_queries.region_name_folding(spark, sf_mid).collect()
    by_fold = {}
    for r in got:
        by_fold.setdefault(_fold(r["region"]), set()).add(r["canonical"])
    assert all(len(c) == 1 for c in by_fold.values())
    total = sum(r["qty_trips"] for r in got)
    assert total == trip_queries.conform_trip_rows(spark, sf_mid).count()


def test_delivery_by_delivery_load_laws(spark, sf_small):
    wh = warehouse_jobs.load_in_arrival_order(spark, sf_small)
    files = spark.read.parquet(os.path.join(sf_small, "trip_files.parquet"))
    order = [r[0] for r in files.orderBy("landed_at", "file_id").select("file_id").collect()]
    log = wh.table("member_log").collect()
    for dimension in ("region", "datasource", "trip_group"):
        seed = {"region": "region_dim", "datasource": "datasource_dim", "trip_group": "trip_group_dim"}[dimension]
        key = {"region": "region_id", "datasource": "datasource_id", "trip_group": "trip_group_id"}[dimension]
        old_max = spark.read.parquet(os.path.join(sf_small, f"{seed}.parquet")).agg(F.max(key)).first()[0]
        ids_by_step = [sorted(r["member_id"] for r in log if r["dimension"] == dimension and r["batch_id"] == b)
                       for b in order]
        floor = old_max
        for ids in ids_by_step:
            assert all(i > floor for i in ids)
            floor = max([floor, *ids])
    audit = {}
    for r in wh.table("load_audit").collect():
        audit.setdefault(r["batch_id"], {})[r["step"]] = r["row_count"]
    for batch, steps in audit.items():
        assert steps["ingested"] == steps["rejected"] + steps["facts"], batch
    batch_facts = warehouse_jobs.fact_view(wh).drop("trip_id")
    full = warehouse_jobs.load_warehouse(spark, sf_small).drop("trip_id")
    key = ["region", "datasource", "trip_ts", "origin_lon", "origin_lat", "dest_lon", "dest_lat", "batch_id"]
    assert Counter(map(tuple, batch_facts.select(*key).collect())) == Counter(map(tuple, full.select(*key).collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_staging_matches_facts_and_no_orphans(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    trips = trip_queries.conform_trip_rows(spark, folder).groupBy("file_id").count()
    valid = {r[0]: r[1] for r in trips.collect()}
    for r in warehouse_jobs.staging_fact_reconciliation(spark, folder).collect():
        assert r["staged_rows"] == r["fact_rows"] == valid.get(r["batch_id"], 0)
    assert warehouse_jobs.orphan_fact_keys(spark, folder).count() == 0


def test_staging_schema_probe(spark, sf_small):
    rows = [tuple(r) for r in warehouse_jobs.staging_schema_probe(spark, sf_small).collect()]
    assert rows == [(1, "region", "string"), (2, "origin_coord", "string"), (3, "destination_coord", "string"),
                    (4, "trip_ts", "timestamp_ntz"), (5, "datasource", "string"), (6, "batch_id", "bigint")]


def test_spelling_repair_preview_keeps_every_trip(spark, sf_mid):
    preview = quality_queries.region_spelling_repair_preview(spark, sf_mid)
    folding = quality_queries.region_name_folding(spark, sf_mid)
    assert preview.agg(F.sum("qty_trips")).first()[0] == folding.agg(F.sum("qty_trips")).first()[0]
    assert preview.agg(F.sum("n_spellings")).first()[0] == folding.count()
    assert preview.select("canonical").distinct().count() == preview.count()
