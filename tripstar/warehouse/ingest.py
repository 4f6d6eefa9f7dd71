"""Ingest: validate raw rows and stage them by delivery.

Each delivery is one batch (``batch_id`` = its ``file_id``). Valid rows go to
``staging_trips`` with their text unchanged and a typed time; invalid rows go
to ``rejected_trips`` with their five texts and a reason. Both writes replace
the batch's rows, so ingesting a delivery again never stages it twice.
A batch of the ingest that no longer has valid or invalid rows loses those of
its earlier delivery. The audit gets the rows read, accepted and rejected per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.validation import RAW_FIELDS, reject_reason
from tripstar.operators.conform import raw_trip_rows, rejected_rows, typed_columns, valid_row
from tripstar.session import side_by_side
from tripstar.warehouse.layout import Warehouse

STAGING_COLUMNS = ["region", "origin_coord", "destination_coord", "trip_ts", "datasource", "batch_id"]


def split_rows(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected rows) of raw rows that carry ``batch_id`` and
    ``is_valid``."""
    staged = (
        classified.where("is_valid").withColumn("trip_ts", typed_columns()["trip_ts"]).select(*STAGING_COLUMNS)
    )
    rejected = classified.where(~F.col("is_valid")).select(
        *RAW_FIELDS, reject_reason().alias("reject_reason"), "batch_id"
    )
    return staged, rejected


def valid_rows(raw: DataFrame) -> DataFrame:
    """The rows that an ingest of ``raw`` would stage."""
    raw = raw_trip_rows(raw).withColumnRenamed("file_id", "batch_id")
    return split_rows(raw.withColumn("is_valid", valid_row()))[0]


def ingest(wh: Warehouse, raw: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Stage and quarantine ``raw`` rows (``file_id`` and the five texts) as
    batches ``batch_id = file_id``; ``batch_ids`` lists every delivery of this
    ingest, also those without rows. Returns the audit rows it appended."""
    started = dt.datetime.now()
    raw = raw_trip_rows(raw).withColumnRenamed("file_id", "batch_id")
    # Validate once; both writes read the persisted rows (recomputed from the
    # source if an executor holding them is lost). The rows are spread first, as a
    # file of a single row group would be validated, and later parsed, by one task.
    classified = raw.hint("rebalance", *RAW_FIELDS).withColumn("is_valid", valid_row()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row for each delivery.
        found = classified.groupBy("batch_id").agg(F.count("*").alias("read"), F.count_if(~F.col("is_valid")).alias("rejected")).collect()
        counts = {row["batch_id"]: (row["read"], row["rejected"]) for row in found}
        named = {row[0] for row in batch_ids.select(F.col(batch_ids.columns[0]).cast("bigint")).collect()}
        staged, rejected = split_rows(classified)
        batches = list(named | counts.keys())
        side_by_side(
            lambda: wh.replace_batches(staged, "staging_trips", batches),
            lambda: wh.replace_batches(rejected, "rejected_trips", batches),
        )
    finally:
        classified.unpersist()
    audit = audit_rows(wh, {batch: counts.get(batch, (0, 0)) for batch in named}, started, dt.datetime.now())
    wh.append(audit, "load_audit")
    return audit


def audit_rows(wh: Warehouse, counts: dict[int, tuple[int, int]], started: dt.datetime, ended: dt.datetime) -> DataFrame:
    """'ingested', 'accepted' and 'rejected' audit rows of the given batches, from
    the rows that were read and rejected of each."""
    rows = [
        (batch, step, n, started, ended)
        for batch, (read, rejected) in counts.items()
        for step, n in (("ingested", read), ("accepted", read - rejected), ("rejected", rejected))
    ]
    return wh.rows(rows, "load_audit")


def quarantine(wh: Warehouse, raw: DataFrame) -> None:
    """Write only the invalid rows of ``raw``, each under its delivery's batch."""
    rejected = rejected_rows(raw_trip_rows(raw)).withColumnRenamed("file_id", "batch_id")
    wh.replace_batches(rejected, "rejected_trips")
