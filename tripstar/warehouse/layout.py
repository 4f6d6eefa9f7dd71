"""Warehouse tables: their columns, and basic reads and writes.

The tables are kept in Spark's catalogue, in a database of the warehouse's own,
as Parquet folders below the warehouse's root. So ``SHOW TABLES``, ``DESCRIBE``
and any reader of the folders see the same tables as this module.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.session import few_rows, side_by_side

# Partition column of tables whose batches share files: it names the write that brought the
# rows, after its least and greatest batch. So a write of thousands of small deliveries makes
# a few files, not one for each. ``Warehouse.table`` leaves it out.
RUN = "run_id"

# Parts of a write, each of neighbouring batches. Replacing one batch rewrites its part only.
PARTS = {"fact_trips": 32}

# Table name -> (columns as Spark DDL, partition column or None). A partition column comes last.
TABLES: dict[str, tuple[str, str | None]] = {
    "staging_trips": (
        "region string, origin_coord string, destination_coord string, trip_ts timestamp_ntz, "
        "datasource string, batch_id bigint, run_id string",
        RUN,
    ),
    "rejected_trips": (
        "region string, origin_coord string, destination_coord string, datetime string, datasource string, "
        "reject_reason string, batch_id bigint, run_id string",
        RUN,
    ),
    # Rows of landed files that no delivery lists yet.
    "held_rows": (
        "region string, origin_coord string, destination_coord string, datetime string, datasource string, "
        "file_name string, run_id string",
        RUN,
    ),
    "dim_region": ("region_id bigint, region string", None),
    "dim_datasource": ("datasource_id bigint, datasource string", None),
    "dim_trip_group": (
        "trip_group_id bigint, origin_cell_lon decimal(4,1), origin_cell_lat decimal(4,1), "
        "dest_cell_lon decimal(4,1), dest_cell_lat decimal(4,1), time_of_day string",
        None,
    ),
    "fact_trips": (
        "trip_id bigint, region_id bigint, datasource_id bigint, trip_group_id bigint, trip_ts timestamp_ntz, "
        "origin_lon decimal(18,15), origin_lat decimal(18,15), dest_lon decimal(18,15), dest_lat decimal(18,15), "
        "batch_id bigint, run_id string",
        RUN,
    ),
    # Trips of each batch by region and ISO week, kept current with the facts.
    "weekly_counts": (
        "region_id bigint, trip_week int, week_start date, week_end date, qty_trips bigint, "
        "batch_id bigint, run_id string",
        RUN,
    ),
    # Key range given to the facts of a batch (append-only; the latest row of a
    # batch and origin is its current range), so rows loaded again keep their ids.
    # The origin is 'landed', or names a set of repaired rows.
    "fact_batches": ("batch_id bigint, origin string, first_trip_id bigint, row_count bigint, loaded_at timestamp", None),
    # Which batch first brought each dimension member (the latest row of a member id counts).
    "member_log": ("dimension string, member string, member_id bigint, batch_id bigint, logged_at timestamp", None),
    # Spellings of merged regions and the member that stands for them (the latest row of a spelling counts).
    "region_aliases": ("region string, region_id bigint, merged_at timestamp", None),
    "load_audit": (
        "batch_id bigint, step string, row_count bigint, started_at timestamp, ended_at timestamp",
        None,
    ),
}

DIMENSIONS = {
    "region": ("dim_region", "region_id"),
    "datasource": ("dim_datasource", "datasource_id"),
    "trip_group": ("dim_trip_group", "trip_group_id"),
}

# Partitions that are emptied side by side.
CLEARED_AT_ONCE = 16


def _key(name: str) -> str:
    """The column that tells the batches of a table apart."""
    return "file_name" if name == "held_rows" else "batch_id"


def _place(batch: int | str) -> int:
    """A batch as the number by which runs are named."""
    return zlib.crc32(batch.encode()) if isinstance(batch, str) else batch


def _may_hold(run: str, places: list[int]) -> bool:
    """Whether the name of a run allows any of the sorted ``places`` in it."""
    first, _, rest = run.partition("_")
    last = rest.partition("_")[0]
    if not last:  # named without its batches
        return True
    at = bisect_left(places, int(first))
    return at < len(places) and places[at] <= int(last)


@dataclass
class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible path)."""

    spark: SparkSession
    root: str
    # Two appends to one folder at the same time would share their unfinished files.
    _appending: dict[str, Lock] = field(default_factory=lambda: {table: Lock() for table in TABLES}, repr=False, compare=False)

    @property
    def database(self) -> str:
        """The catalogue's name for this warehouse, which follows from its root."""
        return "tripstar_" + hashlib.sha256(self.root.rstrip("/").encode()).hexdigest()[:16]

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create(self) -> "Warehouse":
        """Enter every table in the catalogue unless it is there. Folders that hold
        rows already, from a session with another catalogue, are taken over."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        side_by_side(*[partial(self._create_table, table) for table in TABLES])
        return self

    def _create_table(self, table: str) -> None:
        if self.spark.catalog.tableExists(self.name(table)):
            return
        columns, partition = TABLES[table]
        by = f"PARTITIONED BY ({partition})" if partition else ""
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet {by} LOCATION '{self.path(table)}'")
        if partition:
            self.spark.table(self.name(table)).limit(0).write.insertInto(self.name(table))  # makes the folder
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def table(self, name: str) -> DataFrame:
        """The stored table. One that cannot be read is an error, not an empty table."""
        return self.spark.table(self.name(name)).drop(RUN)

    def definition(self, name: str) -> DataFrame:
        """``position``, ``column_name`` and ``data_type`` of the stored table's columns. Reads no rows."""
        columns = [(i, field.name, field.dataType.simpleString()) for i, field in enumerate(self.table(name).schema, 1)]
        return self.spark.createDataFrame(columns, "position int, column_name string, data_type string")

    def audit(self) -> DataFrame:
        """The latest audit row of each batch and step; a repeated load adds rows to the log."""
        latest = F.max_by(F.struct("row_count", "started_at", "ended_at"), "ended_at").alias("latest")
        return self.table("load_audit").groupBy("batch_id", "step").agg(latest).select("batch_id", "step", "latest.*")

    def append(self, df: DataFrame, name: str) -> None:
        rows = df.select(*self.table(name).columns)
        if TABLES[name][1] == RUN:
            self._show(name, self._write_runs(rows, name, self._batches(rows, name)))
        else:
            with self._appending[name]:
                rows.write.insertInto(self.name(name))

    def rows(self, rows: list[tuple], name: str) -> DataFrame:
        """A few rows for the table, which an append stores in one file."""
        return few_rows(self.spark, rows, self.table(name).schema)

    def replace_batches(self, df: DataFrame, name: str, batches: list | None = None) -> None:
        """Replace the rows of ``batches`` by those of ``df`` and keep all other batches.
        A batch without rows in ``df`` loses the ones it had. By default they are the
        batches present in ``df``, which may read the table.

        The table shows the new rows once the earlier ones of their batches are gone, so
        no reader finds a batch twice."""
        rows = df.select(*self.table(name).columns)
        batches = self._batches(rows, name) if batches is None else batches
        runs = self._write_runs(rows, name, batches)
        self._take_out(name, batches)
        self._show(name, runs)

    def _batches(self, rows: DataFrame, name: str) -> list:
        return [row[0] for row in rows.select(_key(name)).distinct().collect()]

    def _write_runs(self, rows: DataFrame, name: str, batches: list) -> list[str]:
        """Write ``rows`` of the given batches in folders that the table doesn't show yet, and return their runs."""
        ordered = sorted((batch for batch in batches if batch is not None), key=_place) or [0]
        size = -(-len(ordered) // PARTS.get(name, 1))
        parts = [ordered[i : i + size] for i in range(0, len(ordered), size)]
        runs = [f"{_place(part[0])}_{_place(part[-1])}_{uuid.uuid4().hex}" for part in parts]
        if len(runs) == 1:
            rows.write.parquet(f"{self.path(name)}/{RUN}={runs[0]}")
            return runs
        run = F.lit(runs[0])
        for part, later in zip(parts[1:], runs[1:]):
            run = F.when(F.col(_key(name)) >= part[0], F.lit(later)).otherwise(run)
        # Rebalancing gives each part few files and splits a large one over several tasks.
        self._replace_partitions(rows.withColumn(RUN, run).hint("rebalance", RUN), name)
        return runs

    def _replace_partitions(self, rows: DataFrame, name: str) -> None:
        """Replace the partitions that ``rows`` has rows of (dynamic partition overwrite)."""
        write = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy(RUN).parquet(self.path(name))

    def _show(self, name: str, runs: list[str]) -> None:
        added = " ".join(f"PARTITION ({RUN} = '{run}')" for run in runs)
        self.spark.sql(f"ALTER TABLE {self.name(name)} ADD {added}")
        self.spark.catalog.refreshTable(self.name(name))

    def _take_out(self, name: str, batches: list) -> None:
        """Remove the rows of ``batches`` from the runs that hold any. Runs whose name
        rules that out are not read, and runs written meanwhile are not touched."""
        places = sorted(_place(batch) for batch in batches if batch is not None)
        near = [run for run in self._runs(name) if _may_hold(run, places)]
        if not near:
            return
        key = _key(name)
        stored = self.spark.table(self.name(name)).where(F.col(RUN).isin(near))
        named = few_rows(self.spark, [(batch,) for batch in set(batches)], stored.select(key).schema)
        marked = stored.join(named.withColumn("is_gone", F.lit(True)), key, "left")
        sizes = marked.groupBy(RUN).agg(F.count("is_gone").alias("gone"), F.count("*").alias("held")).where("gone > 0").collect()
        shared = [row[RUN] for row in sizes if row["gone"] < row["held"]]
        emptied = [row[RUN] for row in sizes if row["gone"] == row["held"]]
        if shared:
            rest = stored.where(F.col(RUN).isin(shared)).join(named, key, "left_anti")
            self._replace_partitions(rest.select(*stored.columns), name)
        if emptied:
            self._empty_folders(name, [f"{RUN}={run}" for run in emptied])
            gone = ", ".join(f"PARTITION ({RUN} = '{run}')" for run in emptied)
            # The table is external: this only takes the empty folders off its list.
            self.spark.sql(f"ALTER TABLE {self.name(name)} DROP IF EXISTS {gone}")
        self.spark.catalog.refreshTable(self.name(name))

    def _runs(self, name: str) -> list[str]:
        return [row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {self.name(name)}").collect()]

    def replace_table(self, df: DataFrame, name: str) -> None:
        """Replace a small table without partitions. Its new rows are first written
        beside it, so they are not lost if the second write stops."""
        copy = self.path(f"{name}_new")
        df.select(*self.table(name).columns).write.mode("overwrite").parquet(copy)
        self.spark.read.schema(self.table(name).schema).parquet(copy).write.insertInto(self.name(name), overwrite=True)

    def clear_batches(self, name: str, batches: list) -> None:
        """Remove the rows of the given batches (ids, or file names of ``held_rows``). No
        other one is touched, also not one that is written meanwhile."""
        self._take_out(name, batches)

    def _empty_folders(self, name: str, folders: list[str]) -> None:
        """Overwrite each partition in its own folder with no rows, so that many can be
        at once and none needs the list of all the others."""
        columns = [f for f in self.spark.table(self.name(name)).schema if f.name != RUN]
        nothing = self.spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in columns])

        def clear(folder: str) -> None:
            write = nothing.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            write.parquet(f"{self.path(name)}/{folder}")

        with ThreadPoolExecutor(CLEARED_AT_ONCE) as threads:
            list(threads.map(clear, folders))


def seed_dimensions(wh: Warehouse, regions: DataFrame, datasources: DataFrame, groups: DataFrame) -> None:
    """Start an empty warehouse from existing dimension tables."""

    def seed(df: DataFrame, name: str) -> None:
        if wh.table(name).isEmpty():
            wh.append(df, name)

    given = (regions, "dim_region"), (datasources, "dim_datasource"), (groups, "dim_trip_group")
    side_by_side(*[partial(seed, df, name) for df, name in given])
