"""Jobs that build a warehouse from the project tables and report on it.

Each job starts a fresh warehouse in the shared scratch folder (under the
session's checkpoint directory), seeds it with the existing dimensions where
it loads, and returns a DataFrame read from the finished tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.validation import RAW_FIELDS
from tripstar.operators import aggregates, quality, rankings, reports
from tripstar.plans import trip_queries
from tripstar.plans.quality_queries import RESENT_FILES_SQL
from tripstar.plans.reference_sql import TRIPS_CTE, with_trips
from tripstar.session import new_scratch_dir, side_by_side
from tripstar.sources.tables import read_table
from tripstar.warehouse import corrections
from tripstar.warehouse.ingest import ingest, quarantine, valid_rows
from tripstar.warehouse.layout import DIMENSIONS, Warehouse, seed_dimensions
from tripstar.warehouse.load import LOAD_STEPS, fact_view, first_batches, group_member_text, load, load_members, staged_trips, weekly_counts
from tripstar.warehouse.profile import profile_tables


def new_warehouse(spark: SparkSession, tables_dir: str, seeded: bool = True) -> Warehouse:
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse")).create()
    if seeded:
        seed_dimensions(
            wh,
            read_table(spark, tables_dir, "region_dim"),
            read_table(spark, tables_dir, "datasource_dim"),
            read_table(spark, tables_dir, "trip_group_dim"),
        )
    return wh


def ingest_all(wh: Warehouse, tables_dir: str) -> None:
    """Ingest every delivery of trip_files as its own batch."""
    spark = wh.spark
    files = read_table(spark, tables_dir, "trip_files")
    ingest(wh, read_table(spark, tables_dir, "trip_rows"), files.select("file_id"))


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    wh = new_warehouse(spark, tables_dir)
    ingest_all(wh, tables_dir)
    load(wh)
    return wh


def ingest_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after ingesting every delivery."""
    wh = new_warehouse(spark, tables_dir, seeded=False)
    ingest_all(wh, tables_dir)
    return wh.table("staging_trips")


def rejected_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table after the invalid rows of every delivery were written to it."""
    wh = new_warehouse(spark, tables_dir, seeded=False)
    quarantine(wh, read_table(spark, tables_dir, "trip_rows"))
    return wh.table("rejected_trips").select(F.col("batch_id").alias("file_id"), *RAW_FIELDS, "reject_reason")


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after ingesting and loading every delivery, joined to its dimensions."""
    return fact_view(loaded_warehouse(spark, tables_dir))


def _loaded_dimension(spark: SparkSession, tables_dir: str, dimension: str) -> DataFrame:
    """A dimension after adding the members that the valid trips bring; no trip is staged."""
    wh = new_warehouse(spark, tables_dir)
    load_members(wh, staged_trips(valid_rows(read_table(spark, tables_dir, "trip_rows"))), dimension)
    return wh.table(DIMENSIONS[dimension][0])


def load_region_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region dimension with the regions that were new in the trips."""
    return _loaded_dimension(spark, tables_dir, "region")


def load_datasource_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datasource dimension with the datasources that were new in the trips."""
    return _loaded_dimension(spark, tables_dir, "datasource")


def load_trip_group_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip group dimension with the groups that were new in the trips."""
    return _loaded_dimension(spark, tables_dir, "trip_group")


def load_in_arrival_order(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Ingest and load one delivery at a time, by landing time then id. The next
    delivery is staged while one is loaded. Only the delivery ids go to the Spark
    driver; each step's rows are read with a pushed-down filter on file_id."""
    wh = new_warehouse(spark, tables_dir)
    files = read_table(spark, tables_dir, "trip_files")
    rows = read_table(spark, tables_dir, "trip_rows")
    order = [r["file_id"] for r in files.orderBy("landed_at", "file_id").select("file_id").collect()]

    def stage(file_ids: list[int]) -> None:
        for file_id in file_ids:
            ingest(wh, rows.where(F.col("file_id") == F.lit(file_id)), files.where(F.col("file_id") == F.lit(file_id)).select("file_id"))

    stage(order[:1])
    for place, file_id in enumerate(order):
        side_by_side(partial(load, wh, [file_id]), partial(stage, order[place + 1 : place + 2]))
    return wh


def load_files_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dimension members with the delivery that first brought each."""
    wh = load_in_arrival_order(spark, tables_dir)
    parts = []
    for dimension, (table, key) in DIMENSIONS.items():
        dim = wh.table(table)
        member = group_member_text() if dimension == "trip_group" else F.col(dimension)
        parts.append(
            dim.select(F.lit(dimension).alias("dimension"), member.alias("member"), F.col(key).alias("member_id"))
        )
    members = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return members.join(first_batches(wh), ["dimension", "member_id"], "left").select(
        "dimension", "member", "member_id", "first_batch_id"
    )


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows (batch, step, count) of a delivery-by-delivery load."""
    wh = load_in_arrival_order(spark, tables_dir)
    return wh.audit().where(F.col("step").isin(*LOAD_STEPS)).select("batch_id", "step", "row_count")


def load_step_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each step of one load of all deliveries began and ended, and the rows it handled."""
    steps = loaded_warehouse(spark, tables_dir).audit().where(F.col("step").isin(*LOAD_STEPS) & (F.col("step") != "rejected"))
    return steps.groupBy("step").agg(F.sum("row_count").alias("row_count"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))


def profile_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every column after a load of all deliveries."""
    return profile_tables(loaded_warehouse(spark, tables_dir), ["dim_region", "dim_datasource", "dim_trip_group", "fact_trips", "staging_trips"])


def merge_region_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region dimension after merging spellings that differ in case or accents, with the facts of each member."""
    wh = loaded_warehouse(spark, tables_dir)
    members = corrections.merge_region_spellings(wh)
    trips = wh.table("fact_trips").groupBy("region_id").agg(F.count("*").alias("qty_trips"))
    return members.join(trips, "region_id", "left").fillna(0, ["qty_trips"])


def reload_repaired_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts gained by repairing quarantined rows after a load of all deliveries."""
    added = corrections.reload_repaired_rows(loaded_warehouse(spark, tables_dir))
    return added.select("batch_id", "region", "datasource", "trip_ts", "origin_lon", "origin_lat", "dest_lon", "dest_lat")


# The trips of all rows after repair, without those that needed none.
_ORIGINAL_TRIPS = TRIPS_CTE.replace("FROM trip_rows", "FROM main.trip_rows")
_REPAIRED_TIME = r"""
  regexp_replace(regexp_replace(regexp_replace(datetime, '^([0-9/-]+)T([0-9:.]+)$', '\1 \2'),
    '^(.* [0-9]{2}:[0-9]{2}:[0-9]{2})\.[0-9]+$', '\1'),
    '^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$', '\3-\2-\1 \4:00')"""
_REPAIRED_POINT = r"regexp_replace(regexp_replace({}, '^[Pp][Oo][Ii][Nn][Tt] ?\(', 'POINT ('), '([0-9]),([0-9])', '\1.\2', 'g')"
_REPAIRED_COLUMNS = "batch_id, region, datasource, trip_ts, origin_lon, origin_lat, dest_lon, dest_lat"
RELOAD_REPAIRED_REJECTS_SQL = f"""
WITH trip_rows AS (
  SELECT file_id, region, {_REPAIRED_POINT.format("origin_coord")} AS origin_coord,
         {_REPAIRED_POINT.format("destination_coord")} AS destination_coord, {_REPAIRED_TIME} AS datetime, datasource
  FROM main.trip_rows),
{TRIPS_CTE}
SELECT {_REPAIRED_COLUMNS.replace("batch_id", "file_id AS batch_id")} FROM trips
EXCEPT ALL
SELECT * FROM (WITH {_ORIGINAL_TRIPS} SELECT {_REPAIRED_COLUMNS.replace("batch_id", "file_id AS batch_id")} FROM trips)
"""


def keep_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored weekly counts after deliveries were loaded one by one, the first
    one again, and those that only resend an earlier file were withdrawn."""
    wh = load_in_arrival_order(spark, tables_dir)
    files, rows = read_table(spark, tables_dir, "trip_files"), read_table(spark, tables_dir, "trip_rows")
    first = files.orderBy("landed_at", "file_id").select("file_id").limit(1)
    corrections.correct_deliveries(wh, rows.join(first, "file_id", "left_semi"), first)
    corrections.correct_deliveries(wh, rows.where("false"), quality.resent_files(files, rows).select("file_id"))
    return weekly_counts(wh)


KEEP_WEEKLY_COUNTS_SQL = with_trips(
    f"""SELECT file_id AS batch_id, region, trip_week, week_start, week_end, count(*) AS qty_trips
        FROM grouped_trips
        WHERE file_id IN (SELECT file_id FROM trip_files) AND file_id NOT IN (SELECT file_id FROM ({RESENT_FILES_SQL}))
        GROUP BY ALL"""
)


def _table_counts(wh: Warehouse) -> dict[str, int]:
    names = {"dim_region": "dim_region", "dim_datasource": "dim_datasource",
             "dim_trip_group": "dim_trip_group", "fact_trips": "fact_trips"}
    return {label: wh.table(table).count() for label, table in names.items()}


def replay_landed_file(spark: SparkSession, tables_dir: str, file_id: int | None = None) -> DataFrame:
    """Row counts of the warehouse tables before and after ingesting and
    loading one delivery again (by default the earliest)."""
    wh = loaded_warehouse(spark, tables_dir)
    files = read_table(spark, tables_dir, "trip_files")
    if file_id is None:
        file_id = files.orderBy("landed_at", "file_id").select("file_id").first()[0]
    before = _table_counts(wh)
    rows = read_table(spark, tables_dir, "trip_rows").where(F.col("file_id") == F.lit(file_id))
    ingest(wh, rows, files.where(F.col("file_id") == F.lit(file_id)).select("file_id"))
    load(wh, [file_id])
    after = _table_counts(wh)
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in before],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def resume_interrupted_load(spark: SparkSession, tables_dir: str, stop_after: str = "facts") -> DataFrame:
    """The fact view after a load that stopped after ``stop_after`` and was
    then run again to the end."""
    wh = new_warehouse(spark, tables_dir)
    ingest_all(wh, tables_dir)
    load(wh, stop_after=stop_after)
    load(wh)
    return fact_view(wh)


def staging_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: staged rows before the load and facts after it."""
    wh = new_warehouse(spark, tables_dir)
    ingest_all(wh, tables_dir)
    staged = wh.table("staging_trips").groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    staged = staged.checkpoint(eager=True)
    load(wh)
    facts = wh.table("fact_trips").groupBy("batch_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    batches = read_table(spark, tables_dir, "trip_files").select(F.col("file_id").alias("batch_id"))
    return (
        batches.join(staged, "batch_id", "left")
        .join(facts, "batch_id", "left")
        .fillna(0, ["staged_rows", "fact_rows"])
    )


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no row in their dimension after a full load."""
    wh = loaded_warehouse(spark, tables_dir)
    facts = wh.table("fact_trips")
    parts = []
    for dimension, (table, key) in DIMENSIONS.items():
        missing = facts.select(F.col(key)).join(wh.table(table).select(key), key, "left_anti")
        parts.append(
            missing.groupBy(key).agg(F.count(F.lit(1)).alias("fact_count")).select(
                F.lit(dimension).alias("dimension"), F.col(key).alias("key_value"), "fact_count"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def clear_consumed_staging(spark: SparkSession, tables_dir: str, consumed: list[int] | None = None) -> DataFrame:
    """Staging row counts per delivery before and after clearing the
    consumed batches (by default all but the delivery that landed last)."""
    wh = new_warehouse(spark, tables_dir, seeded=False)
    ingest_all(wh, tables_dir)
    files = read_table(spark, tables_dir, "trip_files")
    if consumed is None:
        last = files.orderBy(F.desc("landed_at"), F.desc("file_id")).select("file_id").first()[0]
        consumed = [r["file_id"] for r in files.where(F.col("file_id") != F.lit(last)).select("file_id").collect()]
    count_col = F.count(F.lit(1))
    before = wh.table("staging_trips").groupBy("batch_id").agg(count_col.alias("rows_before")).checkpoint(eager=True)
    wh.clear_batches("staging_trips", consumed)
    after = wh.table("staging_trips").groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_after"))
    batches = files.select(F.col("file_id").alias("batch_id"))
    return (
        batches.join(before, "batch_id", "left")
        .join(after, "batch_id", "left")
        .fillna(0, ["rows_before", "rows_after"])
    )


def staging_schema_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the staging table, in order, from its stored definition."""
    wh = new_warehouse(spark, tables_dir, seeded=False)
    ingest_all(wh, tables_dir)
    return wh.definition("staging_trips")


# --- reports and questions answered from the loaded warehouse ------------------------
# The same answers as the jobs over validated rows, read from the fact table
# joined to its dimensions, as a reporting user of the warehouse reads them.


def weekly_region_report_from_facts(spark: SparkSession, tables_dir: str, regions="all") -> DataFrame:
    """Weekly region report over the loaded facts."""
    return reports.weekly_by_region(fact_view(loaded_warehouse(spark, tables_dir)), regions)


WEEKLY_REGION_REPORT_FROM_FACTS_SQL = trip_queries.WEEKLY_REGION_REPORT_SQL


def latest_datasource_in_top_regions_from_facts(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Datasource of the latest fact within the k regions with the most facts."""
    return rankings.latest_datasource_in_top_regions(fact_view(loaded_warehouse(spark, tables_dir)), k)


LATEST_DATASOURCE_IN_TOP_REGIONS_FROM_FACTS_SQL = trip_queries.LATEST_DATASOURCE_IN_TOP_REGIONS_SQL


def regions_for_datasource_from_facts(spark: SparkSession, tables_dir: str, name: str = "cheap_mobile") -> DataFrame:
    """Distinct regions of the facts recorded by one datasource."""
    return aggregates.regions_for_datasource(fact_view(loaded_warehouse(spark, tables_dir)), name)


REGIONS_FOR_DATASOURCE_FROM_FACTS_SQL = trip_queries.REGIONS_FOR_DATASOURCE_SQL
