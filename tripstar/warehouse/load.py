"""Warehouse load: drain staged batches into the star schema.

Steps, in order: new regions, new datasources, new trip groups, facts,
audit, then clearing the consumed staging batches. Dimensions load before
facts so the fact joins never lose a row.

Retries are safe at every step:

- A dimension append only adds members its anti join still finds missing,
  and the new keyed rows are checkpointed before the append, so a rerun adds
  nothing twice. Which batch brought a member is logged before the member is
  added, so no member lacks its batch.
- Facts replace those that their batches had.
  Each batch's key range is kept in ``fact_batches``; a batch loaded again
  with the same row count gets the same range, so its trip ids do not
  change.
- Staging is cleared only after the audit is written; batches staged in the
  meantime are not touched.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.grid import GROUP_KEY, cell_text
from tripstar.functions.wkt import point_lat, point_lon
from tripstar.operators.dimensions import keyed_rows, max_key
from tripstar.functions.temporal import with_week
from tripstar.operators.features import with_trip_group
from tripstar.session import side_by_side
from tripstar.warehouse.layout import DIMENSIONS, Warehouse

STEPS = ("regions", "datasources", "trip_groups", "facts", "audit", "clear")

# Steps of the audit that make up the load of a delivery.
LOAD_STEPS = ("ingested", "rejected", "new_regions", "new_datasources", "new_trip_groups", "facts")

FACT_VALUES = [
    "trip_ts", "region_id", "datasource_id", "trip_group_id",
    "origin_lon", "origin_lat", "dest_lon", "dest_lat",
]
LANDED = "landed"
# Facts of a batch are numbered in so many parts at once.
ID_BUCKETS = 1024
# Copies of a fact are written out in blocks of so many.
COPIES_AT_ONCE = 65_536


def staged_trips(staging: DataFrame) -> DataFrame:
    """Staged rows (valid by construction) with decimal coordinates and their
    trip group values."""
    origin, dest = F.col("origin_coord"), F.col("destination_coord")
    trips = staging.select(
        "batch_id", "region", "datasource", "trip_ts",
        point_lon(origin).alias("origin_lon"), point_lat(origin).alias("origin_lat"),
        point_lon(dest).alias("dest_lon"), point_lat(dest).alias("dest_lat"),
    )
    return with_trip_group(trips)


def group_member_text() -> F.Column:
    """A trip group printed as 'olon,olat,dlon,dlat,TIME'."""
    return F.concat_ws(
        ",", *[cell_text(F.col(c)) for c in GROUP_KEY[:4]], F.col("time_of_day")
    )


def region_names(wh: Warehouse) -> DataFrame:
    """``region`` and ``region_id`` of every known spelling: the members, and the
    spellings that were merged into one."""
    latest = F.max_by("region_id", "merged_at").alias("region_id")
    aliases = wh.table("region_aliases").groupBy("region").agg(latest)
    members = wh.table("dim_region").select("region", "region_id")
    return members.unionByName(aliases.join(members, "region", "left_anti"))


def _new_members(wh: Warehouse, trips: DataFrame, dimension: str, arrival: DataFrame | None) -> tuple[DataFrame, int]:
    """The members of a dimension that ``trips`` has and the warehouse lacks, with their new ids, and their number."""
    table, key = DIMENSIONS[dimension]
    names = GROUP_KEY if dimension == "trip_group" else [dimension]
    dim = wh.table(table)
    known = region_names(wh) if dimension == "region" else dim
    if arrival is None:
        found, order = trips.groupBy(*names).agg(F.min("batch_id").alias("batch_id")), names
    else:
        placed = trips.select(*names, "batch_id").distinct().join(arrival, "batch_id")
        found = placed.groupBy(*names).agg(F.min_by("batch_id", "place").alias("batch_id"), F.min("place").alias("place"))
        order = ["place", *names]
    new = found.join(known.select(*names), names, "left_anti")
    return keyed_rows(new, key, order, max_key(dim, key))


def load_members(wh: Warehouse, trips: DataFrame, dimension: str) -> DataFrame:
    """Add the members of a dimension that ``trips`` has and the warehouse lacks,
    and return them. Loading the same trips again adds none."""
    return load_dimensions(wh, trips, [dimension])[0]


def load_dimensions(wh: Warehouse, trips: DataFrame, dimensions: list[str], arrival: DataFrame | None = None) -> list[DataFrame]:
    """``load_members`` for several dimensions at the same time.

    With ``arrival`` (``batch_id``, ``place``) members are numbered by the place of the
    batch that brought them first, as if the batches were loaded one after another."""
    found = side_by_side(*[partial(_new_members, wh, trips, dimension, arrival) for dimension in dimensions])
    new = {dimension: keyed for dimension, (keyed, added) in zip(dimensions, found) if added}
    if new:
        wh.append(reduce(DataFrame.unionByName, [_log_rows(keyed, dimension) for dimension, keyed in new.items()]), "member_log")
        side_by_side(*[partial(wh.append, keyed, DIMENSIONS[dimension][0]) for dimension, keyed in new.items()])
    return [keyed for keyed, _ in found]


def _log_rows(keyed: DataFrame, dimension: str) -> DataFrame:
    member = group_member_text() if dimension == "trip_group" else F.col(dimension)
    log = keyed.select(F.lit(dimension).alias("dimension"), member.alias("member"), F.col(DIMENSIONS[dimension][1]).alias("member_id"), "batch_id")
    return log.withColumn("logged_at", F.lit(dt.datetime.now()))


def first_batches(wh: Warehouse) -> DataFrame:
    """``dimension``, ``member_id`` and ``first_batch_id`` of the members that loads
    have added. The log may also hold members that a stopped load did not come to add."""
    log = wh.table("member_log").groupBy("dimension", "member_id").agg(F.max_by("batch_id", "logged_at").alias("first_batch_id"))
    ids = [wh.table(table).select(F.lit(dimension).alias("dimension"), F.col(key).alias("member_id")) for dimension, (table, key) in DIMENSIONS.items()]
    return log.join(ids[0].unionByName(ids[1]).unionByName(ids[2]), ["dimension", "member_id"], "left_semi")


def _batch_bases(wh: Warehouse, counts: dict[tuple[int, str], int]) -> dict[tuple[int, str], int]:
    """Key base for the facts of each batch and origin: the earlier range when as
    many were loaded before, otherwise a fresh range after every used id. Only
    the ranges of the batches in this load and one maximum are read."""
    # One row for each batch and origin of this load, and one for all others.
    in_load = F.col("batch_id").isin([batch for batch, _ in counts])
    known = wh.table("fact_batches").groupBy(F.when(in_load, F.col("batch_id")).alias("batch_id"), F.when(in_load, F.col("origin")).alias("origin")).agg(
        F.max_by(F.struct("first_trip_id", "row_count"), "loaded_at").alias("r"),
        F.max(F.col("first_trip_id") + F.col("row_count") - 1).alias("last_used"),
    ).collect()
    ranges = {(r["batch_id"], r["origin"]): (r["r"]["first_trip_id"], r["r"]["row_count"]) for r in known if r["origin"] is not None}
    last_used = max((r["last_used"] for r in known), default=0)
    next_free = last_used + 1
    bases = {}
    for key in sorted(counts):
        n = counts[key]
        if key in ranges and ranges[key][1] == n:
            bases[key] = ranges[key][0] - 1
        else:
            bases[key] = next_free - 1
            next_free += n
    return bases


def reserve_ids(wh: Warehouse, counts: dict[tuple[int, str], int]) -> DataFrame:
    """Give the facts of each batch and origin a range of ids: ``batch_id``,
    ``first_trip_id`` and ``row_count``. The range is stored before any fact, so
    a load that stops between the two gives no id twice."""
    loaded_at = dt.datetime.now()
    rows = [(*key, base + 1, counts[key], loaded_at) for key, base in _batch_bases(wh, counts).items()]
    ranges = wh.rows(rows, "fact_batches")
    wh.append(ranges, "fact_batches")
    return ranges


def _one_key(dim: DataFrame, key: str, names: list[str]) -> DataFrame:
    """One key per member (the least), so a stored dimension that repeats a
    name can never turn one staged row into two facts. Whether the lookup is
    broadcast is left to the planner, which sizes the stored dimension from
    its files (and adaptive execution from the actual shuffle size)."""
    return dim.groupBy(*names).agg(F.min(key).alias(key))


def distinct_facts(facts: DataFrame) -> DataFrame:
    """Each different fact of a batch once, with its number of ``copies`` and the
    ``bucket`` that its values give it."""
    alike = facts.groupBy("batch_id", *FACT_VALUES).agg(F.count("*").alias("copies"))
    return alike.withColumn("bucket", F.pmod(F.xxhash64(*FACT_VALUES), F.lit(ID_BUCKETS)))


def numbered_facts(alike: DataFrame, sizes: DataFrame, bases: DataFrame) -> DataFrame:
    """All facts with ``trip_id``: the ids of a batch follow its ``base`` without a
    gap, bucket by bucket. Only the values of a batch's facts decide their order,
    so a replay gives every fact its old id."""
    earlier_buckets = Window.partitionBy("batch_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier_facts = Window.partitionBy("batch_id", "bucket").orderBy(*FACT_VALUES).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(bases, "batch_id").select(
        "batch_id", "bucket", (F.col("base") + F.coalesce(F.sum("n").over(earlier_buckets), F.lit(0))).alias("start")
    )
    placed = alike.withColumn("before", F.coalesce(F.sum("copies").over(earlier_facts), F.lit(0))).join(starts, ["batch_id", "bucket"])
    blocks = placed.withColumn("first", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies", F.lit(COPIES_AT_ONCE).cast("bigint"))))
    last = F.least("copies", F.col("first") + F.lit(COPIES_AT_ONCE - 1))
    copies = blocks.withColumn("copy", F.explode(F.sequence("first", last)))
    return copies.select((F.col("start") + F.col("before") + F.col("copy")).alias("trip_id"), "batch_id", *FACT_VALUES)


def keyed_facts(wh: Warehouse, trips: DataFrame) -> DataFrame:
    """Each different fact of a batch, with the keys of its dimension members."""
    regions = _one_key(region_names(wh), "region_id", ["region"])
    datasources = _one_key(wh.table("dim_datasource"), "datasource_id", ["datasource"])
    groups = _one_key(wh.table("dim_trip_group"), "trip_group_id", GROUP_KEY)
    return distinct_facts(trips.join(regions, "region").join(datasources, "datasource").join(groups, GROUP_KEY))


def bucket_sizes(alike: DataFrame) -> DataFrame:
    return alike.groupBy("batch_id", "bucket").agg(F.sum("copies").alias("n"))


def count_weeks(wh: Warehouse, alike: DataFrame, batches: list[int]) -> None:
    """Store the trips of ``batches`` by region and ISO week. ``alike`` has all their facts."""
    weeks = with_week(alike).groupBy("batch_id", "region_id", "trip_week", "week_start", "week_end").agg(F.sum("copies").alias("qty_trips"))
    wh.replace_batches(weeks, "weekly_counts", batches)


def _load_facts(wh: Warehouse, trips: DataFrame, batches: list[int]) -> dict[int, int]:
    """Store the facts of ``batches`` and their weekly counts, and return the number of facts of each."""
    alike = keyed_facts(wh, trips).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = bucket_sizes(alike)
        counts = {r["batch_id"]: r["n"] for r in sizes.groupBy("batch_id").agg(F.sum("n").alias("n")).collect()}
        bases = reserve_ids(wh, {(batch, LANDED): n for batch, n in counts.items()}).select("batch_id", (F.col("first_trip_id") - 1).alias("base"))
        side_by_side(
            lambda: wh.replace_batches(numbered_facts(alike, sizes, bases), "fact_trips", batches),
            lambda: count_weeks(wh, alike, batches),
        )
    finally:
        alike.unpersist()
    return counts


def _members_brought(wh: Warehouse, batches: list[int]) -> dict[tuple[int, str], int]:
    """How many members of each dimension a batch brought first, also when it is loaded again."""
    brought = first_batches(wh).where(F.col("first_batch_id").isin(batches)).groupBy("first_batch_id", "dimension").count()
    return {(row["first_batch_id"], f"new_{row['dimension']}s"): row["count"] for row in brought.collect()}


def load(wh: Warehouse, batch_ids: list[int] | None = None, stop_after: str | None = None, in_order: bool = False) -> list[int]:
    """Load the staged batches (all, or ``batch_ids``) and return their ids. A batch
    of ``batch_ids`` that has no staged rows loses the facts that it had.

    With ``in_order`` new members get their ids in the order of ``batch_ids``.

    ``stop_after`` names a step after which the load returns early, leaving
    staging as it is, as an interrupted load would."""
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")
    staging = wh.table("staging_trips")
    if batch_ids is not None:
        batches = sorted(set(int(b) for b in batch_ids))
    else:
        batches = sorted(r["batch_id"] for r in staging.select("batch_id").distinct().collect())
    if not batches:
        return []
    arrival = None
    if in_order and batch_ids is not None:
        places = [(int(b), place) for place, b in enumerate(dict.fromkeys(batch_ids))]
        arrival = wh.spark.createDataFrame(places, "batch_id bigint, place bigint")
    # Parsed once for the four steps; recomputed from staging if lost.
    trips = staged_trips(staging.where(F.col("batch_id").isin(batches))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _load_steps(wh, trips, batches, stop_after, arrival)
    finally:
        trips.unpersist()
    return batches


def _load_steps(wh: Warehouse, trips: DataFrame, batches: list[int], stop_after: str | None, arrival: DataFrame | None) -> None:
    dimensions = list(DIMENSIONS)
    if stop_after in STEPS[: len(dimensions)]:
        load_dimensions(wh, trips, dimensions[: STEPS.index(stop_after) + 1], arrival)
        return
    started = dt.datetime.now()
    trips.count()  # parses them once, before the dimensions read them at the same time
    load_dimensions(wh, trips, dimensions, arrival)
    times = {f"new_{dimension}s": (started, dt.datetime.now()) for dimension in dimensions}
    started = dt.datetime.now()

    def load_facts() -> dict[tuple[int, str], int]:
        facts = _load_facts(wh, trips, batches)
        times["facts"] = started, dt.datetime.now()
        return {(batch, "facts"): n for batch, n in facts.items()}

    facts, members = side_by_side(load_facts, lambda: _members_brought(wh, batches))
    if stop_after == "facts":
        return
    counts = facts | members
    wh.append(wh.rows([(batch, step, counts.get((batch, step), 0), *time) for batch in batches for step, time in times.items()], "load_audit"), "load_audit")
    if stop_after == "audit":
        return
    wh.clear_batches("staging_trips", batches)


def fact_view(wh: Warehouse) -> DataFrame:
    """Facts joined to their dimensions: trip_id, region_id, region,
    datasource_id, datasource, trip_group_id, the five group values,
    trip_ts, the four coordinates and batch_id. The planner broadcasts a
    dimension when its files are under the broadcast threshold."""
    facts = wh.table("fact_trips")
    regions = wh.table("dim_region")
    datasources = wh.table("dim_datasource")
    groups = wh.table("dim_trip_group")
    joined = facts.join(regions, "region_id").join(datasources, "datasource_id").join(groups, "trip_group_id")
    return joined.select(
        "trip_id", "region_id", "region", "datasource_id", "datasource", "trip_group_id", *GROUP_KEY,
        "trip_ts", "origin_lon", "origin_lat", "dest_lon", "dest_lat", "batch_id",
    )


def weekly_counts(wh: Warehouse) -> DataFrame:
    """The stored trips of each batch by region name and ISO week. Summed over the
    batches they answer weekly reports without reading a fact."""
    named = wh.table("weekly_counts").join(wh.table("dim_region"), "region_id")
    return named.select("batch_id", "region", "trip_week", "week_start", "week_end", "qty_trips")
