"""Dimension members, key lookups and surrogate keys.

Unseen members are found with anti joins after ``distinct``, so the join
sees one row per name or group rather than one per trip. Key lookups are
inner joins; a dimension is broadcast only behind a bounded row count.

Surrogate keys replace auto-increment without a single-partition window: new
rows are range-partitioned and sorted in the stated order, numbered inside
each partition by ``monotonically_increasing_id``, the partition sizes (one
row per partition) give each partition its offset, and the numbering is
frozen by a reliable checkpoint so that the count and the numbering see the
same partitions. The keys equal a global ``row_number`` in that order.
A few new rows, as most deliveries bring, are sorted and numbered in one job.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.grid import GROUP_KEY
from tripstar.operators.features import trip_groups, with_trip_group
from tripstar.session import checkpoint_root


# Binary order of the group key: cells by value, then the label.
GROUP_ORDER = GROUP_KEY

_PARTITION_BITS = 33

# Up to so many new rows, some megabytes, are numbered as one sorted list.
FEW_ROWS = 100_000


def new_names(trips: DataFrame, dim: DataFrame, name_col: str, collation: str | None = None) -> DataFrame:
    """Distinct ``name_col`` values of the trips that the dimension lacks.

    Names compare exactly by default. With a ``collation`` such as
    ``UNICODE_CI_AI`` they compare under it, and of the trip spellings that
    are equal under it the least one (in binary order) is returned."""
    if collation is None:
        return trips.select(name_col).distinct().join(dim.select(name_col), name_col, "left_anti")
    key = F.collate(F.col(name_col), collation).alias("_key")
    spellings = trips.groupBy(key).agg(F.min(F.col(name_col).cast("string")).alias(name_col))
    known = dim.select(key).distinct()
    return spellings.join(known, "_key", "left_anti").select(name_col)


def new_trip_groups(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Groups of the trips that match no dimension row on all five values."""
    return trip_groups(trips).join(dim.select(*GROUP_KEY), GROUP_KEY, "left_anti")


def resolve_dimension_keys(trips: DataFrame, regions: DataFrame, datasources: DataFrame) -> DataFrame:
    """Swap region and datasource names for their keys; unknown names drop out."""
    r = regions.select("region_id", "region")
    d = datasources.select("datasource_id", "datasource")
    return trips.join(r, "region").join(d, "datasource")


def resolve_trip_group_keys(trips: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``trip_group_id`` plus the group values; trips whose group is not in
    the dimension drop out."""
    g = groups.select("trip_group_id", *GROUP_KEY)
    return with_trip_group(trips).join(g, GROUP_KEY)


def max_key(dim: DataFrame, key_col: str) -> int:
    """Largest key of a dimension, 0 when it is empty (one scalar to the Spark driver)."""
    value = dim.agg(F.max(key_col)).first()[0]
    return 0 if value is None else int(value)


def assign_keys(new: DataFrame, key_col: str, order_by: list[Column | str], start_after: int) -> DataFrame:
    """``keyed_rows`` without the row count."""
    return keyed_rows(new, key_col, order_by, start_after)[0]


def keyed_rows(new: DataFrame, key_col: str, order_by: list[Column | str], start_after: int) -> tuple[DataFrame, int]:
    """Number ``new`` rows ``start_after + 1, start_after + 2, ...`` in the given
    order. Rows that tie in the order get distinct keys in an unspecified order.

    A per-row id is the last sort key, so even a large group of identical rows
    is split across range partitions instead of landing in one task; tied
    rows are interchangeable, so which of them gets which key is immaterial.
    Only the partition sizes (one row per partition) reach the Spark driver, or
    the rows themselves if there are no more than ``FEW_ROWS``.
    Returns the keyed rows and their number."""
    spark = new.sparkSession
    first = new.orderBy(*order_by).limit(FEW_ROWS + 1).toArrow()
    if len(first) <= FEW_ROWS:
        keys = pa.array(range(start_after + 1, start_after + len(first) + 1), pa.int64())
        return spark.createDataFrame(first.append_column(key_col, keys)).coalesce(1), len(first)
    checkpoint_root(spark)
    tied = new.withColumn("_tie", F.monotonically_increasing_id())
    numbered = tied.orderBy(*order_by, "_tie").drop("_tie").withColumn("_row_id", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_row_id", _PARTITION_BITS)).checkpoint(eager=True)
    sizes = sorted(tuple(r) for r in numbered.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets, before = [], 0
    for part, n in sizes:
        offsets.append((part, before))
        before += n
    offset_df = spark.createDataFrame(offsets, "_part bigint, _offset bigint")
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    keyed = (
        numbered.join(F.broadcast(offset_df), "_part")
        .withColumn(key_col, F.lit(start_after).cast("bigint") + F.col("_offset") + local + 1)
        .drop("_row_id", "_part", "_offset")
    )
    return keyed, before


def assign_group_keys(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """New trip groups with keys following the dimension's largest key, in
    the order of the five group values."""
    new = new_trip_groups(trips, dim)
    keyed = assign_keys(new, "trip_group_id", GROUP_ORDER, max_key(dim, "trip_group_id"))
    return keyed.select("trip_group_id", *GROUP_KEY)
