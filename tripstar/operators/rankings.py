"""Top-k and latest-of questions.

Per-group top-k uses ``row_number`` over a window filtered to ``<= k``;
Catalyst turns that into a partial ``WindowGroupLimit`` before the shuffle,
so each input partition sends at most k rows per group and a hot group never
lands whole in one task. Global top-k becomes ``TakeOrderedAndProject``.

Ties are broken by name in binary (code point) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripstar.functions.grid import GROUP_KEY
from tripstar.operators.aggregates import n_rows, datasource_last_seen, region_trip_counts
from tripstar.operators.features import with_trip_group


def top_k_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered from 1."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_regions(counts: DataFrame, k: int) -> DataFrame:
    """rank, region, qty_trips for the k regions with the most trips."""
    order = [F.desc("qty_trips"), F.asc("region")]
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("rank", "region", "qty_trips")


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    return rank_regions(region_trip_counts(trips), k)


def latest_datasource(trips: DataFrame) -> DataFrame:
    """The datasource with the latest trip; the least name wins a tie."""
    return (
        datasource_last_seen(trips)
        .orderBy(F.desc("last_seen"), F.asc("datasource"))
        .limit(1)
        .select("datasource")
    )


def trips_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Trips of the k busiest regions. The k names are broadcast: at most k rows."""
    top = top_regions(trips, k).select("region")
    return trips.join(F.broadcast(top), "region", "left_semi")


def latest_datasource_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Datasource of the latest trip within the k busiest regions, one row.

    One scan: trips are reduced to one row per (region, datasource) with its
    count and latest time. Windows over that small table add up the regions and
    rank them."""
    pairs = trips.groupBy("region", "datasource").agg(
        n_rows().alias("n"), F.max("trip_ts").alias("last_seen")
    )
    totals = pairs.withColumn("qty_trips", F.sum("n").over(Window.partitionBy("region")))
    ranked = totals.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("qty_trips"), F.asc("region"))))
    return (
        ranked.where(F.col("rank") <= k)
        .groupBy("datasource")
        .agg(F.max("last_seen").alias("last_seen"))
        .orderBy(F.desc("last_seen"), F.asc("datasource"))
        .limit(1)
        .select("datasource")
    )


def latest_datasource_per_region(trips: DataFrame) -> DataFrame:
    """For each region its latest trip time and the datasource of a trip at that
    time (least name on a tie). The window runs over the (region, datasource)
    pairs, not over trips."""
    pairs = trips.groupBy("region", "datasource").agg(F.max("trip_ts").alias("last_trip_ts"))
    best = top_k_per_group(pairs, ["region"], [F.desc("last_trip_ts"), F.asc("datasource")], 1)
    return best.select("region", "last_trip_ts", "datasource")


def top_corridors_per_region(trips: DataFrame, k: int = 5) -> DataFrame:
    """Each region's k busiest trip groups."""
    counts = with_trip_group(trips).groupBy("region", *GROUP_KEY).agg(n_rows().alias("qty_trips"))
    order = [F.desc("qty_trips")] + [F.asc(c) for c in GROUP_KEY]
    ranked = top_k_per_group(counts, ["region"], order, k)
    return ranked.select("region", "rank", *GROUP_KEY, "qty_trips")
