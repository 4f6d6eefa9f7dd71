"""Approximate answers with stated error bounds.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, so the 5% bound holds with a wide margin. The
  sketch merges partially before the shuffle and ignores repeats and order.
- Percentiles use ``percentile_approx`` with accuracy 1000, whose rank error
  is at most n / 1000, inside the 1% bound.
- The sampled weekly report keeps each trip with a fixed probability and
  scales counts by its inverse; it reads every row but shuffles only the
  sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.grid import GROUP_KEY
from tripstar.functions.temporal import avg_per_day
from tripstar.operators.aggregates import daily_trips_by_region
from tripstar.operators.features import with_trip_group, with_trip_week
from tripstar.operators.reports import WEEK

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 1000


def approx_distinct_trip_groups_by_region(trips: DataFrame) -> DataFrame:
    group = F.struct(*GROUP_KEY)
    return with_trip_group(trips).groupBy("region").agg(
        F.approx_count_distinct(group, DISTINCT_RSD).cast("double").alias("n_groups_est")
    )


def approx_distinct_origin_cells_by_datasource(trips: DataFrame) -> DataFrame:
    cell = F.struct("origin_cell_lon", "origin_cell_lat")
    return with_trip_group(trips).groupBy("datasource").agg(
        F.approx_count_distinct(cell, DISTINCT_RSD).cast("double").alias("n_origin_cells_est")
    )


def approx_daily_trip_percentiles(trips: DataFrame) -> DataFrame:
    """Median and 90th percentile of each region's daily trip counts; days
    without trips do not count."""
    daily = daily_trips_by_region(trips)
    return daily.groupBy("region").agg(
        F.percentile_approx("qty_trips", 0.5, PERCENTILE_ACCURACY).cast("bigint").alias("p50_est"),
        F.percentile_approx("qty_trips", 0.9, PERCENTILE_ACCURACY).cast("bigint").alias("p90_est"),
    )


def sampled_weekly_region_report(trips: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Weekly region report estimated from a Bernoulli sample of trips:
    qty_trips_est is the sampled count divided by ``fraction``, and
    avg_trips_est its average per day; sampled_trips is the raw sample count."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    sample = with_trip_week(trips.sample(withReplacement=False, fraction=fraction, seed=seed))
    counts = sample.groupBy("region", *WEEK).agg(F.count(F.lit(1)).alias("sampled_trips"))
    est = F.round(F.col("sampled_trips") / F.lit(fraction)).cast("bigint")
    return counts.select(
        "region",
        *WEEK,
        "sampled_trips",
        est.alias("qty_trips_est"),
        avg_per_day(est).alias("avg_trips_est"),
    )
