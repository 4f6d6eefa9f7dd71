"""Estimates stay inside their stated bounds against exact answers, and the
main plans keep their intended shape: filters reach the scan, top-k limits
run before the shuffle, and no Python evaluation sits in the row path."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripstar.operators import aggregates, estimates
from tripstar.functions.grid import GROUP_KEY
from tripstar.operators.features import with_trip_group
from tripstar.plans import area_queries, trip_queries
from tripstar.sources.tables import trips as load_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_estimates_within_five_percent(spark, sf_mid):
    trips = load_trips(spark, sf_mid)
    exact = dict(aggregates.origin_cells_by_datasource(trips).select("datasource", "n_origin_cells").collect())
    est = dict(estimates.approx_distinct_origin_cells_by_datasource(trips).collect())
    assert set(est) == set(exact)
    for name, n in exact.items():
        assert abs(est[name] - n) <= 0.05 * n
    grouped = with_trip_group(trips)
    exact_groups = dict(
        grouped.groupBy("region")
        .agg(F.count_distinct(*GROUP_KEY).alias("n"))
        .collect()
    )
    est_groups = dict(estimates.approx_distinct_trip_groups_by_region(trips).collect())
    assert set(est_groups) == set(exact_groups)
    for name, n in exact_groups.items():
        assert abs(est_groups[name] - n) <= 0.05 * n


def test_percentiles_within_rank_error(spark, sf_mid):
    trips = load_trips(spark, sf_mid)
    daily = aggregates.daily_trips_by_region(trips).groupBy("region").agg(F.sort_array(F.collect_list("qty_trips")).alias("v"))
    values = {r["region"]: r["v"] for r in daily.collect()}
    for row in estimates.approx_daily_trip_percentiles(trips).collect():
        v = values[row["region"]]
        n = len(v)
        for p, got in ((0.5, row["p50_est"]), (0.9, row["p90_est"])):
            target = math.ceil(p * n)
            slack = math.ceil(0.01 * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(i - target) <= slack for i in positions), (row["region"], p)


def test_region_filter_reaches_the_scan(spark, sf_mid):
    plan = _plan(trip_queries.regions_for_datasource(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(datasource), EqualTo(datasource,cheap_mobile)" in plan


def test_top_k_limits_before_the_shuffle(spark, sf_mid):
    plan = trip_queries.top_corridors_per_region(spark, sf_mid)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_report_plans(spark, sf_mid):
    for job in (trip_queries.weekly_region_report, trip_queries.weekly_polygon_report, trip_queries.conform_trip_rows):
        plan = _plan(job(spark, sf_mid))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_each_table_is_scanned_once_a_report(spark, sf_mid):
    def scans(df):
        return _plan(df).count("trip_rows.parquet")

    assert scans(trip_queries.latest_datasource_in_top_regions(spark, sf_mid)) == 1
    assert scans(area_queries.run_report_requests(spark, sf_mid)) == 2  # one for regions, one for areas
