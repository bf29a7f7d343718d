"""Plan checks: the properties that keep the jobs cheap on large inputs, read from ``explain`` output."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.plans import fact
from borderstar.sources import read_raw_arrivals, work_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enrichment_broadcasts_every_dimension(spark, sf001):
    plan = plan_of(jobs.enrich_arrivals(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 7
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    ["check_foreign_keys", "forecast_monthly_arrivals", "daily_arrivals_moving_average", "port_day_anomalies",
     "profile_arrivals", "top_ports_by_origin", "duplicate_record_report", "merge_arrival_updates",
     "travellers_present_by_state_day"],
)
def test_reports_read_arrivals_once(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    scans = [line for line in plan.splitlines() if "Location: InMemoryFileIndex" in line and "arrivals.parquet" in line]
    assert len(scans) == 1, scans
    assert "SortMergeJoin" not in plan


def test_port_clusters_come_from_written_profiles(spark, sf001):
    plan = plan_of(jobs.cluster_ports_by_seasonality(spark, sf001))
    assert "arrivals.parquet" not in plan and "port-profiles" in plan


def test_profile_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.profile_arrivals(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.port_value_counts(spark, sf001))
    assert re.search(r"ReadSchema: struct<i94port:string>", plan)


def test_month_filter_prunes_fact_partitions(spark, sf0001):
    path = work_dir(spark, "pruning")
    raw = read_raw_arrivals(spark, f"{sf0001}/arrivals.parquet")
    fact.build_fact(raw).write.partitionBy("i94yr", "i94mon").parquet(path)
    month = fact.read_partitioned_fact(spark, path).where((F.col("i94yr") == 2016) & (F.col("i94mon") == 6))
    plan = plan_of(month)
    assert re.search(r"PartitionFilters: \[.*i94mon.*\]", plan)


# Jobs that write tables or run streams; all others only plan queries.
WRITING = {
    "convert_raw_arrivals", "write_arrivals_by_port", "load_dimension_tables", "prepare_dimensions",
    "load_star_schema", "append_arrivals_month", "backfill_arrival_month", "incremental_ingest_arrivals",
    "stream_upsert_arrivals", "stream_daily_port_counts", "quarantine_arrivals", "cluster_ports_by_seasonality",
}
NON_WRITING = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING
)


@pytest.mark.parametrize("name", NON_WRITING)
def test_no_python_runs_on_rows(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas|CartesianProduct", plan)


def test_broadcast_only_within_the_bound(spark):
    from borderstar.operators import broadcast_if_bounded

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only hints may broadcast here
    try:
        big = spark.range(0, 5000).withColumnRenamed("id", "k")
        small = spark.range(0, 50).withColumnRenamed("id", "k")
        hinted = big.join(broadcast_if_bounded(small, max_rows=100), "k")
        assert "BroadcastHashJoin" in plan_of(hinted)
        unhinted = big.join(broadcast_if_bounded(small, max_rows=10), "k")
        assert "BroadcastHashJoin" not in plan_of(unhinted)
        assert hinted.count() == unhinted.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
