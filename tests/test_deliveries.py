"""Loads that must neither lose nor keep wrong rows. All rows are invented for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.plans import analytics, dimensions, fact, quality, seasonality, staging, star
from borderstar.schemas import RAW_ARRIVALS, RAW_NAMES, VISA_TYPES
from borderstar.sources import work_dir


def arrivals(spark, rows):
    """Raw arrival rows with the given values and nulls elsewhere."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_NAMES) for r in rows], RAW_ARRIVALS)


def month(spark, mon, n, year=2016.0, **more):
    return arrivals(spark, [{"cicid": float(i), "i94yr": year, "i94mon": float(mon), "i94port": "AAA", **more} for i in range(n)])


def test_second_delivery_of_a_month_is_added_and_a_repeat_is_not(spark):
    path = work_dir(spark, "deliveries")
    fact.start_fact(path, month(spark, 11, 5), "november")
    assert fact.append_delivery(spark, path, month(spark, 12, 1), "december, first file")
    assert fact.append_delivery(spark, path, month(spark, 12, 7), "december, second file")
    assert not fact.append_delivery(spark, path, month(spark, 12, 7), "december, second file")
    table = fact.read_delivered_fact(spark, path)
    assert sorted(r.id for r in table.collect()) == list(range(13))


def test_month_rebuilt_without_rows_is_empty(spark):
    path = work_dir(spark, "emptied")
    rows = fact.build_fact(month(spark, 5, 3).union(month(spark, 6, 4)))
    rows.write.partitionBy("i94yr", "i94mon").parquet(path)
    fact.replace_month(rows.where("false"), path, 2016, 6)
    assert [(r.i94mon, r["count"]) for r in fact.read_partitioned_fact(spark, path).groupBy("i94mon").count().collect()] == [(5, 3)]


def test_forecast_survives_the_first_row_of_a_new_year(spark):
    year = month(spark, 1, 2)
    for m in range(2, 13):
        year = year.union(month(spark, m, m))
    before = {tuple(r) for r in seasonality.forecast_monthly_arrivals(year).collect()}
    after = {tuple(r) for r in seasonality.forecast_monthly_arrivals(year.union(month(spark, 1, 1, 2017.0))).collect()}
    assert len(before) == 24 and after == before


def test_reconciliation_reports_a_missing_row(spark):
    rows = month(spark, 1, 4)
    got = {r.stage: r.matches_previous for r in quality.reconcile_counts(rows, rows, rows.limit(3)).collect()}
    assert got == {"raw": None, "staging": True, "fact": False}


def test_described_visa_type_beats_a_null_one(spark):
    types = spark.createDataFrame([("B2", None), ("B2", "Pleasure")], VISA_TYPES)
    assert star._first_per_key(types, "visa_type_id", ["visa_type"]).collect()[0].visa_type == "Pleasure"


def test_fraction_does_not_fit_a_whole_number_column(spark):
    schema = spark.createDataFrame([], "n int").schema
    assert dimensions.typed_by_position(spark.createDataFrame([(12.0,)], "n double"), schema, "t").collect()[0].n == 12
    for value, kind in ((12.7, "double"), ("12.7", "string")):
        with pytest.raises(Exception, match="does not fit"):
            dimensions.typed_by_position(spark.createDataFrame([(value,)], f"n {kind}"), schema, "t").collect()


def test_ports_keep_their_text_when_partitioned(spark):
    ports = ["", "~", "~A", "007", " b", None]
    rows = arrivals(spark, [{"i94port": p} for p in ports])
    back = staging.write_by_port(spark, staging.stage_arrivals(rows), work_dir(spark, "odd-ports"))
    assert sorted((r.i94port for r in back.collect()), key=str) == sorted(ports, key=str)


def test_anomalies_of_very_busy_days_do_not_overflow(spark, monkeypatch):
    busy = spark.range(400).select(F.lit("AAA").alias("i94port"), F.expr("date_add(DATE'2016-01-01', cast(id AS int))").alias("arrival_date"), F.expr("300000000 + if(id = 7, 900000000, id)").alias("n"))
    monkeypatch.setattr(analytics, "daily_counts", lambda rows, by: busy)
    assert [r.n for r in analytics.port_day_anomalies(month(spark, 1, 1)).collect()] == [1_200_000_000]


def test_streams_read_a_folder_that_gains_files(spark):
    folder = work_dir(spark, "stream-input")
    month(spark, 1, 6, arrdate=20454.0, dtadfile="20160101").repartition(3).write.parquet(f"{folder}/arrivals.parquet")
    assert jobs.incremental_ingest_arrivals(spark, folder).count() == 6
    month(spark, 2, 2, arrdate=20485.0, dtadfile="20160201").write.mode("append").parquet(f"{folder}/arrivals.parquet")
    assert jobs.incremental_ingest_arrivals(spark, folder).count() == 8
    assert jobs.stream_upsert_arrivals(spark, folder).count() == 6
    assert jobs.stream_daily_port_counts(spark, folder).agg(F.sum("n")).first()[0] == 8
