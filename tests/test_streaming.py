"""Streaming loads: several file drops with restarts in between, compared with the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from borderstar import streaming
from borderstar.functions import sas_date
from borderstar.plans import cleaning, fact
from borderstar.sources import read_raw_arrivals, work_dir


def _drops(spark, tables_dir, n_drops=3, newest_first=False):
    """The arrivals split into ``n_drops`` groups of rows by added date, in order of addition or reversed."""
    raw = read_raw_arrivals(spark, f"{tables_dir}/arrivals.parquet")
    bucket = F.pmod(F.coalesce(F.col("dtadfile"), F.lit("0")).cast("string").substr(5, 2).try_cast("int"), F.lit(n_drops))
    groups = [raw.where(bucket.eqNullSafe(i) | (F.lit(i == 0) & bucket.isNull())) for i in range(n_drops)]
    return raw, (groups[::-1] if newest_first else groups)


def _run_drops(spark, groups, run):
    landing = work_dir(spark, "landing")
    for i, g in enumerate(groups):
        g.write.mode("overwrite").parquet(f"{landing}/drop={i}")
        run(streaming.arrival_stream(spark, landing + "/*", max_files_per_trigger=1))
    run(streaming.arrival_stream(spark, landing + "/*"))  # a restart with nothing new


def test_incremental_fact_equals_batch(spark, sf0001):
    raw, groups = _drops(spark, sf0001)
    root = work_dir(spark, "ingest-test")
    _run_drops(spark, groups, lambda s: streaming.ingest_fact(s, f"{root}/fact", f"{root}/ck"))
    got = streaming.read_ingested_fact(spark, f"{root}/fact")
    assert got.count() == raw.count()
    assert got.select("id").distinct().count() == raw.count()
    expected = fact.fact_columns(raw)
    assert got.drop("id").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.drop("id")).count() == 0


def test_upsert_keeps_latest_version_in_any_order(spark, sf0001):
    for newest_first in (False, True):
        raw, groups = _drops(spark, sf0001, newest_first=newest_first)
        root = work_dir(spark, "upsert-test")
        _run_drops(spark, groups, lambda s: streaming.upsert_latest_versions(s, f"{root}/t", f"{root}/ck"))
        got = streaming.read_latest_versions(spark, f"{root}/t")
        expected = cleaning.latest_records(raw)
        assert got.count() == expected.count() == raw.select("cicid").distinct().count()
        assert got.exceptAll(expected).count() == 0
        compacted = streaming.compact_latest_versions(spark, f"{root}/t", f"{root}/compacted")
        assert compacted.count() == expected.count() and compacted.exceptAll(expected).count() == 0


def test_daily_port_counts_count_each_record_once(spark, sf0001):
    raw, groups = _drops(spark, sf0001)
    # resend the first drop again: its records must not be counted twice
    groups = groups + [groups[0]]
    root = work_dir(spark, "counts-test")
    _run_drops(spark, groups, lambda s: streaming.maintain_daily_port_counts(s, f"{root}/t", f"{root}/ck"))
    got = {(r.i94port, r.arrival_date): r.n for r in streaming.read_daily_port_counts(spark, f"{root}/t").collect()}
    exp_df = (
        raw.where(F.col("i94port").isNotNull() & F.col("arrdate").isNotNull())
        .groupBy("i94port", sas_date("arrdate").alias("arrival_date"))
        .agg(F.countDistinct("cicid").alias("n"))
    )
    expected = {(r.i94port, r.arrival_date): r.n for r in exp_df.collect()}
    assert got == expected


def test_replayed_batch_is_not_duplicated(spark, sf0001):
    raw, groups = _drops(spark, sf0001, n_drops=2)
    root = work_dir(spark, "ingest-crash")
    landing = work_dir(spark, "landing-crash")
    groups[0].write.parquet(f"{landing}/drop=0")
    real = streaming.fact_batch_writer(f"{root}/fact")

    def crash_after_writing(batch, batch_id):
        real(batch, batch_id)
        raise RuntimeError("simulated failure after the batch was written")

    stream = streaming.arrival_stream(spark, landing + "/*")
    try:
        streaming.run_until_caught_up(stream.writeStream.foreachBatch(crash_after_writing), f"{root}/ck")
        raise AssertionError("the stream should have failed")
    except Exception as e:  # the failure surfaces as a streaming query exception
        assert "simulated failure" in str(e)
    # restart: the failed batch is replayed, then a second drop arrives
    streaming.ingest_fact(streaming.arrival_stream(spark, landing + "/*"), f"{root}/fact", f"{root}/ck")
    groups[1].write.parquet(f"{landing}/drop=1")
    streaming.ingest_fact(streaming.arrival_stream(spark, landing + "/*"), f"{root}/fact", f"{root}/ck")
    got = streaming.read_ingested_fact(spark, f"{root}/fact")
    assert got.count() == raw.count()
    assert got.select("id").distinct().count() == raw.count()
    assert got.drop("id").exceptAll(fact.fact_columns(raw)).count() == 0


def test_registered_stream_jobs_on_odd_tables(spark, odd):
    from borderstar import jobs

    raw = read_raw_arrivals(spark, f"{odd}/arrivals.parquet")
    counts = jobs.stream_daily_port_counts(spark, odd)
    expected = (
        raw.where(F.col("i94port").isNotNull() & F.col("arrdate").isNotNull())
        .groupBy("i94port", sas_date("arrdate").alias("arrival_date"))
        .agg(F.countDistinct("cicid").alias("n"))
    )
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0
    upserted = jobs.stream_upsert_arrivals(spark, odd)
    assert upserted.exceptAll(cleaning.latest_records(raw)).count() == 0
    ingested = jobs.incremental_ingest_arrivals(spark, odd)
    assert ingested.count() == raw.count() and ingested.select("id").distinct().count() == raw.count()
