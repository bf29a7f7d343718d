"""Dense ids, latest versions and exact repeats, checked against brute force."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.operators import with_dense_id
from borderstar.plans import cleaning, fact
from borderstar.schemas import RAW_ARRIVALS, RAW_NAMES
from borderstar.sources import read_raw_arrivals, work_dir


def _assert_dense(df, col="id", start=0):
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(col).alias("d"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    assert stats.n == stats.d
    assert stats.lo == start and stats.hi == start + stats.n - 1


@pytest.mark.parametrize("files", [1, 3, 7])
def test_dense_ids_whatever_the_files(spark, sf001, files):
    path = work_dir(spark, "ids-split")
    raw = read_raw_arrivals(spark, f"{sf001}/arrivals.parquet")
    raw.repartition(files).write.parquet(path)
    numbered = fact.number_rows(spark.read.parquet(path))
    _assert_dense(numbered)
    assert numbered.count() == raw.count()
    # every row keeps its values
    assert numbered.drop("id").exceptAll(raw).count() == 0


def test_dense_ids_from_a_start_table(spark):
    df = spark.range(0, 1000, 1, 5)
    start = spark.createDataFrame([(41,)], "next_id long")
    _assert_dense(with_dense_id(df, "id2", start), "id2", 41)
    assert with_dense_id(spark.range(0, 0), "id").count() == 0


def test_latest_version_brute_force(spark, odd):
    got = jobs.merge_arrival_updates(spark, odd).toPandas()
    raw = pd.read_parquet(f"{odd}/arrivals.parquet")
    added = pd.to_datetime(raw["dtadfile"].where(raw["dtadfile"].str.fullmatch(r"[0-9]{8}", na=False)), format="%Y%m%d", errors="coerce")
    raw = raw.assign(_d=added, _u=(raw["entdepu"] == "U"))
    assert len(got) == raw["cicid"].nunique()
    assert got["cicid"].is_unique
    best = raw.sort_values(["_d", "_u"], na_position="first").groupby("cicid").tail(1)
    key = best.set_index("cicid")[["_d", "_u"]]
    mine = got.assign(
        _d=pd.to_datetime(got["dtadfile"].where(got["dtadfile"].str.fullmatch(r"[0-9]{8}", na=False)), format="%Y%m%d", errors="coerce"),
        _u=(got["entdepu"] == "U"),
    ).set_index("cicid")[["_d", "_u"]]
    joined = key.join(mine, rsuffix="_got")
    assert ((joined["_d"] == joined["_d_got"]) | (joined["_d"].isna() & joined["_d_got"].isna())).all()
    assert (joined["_u"] == joined["_u_got"]).all()


def test_latest_version_picks_update_on_same_day(spark):
    # invented records: one id with a plain and an updated version on the same day, one with an unreadable date
    rows = [
        (1.0, "20160105", None, "a"), (1.0, "20160105", "U", "b"), (1.0, "20160104", "U", "c"),
        (2.0, None, None, "x"), (2.0, "2016015", None, "y"), (2.0, "20160101", None, "z"), (2.0, "20160101", None, "z"),
    ]
    df = spark.createDataFrame(rows, "cicid double, dtadfile string, entdepu string, visatype string")
    got = {r.cicid: r.visatype for r in cleaning.latest_records(df).collect()}
    assert got == {1.0: "b", 2.0: "z"}


def test_dedupe_keeps_versions(spark, odd):
    raw = read_raw_arrivals(spark, f"{odd}/arrivals.parquet")
    deduped = cleaning.dedupe_records(raw)
    assert deduped.count() == raw.distinct().count()
    assert deduped.select("cicid").distinct().count() == raw.select("cicid").distinct().count()
    assert deduped.columns == RAW_NAMES


def test_rows_of_a_record_are_shuffled_once(spark, capsys):
    raw = spark.createDataFrame([], RAW_ARRIVALS)
    cleaning.version_history(raw).explain()
    plan = capsys.readouterr().out
    assert plan.index("Window") < plan.index("Aggregate") < plan.index("Exchange")  # repeats are merged where the versions meet


def test_history_is_the_same_for_records_with_many_rows(spark, monkeypatch):
    values = [(i % 7 and float(i % 7) or None, f"201601{i % 5 + 1:02}", "U" if i % 3 else None) for i in range(300)]
    raw = spark.createDataFrame([tuple(dict(zip(("cicid", "dtadfile", "entdepu"), v)).get(f.name) for f in RAW_ARRIVALS) for v in values], RAW_ARRIVALS)
    few = sorted(cleaning.version_history(raw).collect(), key=str)
    monkeypatch.setattr(cleaning, "MANY_ROWS", 42)  # some records have more rows, some have fewer
    assert sorted(cleaning.version_history(raw).collect(), key=str) == few and len(few) == len(set(values))
    assert sum(r.is_current for r in few) == 7
