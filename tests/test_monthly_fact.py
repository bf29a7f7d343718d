"""The current fact kept from monthly deliveries, and the merging of its small files; all rows are made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.operators import joins
from borderstar.plans import monthly, months
from borderstar.schemas import FACT, FACT_NAMES, RAW_ARRIVALS, RAW_NAMES
from borderstar.sources import work_dir

STATES = ["CA", "NY"]


def raw_rows(n=400, seed=1):
    """(delivery, raw row) with repeats, ties, bad rows, unreadable dates and missing ids."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        row = dict.fromkeys(RAW_NAMES)
        row |= {
            "cicid": rng.choice([None, *map(float, range(60))]), "i94yr": rng.choice([2016.0] * 9 + [None]), "i94mon": 4.0, "arrdate": 20550.0,
            "i94mode": rng.choice([1.0] * 9 + [None]), "i94addr": rng.choice(["CA"] * 5 + ["NY", "XX", None]), "i94visa": 2.0,
            "dtadfile": rng.choice(["20160401", "20160402", "20160403", "soon", None]), "entdepu": rng.choice(["U", None]), "i94bir": rng.choice([20.0, 30.0, None]),
        }
        out.append((rng.choice("abc"), row))
    return out + out[:20]


def expected(rows):
    """The current rows by plain comparison: (cicid, state, age)."""
    def rank(r):
        date = r["dtadfile"] if (r["dtadfile"] or "").isdigit() else ""
        return date, r["entdepu"] == "U", r["i94addr"], -1 if r["i94bir"] is None else r["i94bir"]

    best = {}
    for _, r in rows:
        if r["i94yr"] and r["i94mode"] and r["i94addr"] in STATES:
            best[r["cicid"]] = max(best.get(r["cicid"], r), r, key=rank)
    return Counter((i, r["i94addr"], r["i94bir"]) for i, r in best.items())


def frame(spark, rows):
    return spark.createDataFrame([(*[r[c] for c in RAW_NAMES], d) for d, r in rows], RAW_ARRIVALS.simpleString()[7:-1].replace(":", " ") + ", delivery string")


def current(spark, root):
    return Counter((r.cicid, r.i94addr_id, r.i94bir) for r in monthly.read_current(spark, root).collect())


@pytest.fixture(scope="module")
def states(spark):
    return spark.createDataFrame([(s,) for s in STATES], "state_id string")


@pytest.mark.parametrize("loads", [["abc"], ["a", "b", "c"], ["c", "ab"]])
def test_current_rows_equal_plain_comparison(spark, states, loads):
    rows, root = raw_rows(), work_dir(spark, "monthly-test")
    monthly.begin(spark, root)
    for load in loads:
        part = frame(spark, [r for r in rows if r[0] in load])
        assert monthly.load_deliveries(spark, root, part, states) == len(load)
        assert monthly.load_deliveries(spark, root, part, states) == 0  # offered again
    assert current(spark, root) == expected(rows)
    log = {r.delivery: r for r in monthly.read_log(spark, root).collect()}
    assert {d: r.n_rows for d, r in log.items()} == Counter(d for d, _ in rows)
    assert sum(r.n_new for r in log.values()) == len(expected(rows))
    assert sum(r.n_quarantined for r in log.values()) == monthly.read_quarantined(spark, root).where("reason IS NOT NULL").count() > 0
    assert log[loads[0][0]].n_replaced == 0 < sum(r.n_replaced for r in log.values())


def test_a_broken_load_changes_nothing_and_can_be_repeated(spark, states, monkeypatch):
    rows, root = raw_rows(seed=2), work_dir(spark, "monthly-test")
    first, rest = [r for r in rows if r[0] == "a"], [r for r in rows if r[0] != "a"]
    monthly.begin(spark, root)
    monthly.load_deliveries(spark, root, frame(spark, first), states)
    with monkeypatch.context() as m:
        m.setattr(monthly, "_CHANGES", "no schema")  # stops after the new versions and changes are written
        m.setattr(monthly, "_current_versions", lambda s, r: s.createDataFrame([], monthly._VERSIONS))
        with pytest.raises(Exception):
            monthly.load_deliveries(spark, root, frame(spark, rest), states)
    assert current(spark, root) == expected(first)
    assert monthly.load_deliveries(spark, root, frame(spark, rest), states) == 2
    assert current(spark, root) == expected(rows)


def test_versions_are_not_shuffled_to_leave_out_few(spark, states):
    rows, root = raw_rows(seed=3), work_dir(spark, "monthly-test")
    monthly.begin(spark, root)
    monthly.load_deliveries(spark, root, frame(spark, [r for r in rows if r[0] == "a"]), states)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of outdated versions came from large files
    try:
        plan = monthly.read_current(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_many_changed_records_are_merged(spark, states, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    rows, root = raw_rows(seed=4), work_dir(spark, "monthly-test")
    monthly.begin(spark, root)
    for load in "abc":
        monthly.load_deliveries(spark, root, frame(spark, [r for r in rows if r[0] == load]), states)
    plan = monthly.read_current(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert current(spark, root) == expected(rows)


def test_deliveries_of_the_tables(spark, sf0001):
    got = jobs.process_monthly_deliveries(spark, sf0001)
    assert got.columns == ["cicid", *[c for c in FACT_NAMES if c != "id"]]
    assert got.count() == got.select("cicid").distinct().count() > 0


def fact_rows(spark, n, seed):
    rng, day = random.Random(seed), datetime.date(2016, 1, 1)
    values = {"id": lambda: rng.randint(0, 50), "i94yr": lambda: rng.choice([2016, 2017, None]), "i94mon": lambda: rng.choice([1, 2, None]), "arrdate": lambda: day}
    return spark.createDataFrame([tuple(values.get(c, lambda: None)() for c in FACT_NAMES) for _ in range(n)], FACT)


def test_merged_months_keep_their_rows(spark):
    root = work_dir(spark, "months-test")
    months.begin(spark, root)
    assert months.merge_small_files(spark, root) == 0 and months.month_report(spark, root).count() == 0
    loads = [fact_rows(spark, 300, seed) for seed in (1, 2)]
    for rows in loads:
        months.append_rows(spark, root, rows.repartition(3))
    before = Counter(itertools.chain(*(rows.collect() for rows in loads)))
    assert Counter(months.read_months(spark, root).collect()) == before
    assert months.merge_small_files(spark, root) == 9 and months.merge_small_files(spark, root) == 0
    assert Counter(months.read_months(spark, root).collect()) == before
    report = months.month_report(spark, root).collect()
    assert len(report) == 9 and {r.n_files for r in report} == {1} and sum(r.n_rows for r in report) == 600
    months.append_rows(spark, root, loads[0].where("i94yr = 2016 AND i94mon = 1"))  # only this month is merged again
    assert months.merge_small_files(spark, root) == 1
    assert months.read_months(spark, root).count() == 600 + loads[0].where("i94yr = 2016 AND i94mon = 1").count()


def test_large_months_get_several_equal_files(spark):
    root = work_dir(spark, "months-test")
    months.begin(spark, root)
    months.append_rows(spark, root, fact_rows(spark, 4000, 3).withColumn("i94yr", F.lit(2016)).withColumn("i94mon", F.lit(1)).withColumn("id", F.lit(7).cast("long")).repartition(12))
    size = months.month_files(spark, root).first().n_bytes
    assert months.merge_small_files(spark, root, size // 3) == 1
    assert 3 <= months.month_report(spark, root).first().n_files <= 4 and months.merge_small_files(spark, root, size // 3) == 0
