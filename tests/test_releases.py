"""Loads that stop and go on, ids in a given order, and tables that appear together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.operators import read_numbered, write_in_order
from borderstar.operators.quality import DataQualityError
from borderstar.plans import releases
from borderstar.plans.star import STAR_TABLES
from borderstar.sources import read_raw_arrivals, read_table, work_dir
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("files", [1, 3, 7])
def test_ordered_ids_whatever_the_files(spark, files):
    """A third of all rows are equal, others differ only in their last column, and there are nulls and NaN."""
    rows = [(1.0, "same", 0)] * 500 + [(2.0, "b", i) for i in range(500)] + [(None, None, 7), (float("nan"), "é", 1), (float("nan"), None, 1)] + [(0.5, "~", i % 5) for i in range(490)]
    path = work_dir(spark, "ordered")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if there were more rows
    write_in_order(spark.createDataFrame(rows[::-1], "a double, b string, c int").repartition(files), ["a", "b", "c"], path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = sorted((r.id, repr(r.a), r.b, r.c) for r in read_numbered(spark, path, start=5).collect())

    def key(row):
        a, b, c = row
        return (a is not None, a != a, a if a == a and a is not None else 0, b is not None, (b or "").encode(), c)

    assert found == [(i, repr(a), b, c) for i, (a, b, c) in enumerate(sorted(rows, key=key), 5)]
    places = spark.read.parquet(path).where("a = 1").groupBy("_dense_part").count()
    assert places.count() > 1  # equal rows are spread over tasks


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_recovered_load_equals_reference(spark, request, which):
    d = request.getfixturevalue(which)
    got = jobs.recover_star_load(spark, d)
    assert_same_rows(spark_rows(got), duck_rows(duck(d), releases.PUBLISHED_FACT_SQL, got.columns))


def _inputs(spark, d):
    return [read_raw_arrivals(spark, f"{d}/arrivals.parquet"), *(read_table(spark, d, t) for t in ["label_lines", "visa_types", "airlines", "demographics"])]


def test_load_goes_on_and_publishes_together(spark, sf0001):
    root, inputs = work_dir(spark, "releases-test"), _inputs(spark, sf0001)
    first = [inputs[0].where("i94mon = 1"), *inputs[1:]]
    assert releases.load_release(spark, *first, root, "january")
    old = {t: releases.read_current(spark, root, t).count() for t in STAR_TABLES}
    for i, step in enumerate(releases.STEPS):
        assert not releases.load_release(spark, *inputs, root, "all months", step)
        assert releases.finished_steps(spark, root, "all months") == releases.STEPS[: i + 1]
        assert {t: releases.read_current(spark, root, t).count() for t in STAR_TABLES} == old
    # finished steps are not repeated: the input is not read any more
    gone = [df.select(*[F.raise_error(F.lit("read again")).cast(f.dataType).alias(f.name) for f in df.schema]) for df in inputs]
    assert releases.load_release(spark, *gone, root, "all months")
    assert releases.current_release(spark, root) == "all months"
    unbroken = work_dir(spark, "releases-test")
    releases.load_release(spark, *[df.repartition(5) for df in inputs], unbroken, "x")
    for t in STAR_TABLES:
        a, b = (releases.read_current(spark, r, t) for r in (root, unbroken))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_empty_table_is_not_published(spark, sf0001):
    root, inputs = work_dir(spark, "releases-test"), _inputs(spark, sf0001)
    with pytest.raises(DataQualityError, match="airlines"):
        releases.load_release(spark, *inputs[:3], inputs[3].limit(0), inputs[4], root, "x")
    assert releases.current_release(spark, root) is None


def test_interrupted_write_is_repeated(spark, sf0001):
    """The sort breaks off after its folder was begun; the next load replaces what it left."""
    root, inputs = work_dir(spark, "releases-test"), _inputs(spark, sf0001)
    releases.load_release(spark, *inputs, root, "x", "dimensions")
    inputs[0].limit(5).write.parquet(f"{root}/x/arrivals_in_order")
    assert releases.load_release(spark, *inputs, root, "x")
    assert releases.read_current(spark, root, "immigration").count() == inputs[0].count()
