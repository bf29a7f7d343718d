"""Loads and writes: staging, partitioned round trips, typed lists, the star schema, appends and backfills."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.operators import drop_null_rows
from borderstar.operators.quality import DataQualityError, non_empty_report
from borderstar.plans import cleaning, dimensions, fact, labels, staging, star
from borderstar.plans.dimensions import read_demographics_export, write_demographics_export
from borderstar.schemas import DEMOGRAPHICS, FACT_NAMES, RAW_NAMES, STAGED_ARRIVALS
from borderstar.sources import read_raw_arrivals, read_table, work_dir


def test_convert_raw_arrivals(spark, sf001):
    raw = read_raw_arrivals(spark, f"{sf001}/arrivals.parquet")
    n, staged = staging.convert_raw_arrivals(spark, raw, work_dir(spark, "staged") + "/t")
    assert n == raw.count() == staged.count()
    assert staged.schema == STAGED_ARRIVALS
    keep = [c for c in RAW_NAMES if c not in ("arrdate", "depdate", "dtaddto")]
    assert staged.select(*keep).exceptAll(raw.select(*keep)).count() == 0
    with pytest.raises(ValueError):
        staging.stage_arrivals(raw.drop("visatype"))
    with pytest.raises(ValueError):
        staging.stage_arrivals(raw.withColumn("i94yr", F.col("i94yr").cast("int")))


def test_partitioned_port_codes_stay_text(spark):
    # invented ports whose codes look numeric, plus a padded code and a null
    rows = [("007", 1.0), ("888", 2.0), ("007", 3.0), ("AB ", 4.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "i94port string, cicid double")
    back = staging.write_by_port(spark, df, work_dir(spark, "ports-rt"))
    counts = {r.i94port: r.n for r in back.groupBy("i94port").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"007": 2, "888": 1, "AB ": 1, None: 1}


def test_write_arrivals_by_port_law(spark, sf001):
    got = {r.i94port: r.n for r in jobs.write_arrivals_by_port(spark, sf001).collect()}
    direct = {r.i94port: r["count"] for r in read_table(spark, sf001, "arrivals").groupBy("i94port").count().collect()}
    assert got == direct


def test_typed_list_load_fails_on_bad_value(spark, sf001):
    demo = read_table(spark, sf001, "demographics")
    bad = demo.withColumn("count", F.when(F.col("city") == F.col("city"), F.lit("many")).cast("string"))
    out = work_dir(spark, "lists-bad")
    with pytest.raises(Exception):
        dimensions.load_dimension_tables(spark, {"visa_types": read_table(spark, sf001, "visa_types"), "demographics": bad}, out)
    import os

    local = out.replace("file:", "")
    assert not os.path.exists(local)
    good = dimensions.load_dimension_tables(spark, {"demographics": demo}, work_dir(spark, "lists-good"))
    assert good.first().n_rows == demo.count()


def test_demographics_export_round_trip(spark, odd):
    demo = read_table(spark, odd, "demographics")
    path = work_dir(spark, "demo-export")
    dimensions.write_demographics_export(demo, path)
    header = spark.read.text(path).where(F.col("value").startswith("City;")).first()
    assert header is not None and header.value.split(";")[2] == "Median Age"
    back = dimensions.read_demographics_export(spark, path)
    assert back.schema == DEMOGRAPHICS
    assert back.exceptAll(demo).count() == 0 and demo.exceptAll(back).count() == 0


def test_non_empty_strict(spark):
    empty = spark.range(0).toDF("x")
    report = {r.table_name: (r.n_rows, r.passed) for r in non_empty_report({"a": spark.range(3), "b": empty}).collect()}
    assert report == {"a": (3, True), "b": (0, False)}
    with pytest.raises(DataQualityError):
        non_empty_report({"a": spark.range(3), "b": empty}, strict=True)


def test_load_star_schema_twice(spark, sf0001):
    out = work_dir(spark, "star-twice")
    args = [read_raw_arrivals(spark, f"{sf0001}/arrivals.parquet")] + [
        read_table(spark, sf0001, t) for t in ["label_lines", "visa_types", "airlines", "demographics"]
    ]
    first = {r.table_name: r.n_rows for r in star.load_star_schema(spark, *args, out_dir=out).collect()}
    second = {r.table_name: (r.n_rows, r.passed) for r in star.load_star_schema(spark, *args, out_dir=out, strict=True).collect()}
    assert set(first) == set(star.STAR_TABLES)
    assert {k: v[0] for k, v in second.items()} == first
    n = args[0].count()
    assert first["immigration"] == first["immigration_staging"] == n
    fact_table = spark.read.parquet(f"{out}/immigration")
    assert fact_table.agg(F.countDistinct("id"), F.min("id"), F.max("id")).first() == (n, 0, n - 1)


def test_append_month_laws(spark, sf001):
    table = jobs.append_arrivals_month(spark, sf001)
    raw = read_raw_arrivals(spark, f"{sf001}/arrivals.parquet")
    n = raw.count()
    assert table.columns == FACT_NAMES
    assert table.agg(F.countDistinct("id"), F.min("id"), F.max("id")).first() == (n, 0, n - 1)
    earlier_max = table.where(~F.col("i94mon").eqNullSafe(12)).agg(F.max("id")).first()[0]
    later_min = table.where(F.col("i94mon") == 12).agg(F.min("id")).first()[0]
    assert later_min > earlier_max


def test_backfill_replaces_only_its_month(spark, sf001):
    got = jobs.backfill_arrival_month(spark, sf001)
    raw = read_raw_arrivals(spark, f"{sf001}/arrivals.parquet")
    month = raw.where((F.col("i94yr") == 2016) & (F.col("i94mon") == 6))
    assert got.count() == month.count()
    assert got.select("id").distinct().count() == got.count()
    expected = fact.fact_columns(month)
    assert got.drop("id").exceptAll(expected).count() == 0


def test_quarantine_law(spark, odd):
    raw = read_raw_arrivals(spark, f"{odd}/arrivals.parquet")
    states = labels.build_states(labels.extract_value_labels(read_table(spark, odd, "label_lines")))
    report, quarantined = cleaning.quarantine(spark, raw, states, work_dir(spark, "quarantine-test"))
    counts = {r.outcome: r.n_rows for r in report.collect()}
    assert counts["clean"] + counts["quarantined"] == raw.count()
    assert quarantined.count() == counts["quarantined"]
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= set(cleaning.QUARANTINE_REASONS)
    mapped = cleaning.map_unlisted_states(raw, states)
    assert mapped.count() == raw.count()
    listed = {r.state_id for r in states.collect()} | {"99"}
    assert {r.i94addr for r in mapped.select("i94addr").distinct().collect()} <= listed


def test_csv_typed_by_position(spark):
    from borderstar.sources import load_csv_typed, read_csv_inferred

    folder = work_dir(spark, "csv-typed").replace("file:", "")
    import os

    os.makedirs(folder)
    # invented list rows: a code with a leading zero, an empty field and an empty quoted field
    with open(f"{folder}/ports.csv", "w") as fh:
        fh.write("code,name,state\n060,,\"\"\nABC,Alder Bay,SA\n")
    schema = "port_id string, port_name string, port_state string"
    rows = [tuple(r) for r in load_csv_typed(spark, f"{folder}/ports.csv", spark.createDataFrame([], schema).schema).collect()]
    assert sorted(rows, key=str) == sorted([("060", None, None), ("ABC", "Alder Bay", "SA")], key=str)
    with open(f"{folder}/modes.csv", "w") as fh:
        fh.write("mode_id,mode_name\n1,Air\nx,Sea\n")
    with pytest.raises(Exception):
        load_csv_typed(spark, f"{folder}/modes.csv", spark.createDataFrame([], "mode_id int, mode_name string").schema).collect()
    inferred = read_csv_inferred(spark, f"{folder}/ports.csv")
    assert inferred.columns == ["code", "name", "state"]


def test_conform_codes_policies(spark):
    from borderstar.operators import conform_codes, drop_null_rows

    # invented codes with a repeated lookup key, a null and a lower-case variant
    df = spark.createDataFrame([("AA", 1), ("aa", 2), (None, 3), ("BB", 4), ("AA", 5)], "code string, v int")
    lookup = spark.createDataFrame([("AA",), ("AA",), ("BB",), (None,)], "key string")
    kept = sorted(r.v for r in conform_codes(df, "code", lookup, "key", "drop").collect())
    assert kept == [1, 4, 5]
    mapped = {r.v: r.code for r in conform_codes(df, "code", lookup, "key", "other", "99").collect()}
    assert mapped == {1: "AA", 2: "99", 3: "99", 4: "BB", 5: "AA"}
    with pytest.raises(ValueError):
        conform_codes(df, "code", lookup, "key", "keep")
    assert drop_null_rows(df, ["code"]).count() == 4


def test_orphan_values_and_key_violations(spark):
    from borderstar.operators import key_violations, orphan_values

    # invented child and parent code lists
    child = spark.createDataFrame([("A",), ("A",), ("Z",), (None,), ("Z",), ("Y",)], "code string")
    parent = spark.createDataFrame([("A", 1), ("A", 2), ("Y", 3), (None, 4)], "key string, v int")
    got = {r.value: r.n_rows for r in orphan_values(child, "code", parent, "key", "code -> parent.key").collect()}
    assert got == {"Z": 2}
    problems = {(r.key_value, r.problem, r.n_rows) for r in key_violations(parent, "parent", ["key"]).collect()}
    assert problems == {("A", "duplicate", 2), ("", "null", 1)}


def test_only_null_makes_a_row_incomplete(spark):
    rows = spark.createDataFrame([(float("nan"), "CA"), (1.0, ""), (None, "CA"), (2.0, None)], "i94mode double, i94addr string")
    assert sorted(r.i94addr for r in drop_null_rows(rows, ["i94mode", "i94addr"]).collect()) == ["", "CA"]


def test_empty_text_survives_the_demographics_export(spark, sf0001):
    table = read_table(spark, sf0001, "demographics").limit(3)
    blank = table.withColumn("state", F.lit("")).union(table.withColumn("state", F.lit(None).cast("string"))).union(table)
    path = work_dir(spark, "demographics-export")
    write_demographics_export(blank, path)
    back = read_demographics_export(spark, path)
    assert back.exceptAll(blank).count() == blank.exceptAll(back).count() == 0
