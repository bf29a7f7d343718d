"""SAS transport files: decoding, staging, and appending each delivery to the fact once."""

from __future__ import annotations

import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.plans import catalog, deliveries, fact
from borderstar.schemas import RAW_ARRIVALS, STAGED_ARRIVALS
from borderstar.sources import read_raw_arrivals, read_table, transport, work_dir
from tests.xport import write_xport

COLUMNS = [(f.name, "num" if f.dataType.simpleString() == "double" else "char", 12) for f in RAW_ARRIVALS.fields]


def export(tmp_path, rows, columns=COLUMNS) -> bytes:
    """A transport file with the given values, made up for the test, and missing ones elsewhere."""
    path = tmp_path / "export.xpt"
    write_xport(str(path), columns, [tuple(r.get(c) for c, _, _ in columns) for r in rows])
    return path.read_bytes()


def files(spark, *contents):
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(contents)], "file_id bigint, content binary")


def test_values_survive(spark, tmp_path):
    rows = [
        {"cicid": float(i), "arrdate": 20490.5, "i94bir": 0.0, "biryear": -0.1, "admnum": 55512345678.0, "i94port": " a b", "fltno": ""}
        for i in range(300)  # more than one block
    ]
    reordered = [("batchno", "char", 3), *reversed(COLUMNS)]
    df = transport.read_observations(files(spark, export(tmp_path, rows, reordered), export(tmp_path, []), None), RAW_ARRIVALS)
    got = df.orderBy("row_no").collect()
    assert [(r.file_id, r.row_no, r.cicid) for r in got] == [(1, i, float(i)) for i in range(300)]
    assert {(r.arrdate, r.i94bir, r.biryear, r.admnum, r.i94port, r.fltno, r.i94yr) for r in got} == {
        (20490.5, 0.0, -0.1, 55512345678.0, " a b", None, None)
    }


@pytest.mark.parametrize("content", [None, b"", b"no transport file" * 100])
def test_wrong_files_fail(spark, tmp_path, content):
    content = export(tmp_path, [{"cicid": 1.0}], COLUMNS[1:]) if content is None else content
    with pytest.raises(Exception, match="SAS"):
        transport.read_observations(files(spark, content), RAW_ARRIVALS).collect()


def test_staged_exports_match_another_reader(spark, sf0001):
    staged = jobs.convert_sas_arrivals(spark, sf0001)
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in STAGED_ARRIVALS]
    expected = []
    for row in read_table(spark, sf0001, "sas_exports").collect():
        table = pd.read_sas(io.BytesIO(bytes(row.content)), format="xport", encoding="latin-1").rename(columns=str.lower)
        expected += table[["cicid", "admnum", "i94port"]].itertuples(index=False, name=None)
    assert sorted(expected) == sorted(map(tuple, staged.select("cicid", "admnum", "i94port").collect()))


def test_each_delivery_is_appended_once(spark, sf0001):
    n = read_raw_arrivals(spark, f"{sf0001}/arrivals.parquet").count()
    report = sorted(jobs.load_sas_deliveries(spark, sf0001).collect())
    for r in report:
        assert (r.first_id, r.last_id) == (n, n + r.n_rows - 1)
        n += r.n_rows
    assert len(report) == read_table(spark, sf0001, "sas_exports").count()


def test_broken_off_delivery_is_loaded_again(spark, tmp_path):
    root = work_dir(spark, "broken-off")
    raw = spark.createDataFrame([(1.0, *[None] * 27)], RAW_ARRIVALS)
    deliveries.begin_fact(spark, root, raw)
    exports = files(spark, export(tmp_path, [{"cicid": 1.0}] * 3), export(tmp_path, []), export(tmp_path, [{"cicid": 2.0}] * 2))
    # rows of a load that ended before it was logged
    left = fact.build_fact(raw, start=1).withColumn("delivery", F.lit("3"))
    left.write.mode("append").partitionBy("delivery").parquet(f"{root}/fact")
    assert deliveries.read_fact(spark, root).count() == 1
    assert deliveries.append_sas_deliveries(spark, root, exports.where("file_id < 3")) == 2
    assert deliveries.append_sas_deliveries(spark, root, exports) == 1
    assert deliveries.append_sas_deliveries(spark, root, exports) == 0
    assert sorted(r.id for r in deliveries.read_fact(spark, root).collect()) == list(range(6))
    assert sorted(map(tuple, deliveries.delivery_report(spark, root, exports).collect())) == [(1, 3, 1, 3), (2, 0, None, None), (3, 2, 4, 5)]


def test_reset_leaves_no_rows(spark, sf0001):
    report = {r.table_name: r for r in jobs.create_star_tables(spark, sf0001).collect()}
    assert list(report) == list(catalog.STAR_SCHEMA)
    assert report["modes"].definition == "mode_id int, mode_name string"
    assert {t for t, r in report.items() if r.n_kept} == {"visa_types", "airlines", "demographics"}
    assert {r.n_after_reset for r in report.values()} == {0}


def test_positional_insert_continues_ids(spark, sf0001):
    rows = jobs.insert_fact_positional(spark, sf0001).select("id", "i94visa_id").orderBy("id").collect()
    assert [r.id for r in rows] == list(range(len(rows)))
    is_business = [r.i94visa_id == 1 for r in rows]
    assert is_business == sorted(is_business, reverse=True)
