"""Creating, filling and dropping the star-schema tables in the session catalog."""

from __future__ import annotations

import pytest

from borderstar.plans import catalog, fact
from borderstar.sources import read_raw_arrivals, work_dir


def test_create_insert_drop(spark, sf0001):
    location = work_dir(spark, "catalog")
    names = catalog.create_tables(spark, "star_test", location)
    assert [n.split(".")[1] for n in names] == list(catalog.STAR_SCHEMA)
    assert catalog.create_tables(spark, "star_test", location) == names  # creating again is harmless
    raw = read_raw_arrivals(spark, f"{sf0001}/arrivals.parquet")
    rows = fact.build_fact(raw)
    shuffled_columns = rows.select(*reversed(rows.columns))
    catalog.insert_rows(shuffled_columns, "star_test.immigration")
    catalog.insert_rows(rows, "star_test.immigration")
    table = spark.table("star_test.immigration")
    assert table.count() == 2 * raw.count()
    assert table.exceptAll(rows.unionByName(rows)).count() == 0
    catalog.insert_rows(rows, "star_test.immigration", overwrite=True)
    assert spark.table("star_test.immigration").count() == raw.count()
    with pytest.raises(ValueError):
        catalog.insert_rows(rows.drop("gender"), "star_test.immigration")
    catalog.drop_tables(spark, "star_test")
    assert not spark.catalog.tableExists("star_test.immigration")
