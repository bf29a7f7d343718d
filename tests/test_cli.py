"""The command line runs a job and writes its result."""

from __future__ import annotations

from borderstar.__main__ import job_names, main
from borderstar.sources import work_dir


def test_cli_writes_result(spark, sf0001):
    assert "top_ports_by_origin" in job_names() and "load_star_schema" in job_names()
    out = work_dir(spark, "cli")
    assert main(["port_value_counts", sf0001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["i94port", "n"]
    assert written.agg({"n": "sum"}).first()[0] == spark.read.parquet(f"{sf0001}/arrivals.parquet").count()
