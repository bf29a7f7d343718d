"""Readers and writers: Parquet tables, typed and inferred CSV, SAS exports, and the job work folder."""

from borderstar.sources.tables import (
    read_table,
    read_raw_arrivals,
    check_columns,
    read_csv_inferred,
    load_csv_typed,
    write_parquet,
    write_partitioned,
    write_all,
)
from borderstar.sources.workspace import work_dir

__all__ = [
    "read_table",
    "read_raw_arrivals",
    "check_columns",
    "read_csv_inferred",
    "load_csv_typed",
    "write_parquet",
    "write_partitioned",
    "write_all",
    "work_dir",
]
