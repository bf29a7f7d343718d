"""The arrival fact: typed, renamed columns and dense surrogate ids.

The fact keeps one row per staged row. Ids are dense from 0 (or after an existing table's largest id), computed
from per-partition counts so no step sorts the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from borderstar.functions import double_to_int, sas_date
from borderstar.operators import with_dense_id
from borderstar.schemas import FACT, FACT_NAMES
from borderstar.sources import write_partitioned

# Source column for each fact column other than id, in table order.
FACT_SOURCES = [
    ("i94yr", "i94yr"), ("i94mon", "i94mon"), ("i94cit_id", "i94cit"), ("i94res_id", "i94res"),
    ("i94port_id", "i94port"), ("arrdate", "arrdate"), ("i94mode_id", "i94mode"), ("i94addr_id", "i94addr"),
    ("depdate", "depdate"), ("i94bir", "i94bir"), ("i94visa_id", "i94visa"), ("visapost", "visapost"),
    ("entdepa", "entdepa"), ("entdepd", "entdepd"), ("biryear", "biryear"), ("gender", "gender"),
    ("airline_id", "airline"), ("fltno", "fltno"), ("visatype_id", "visatype"),
]
_INT_COLUMNS = {"i94yr", "i94mon", "i94cit_id", "i94res_id", "i94mode_id", "i94bir", "i94visa_id", "biryear"}
_DATE_COLUMNS = {"arrdate", "depdate"}


def fact_expressions() -> list[Column]:
    """The 19 typed fact columns (no id) over the columns of raw or staged arrivals."""
    out = []
    for name, src in FACT_SOURCES:
        if name in _INT_COLUMNS:
            out.append(double_to_int(src).alias(name))
        elif name in _DATE_COLUMNS:
            out.append(sas_date(src).alias(name))
        else:
            out.append(F.col(src).alias(name))
    return out


def fact_columns(arrivals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed fact columns (no id) from raw or staged arrivals, after those named in ``keep``; one row per input row."""
    return arrivals.select(*keep, *fact_expressions())


def build_fact(arrivals: DataFrame, start=0) -> DataFrame:
    """The 20-column fact with dense ids from ``start``; ids follow the input's partitions."""
    return with_dense_id(fact_columns(arrivals), "id", start).select(*FACT_NAMES)


def number_rows(arrivals: DataFrame) -> DataFrame:
    """Every input row unchanged plus a dense bigint id from 0."""
    return with_dense_id(arrivals, "id", 0)


def next_id(fact: DataFrame) -> DataFrame:
    """One row holding the id after the largest in ``fact`` (0 for an empty table)."""
    return fact.agg((F.coalesce(F.max("id"), F.lit(-1)) + 1).alias("next_id"))


# The deliveries that a fact table was loaded from are its partitions.
DELIVERY = "delivery"


def start_fact(fact_path: str, rows: DataFrame, delivery: str) -> None:
    """Writes the first delivery of a fact table, replacing any table at ``fact_path``."""
    _write_delivery(build_fact(rows), fact_path, delivery, "overwrite")


def append_delivery(spark: SparkSession, fact_path: str, rows: DataFrame, delivery: str) -> bool:
    """Appends the fact rows of one more delivery, with ids after the current maximum.

    Earlier rows are not rewritten. A delivery that the table already has is skipped, so a repeated load doesn't
    double it, while further deliveries for the same month are added. Returns whether the delivery was new.
    """
    current = read_delivered_fact(spark, fact_path)
    if current.where(F.col(DELIVERY) == delivery).limit(1).count() > 0:
        return False
    _write_delivery(build_fact(rows, start=next_id(current)), fact_path, delivery, "append")
    return True


def _write_delivery(fact: DataFrame, fact_path: str, delivery: str, mode: str) -> None:
    fact.withColumn(DELIVERY, F.lit(delivery)).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(DELIVERY).parquet(fact_path)


def read_delivered_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact's columns and the delivery that each row came with."""
    return spark.read.schema(StructType([*FACT.fields, StructField(DELIVERY, StringType())])).parquet(fact_path)


def replace_month(fact_rows: DataFrame, fact_path: str, year: int, month: int) -> None:
    """Overwrites only the (i94yr, i94mon) partition of the fact at ``fact_path`` with ``fact_rows``.

    The partition's own folder is the target, so other months stay as they are, rerunning gives the same partition,
    and a month without rows ends up empty.
    """
    rows = fact_rows.where((F.col("i94yr") == year) & (F.col("i94mon") == month)).drop("i94yr", "i94mon")
    rows.write.mode("overwrite").parquet(f"{fact_path}/i94yr={year}/i94mon={month}")


def write_months(fact_rows: DataFrame, fact_path: str) -> None:
    """Replaces the fact at ``fact_path``, partitioned by year and month, with few files in each month."""
    write_partitioned(fact_rows, fact_path, ["i94yr", "i94mon"])


def read_partitioned_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """Read a fact stored partitioned by year and month back in table column order."""
    return spark.read.schema(FACT).parquet(fact_path).select(*FACT_NAMES)


# Reference for the fact's columns other than id, in DuckDB SQL over the raw arrivals.
FACT_COLUMNS_SQL = """
SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr, TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon,
       TRY_CAST(trunc(i94cit) AS INTEGER) AS i94cit_id, TRY_CAST(trunc(i94res) AS INTEGER) AS i94res_id,
       i94port AS i94port_id, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrdate,
       TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode_id, i94addr AS i94addr_id,
       DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS depdate, TRY_CAST(trunc(i94bir) AS INTEGER) AS i94bir,
       TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa_id, visapost, entdepa, entdepd,
       TRY_CAST(trunc(biryear) AS INTEGER) AS biryear, gender, airline AS airline_id, fltno, visatype AS visatype_id
FROM arrivals
"""
