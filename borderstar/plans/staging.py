"""Raw arrivals to the staged dataset.

Staging keeps all 28 raw columns in export order and every row. Only the two day counts and the admitted-until
date become integers, as the staging table declares them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from borderstar.functions import double_to_int, text_to_int
from borderstar.operators import sql_over_view
from borderstar.schemas import RAW_NAMES, RAW_ARRIVALS
from borderstar.sources import check_columns, write_parquet, write_partitioned

# Name under which the raw input is exposed to SQL during a load.
RAW_VIEW = "immigration_data_table"


def stage_arrivals(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 28 staged columns in fixed order: arrdate, depdate and dtaddto as int, the rest unchanged.

    Columns named in ``keep`` come first, as they are.
    """
    check_columns(raw, RAW_ARRIVALS, "raw arrivals")
    converted = {
        "arrdate": double_to_int("arrdate"),
        "depdate": double_to_int("depdate"),
        "dtaddto": text_to_int("dtaddto"),
    }
    return raw.select(*keep, *[converted[c].alias(c) if c in converted else F.col(c) for c in RAW_NAMES])


def count_with_view(spark: SparkSession, raw: DataFrame, view: str = RAW_VIEW) -> DataFrame:
    """Expose ``raw`` to SQL as ``view`` and count its rows there: one row with n."""
    return sql_over_view(spark, raw, view, f"SELECT count(*) AS n FROM {view}")


def convert_raw_arrivals(spark: SparkSession, raw: DataFrame, out_path: str) -> tuple[int, DataFrame]:
    """Check the raw schema, write the staged dataset over ``out_path`` and read it back.

    The input row count is observed while the staged rows are written, so the input is read once. Returns
    that count and the staged dataset as written.
    """
    raw = check_columns(raw, RAW_ARRIVALS, "raw arrivals")
    seen = Observation("raw_arrivals")
    write_parquet(stage_arrivals(raw.observe(seen, F.count(F.lit(1)).alias("n"))), out_path)
    return seen.get["n"], spark.read.parquet(out_path)


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows, all columns, no order implied."""
    return df.limit(n)


def write_by_port(spark: SparkSession, staged: DataFrame, out_path: str) -> DataFrame:
    """Write the staged rows partitioned by i94port over ``out_path``; read back the port as text.

    Partition values are read back with the schema's types, so codes such as '007' stay text, and rows with a
    null port come back as null. An empty port would too, as folders can't have an empty value; it is written as
    '~', and a port that begins with '~' gets another one in front.
    """
    port = F.col("i94port")
    marked = F.when((port == "") | port.startswith("~"), F.concat(F.lit("~"), port)).otherwise(port)
    write_partitioned(staged.withColumn("i94port", marked), out_path, ["i94port"])
    plain = F.when(port.startswith("~"), port.substr(F.lit(2), F.length(port))).otherwise(port)
    return spark.read.schema(staged.schema).parquet(out_path).withColumn("i94port", plain)


# Reference for the view count in DuckDB SQL.
RAW_ARRIVALS_COUNT_SQL = "SELECT count(*) AS n FROM arrivals"


def _staged_arrivals_sql() -> str:
    from borderstar.schemas import RAW_NAMES

    cast = {
        "arrdate": "TRY_CAST(trunc(arrdate) AS INTEGER) AS arrdate",
        "depdate": "TRY_CAST(trunc(depdate) AS INTEGER) AS depdate",
        "dtaddto": "CASE WHEN regexp_full_match(trim(dtaddto), '[+-]?[0-9]+') THEN TRY_CAST(trim(dtaddto) AS INTEGER) END"
                   " AS dtaddto",
    }
    return "SELECT " + ", ".join(cast.get(c, c) for c in RAW_NAMES) + " FROM arrivals"


# References in DuckDB SQL: the staged rows, and the rows per port read back from the partitioned copy.
STAGED_ARRIVALS_SQL = _staged_arrivals_sql()
ARRIVALS_PER_PORT_SQL = "SELECT i94port, count(*) AS n FROM arrivals GROUP BY i94port"
