"""Star-schema loads that can stop anywhere and go on from there, and whose tables appear together.

A load writes its tables below ``<root>/<release>``. Each finished step is noted in ``<root>/steps``, and a load that is started
again skips the steps noted for its release. When all tables have rows, one line in ``<root>/published`` makes them the
current ones. Readers look there for the newest release, so they see all old tables until then and all new ones after;
the tables of earlier releases stay where they are.

The fact's ids follow the order of the raw rows, so they don't depend on where a load stopped or how its input was split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderstar.operators import read_numbered, write_in_order
from borderstar.operators.quality import non_empty_report
from borderstar.plans.dimensions import dimension_tables
from borderstar.plans.fact import fact_expressions, read_partitioned_fact, write_months
from borderstar.plans.staging import stage_arrivals
from borderstar.plans.star import STAR_TABLES
from borderstar.schemas import FACT_NAMES, RAW_NAMES
from borderstar.sources import write_all

#: The steps of a load, in order.
STEPS = ["staging", "dimensions", "order", "fact"]
#: The fact's ids follow these columns of the raw arrivals.
ID_ORDER = ["i94yr", "i94mon", "cicid", *(c for c in RAW_NAMES if c not in ("i94yr", "i94mon", "cicid"))]

_STEPS_SCHEMA = "release string, step string"
_PUBLISHED_SCHEMA = "number long, release string"


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a small log, which is started if there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _note(spark: SparkSession, path: str, schema: str, row: tuple) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def finished_steps(spark: SparkSession, root: str, release: str) -> list[str]:
    """The steps that need not be repeated for a release."""
    done = {step for step, in _log(spark, f"{root}/steps", _STEPS_SCHEMA).where(F.col("release") == release).select("step").collect()}
    return [step for step in STEPS if step in done]


def load_release(
    spark: SparkSession, raw: DataFrame, label_lines: DataFrame, visa_types: DataFrame, airlines: DataFrame,
    demographics: DataFrame, root: str, release: str, last_step: str | None = None,
) -> bool:
    """Loads the ten tables of ``release`` below ``root`` and publishes them; returns whether they are published.

    With ``last_step`` the load ends after that step, and a further call goes on from there. The same release must get the
    same input each time. If a table has no rows, the load fails with ``DataQualityError`` and nothing is published. A release
    that is published already stays as it is.
    """
    folder = f"{root}/{release}"

    def fact() -> None:
        write_months(read_numbered(spark, f"{folder}/arrivals_in_order").select(*FACT_NAMES), f"{folder}/immigration")

    def dimensions() -> None:
        tables = dimension_tables(label_lines, visa_types, airlines, demographics)
        write_all({f"{folder}/{name}": table for name, table in tables.items()})

    steps: dict[str, Callable[[], None]] = {
        "staging": lambda: write_all({f"{folder}/immigration_staging": stage_arrivals(raw)}),
        "dimensions": dimensions,
        "order": lambda: write_in_order(raw, ID_ORDER, f"{folder}/arrivals_in_order", fact_expressions()),
        "fact": fact,
    }
    done = finished_steps(spark, root, release)
    for step in STEPS:
        if step not in done:
            steps[step]()
            _note(spark, f"{root}/steps", _STEPS_SCHEMA, (release, step))
        if step == last_step:
            return False
    published = _log(spark, f"{root}/published", _PUBLISHED_SCHEMA)
    if published.where(F.col("release") == release).isEmpty():
        non_empty_report({name: _table(spark, folder, name) for name in STAR_TABLES}, strict=True)
        number = published.agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
        _note(spark, f"{root}/published", _PUBLISHED_SCHEMA, (number, release))
    return True


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name == "immigration":
        return read_partitioned_fact(spark, f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


def current_release(spark: SparkSession, root: str) -> str | None:
    """The release that readers see now; none before the first is published."""
    newest = _log(spark, f"{root}/published", _PUBLISHED_SCHEMA).agg(F.max_by("release", "number")).first()
    return newest[0]


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the ten tables as last published. To read several that belong together, get ``current_release`` once."""
    release = current_release(spark, root)
    if release is None:
        raise ValueError(f"no release is published in {root}")
    return read_release(spark, root, release, table)


def read_release(spark: SparkSession, root: str, release: str, table: str) -> DataFrame:
    """One of the ten tables of a published release."""
    return _table(spark, f"{root}/{release}", table)


# Reference for the published fact in DuckDB SQL: ids by the order of the raw rows.
PUBLISHED_FACT_SQL = f"""
WITH numbered AS (SELECT row_number() OVER (ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in ID_ORDER)}) - 1 AS id, * FROM arrivals)
SELECT id, TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr, TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon,
       TRY_CAST(trunc(i94cit) AS INTEGER) AS i94cit_id, TRY_CAST(trunc(i94res) AS INTEGER) AS i94res_id, i94port AS i94port_id,
       DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrdate, TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode_id,
       i94addr AS i94addr_id, DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS depdate,
       TRY_CAST(trunc(i94bir) AS INTEGER) AS i94bir, TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa_id, visapost, entdepa, entdepd,
       TRY_CAST(trunc(biryear) AS INTEGER) AS biryear, gender, airline AS airline_id, fltno, visatype AS visatype_id
FROM numbered
"""
