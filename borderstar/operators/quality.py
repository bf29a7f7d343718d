"""Data-quality checks: non-empty tables, key violations and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised by strict checks when a table fails."""


def non_empty_report(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """(table_name, n_rows, passed): passed is true when the table has at least one row.

    With ``strict`` the report is computed once and an error names every failed table. The report has one
    row per table, so bringing it to the driver is bounded.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("passed", F.col("n_rows") >= 1)
    if strict:
        rows = report.collect()
        failed = [r.table_name for r in rows if not r.passed]
        if failed:
            raise DataQualityError("tables without rows: " + ", ".join(failed))
        report = report.sparkSession.createDataFrame(rows, report.schema)
    return report


def key_violations(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """(table_name, key_name, key_value, problem, n_rows) for null and duplicate key values.

    'null' when any key column is null, else 'duplicate' when two or more rows share the key. key_value joins
    the values with '|', a null written as empty.
    """
    key = list(key)
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    return grouped.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("key_name"),
        value.alias("key_value"),
        F.when(any_null, "null").when(F.col("n_rows") > 1, "duplicate").alias("problem"),
        "n_rows",
    ).where(F.col("problem").isNotNull())


def orphan_values(child: DataFrame, child_col, parent: DataFrame, parent_col, relation: str) -> DataFrame:
    """(relation, value, n_rows): non-null child values without a parent, with the child rows holding each.

    The child is aggregated to one row per value first (partially, per map task), so the anti join sees
    distinct values only; the parent key list is deduplicated.
    """
    c = F.col(child_col) if isinstance(child_col, str) else child_col
    p = F.col(parent_col) if isinstance(parent_col, str) else parent_col
    values = child.select(c.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    keys = parent.select(p.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.join(keys, "_v", "left_anti").select(
        F.lit(relation).alias("relation"), F.col("_v").cast("string").alias("value"), "n_rows"
    )
