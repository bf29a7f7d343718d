"""Counts and column profiles.

All profiles read the table once: the columns are unpivoted into (column, value) pairs and grouped in one
aggregation, instead of running one query per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def row_count(df: DataFrame, alias: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def value_counts(df: DataFrame, col: str, alias: str = "n") -> DataFrame:
    """Rows per distinct value of ``col`` (null is a group), most frequent first, then by value, null last."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias(alias))
        .orderBy(F.col(alias).desc(), F.col(col).asc_nulls_last())
    )


def _is_missing(df: DataFrame, c: str):
    t = df.schema[c].dataType
    if isinstance(t, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_null, n_rows): one row per column; NaN counts as null, empty text does not."""
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(columns)]
    )
    return counts.select(F.inline(pairs), F.col("_rows").alias("n_rows"))


def profile_columns(df: DataFrame, exclude: Sequence[str] = (), k: int = 100) -> DataFrame:
    """The ``k`` most frequent values of every column not in ``exclude``.

    Output (column_name, text_value, number_value, n, rank): text columns fill text_value, numeric columns
    number_value. Ties rank by value ascending (numbers numerically), null last. The top-k filter is applied
    per map task before the shuffle to the window, so near-unique columns do not move all their values.
    """
    cols = [f for f in df.schema.fields if f.name not in set(exclude)]
    entries = []
    for f in cols:
        numeric = isinstance(f.dataType, NumericType)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                (F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")).alias("text_value"),
                (F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")).alias("number_value"),
            )
        )
    pairs = df.select(F.inline(F.array(*entries)))
    counts = pairs.groupBy("column_name", "text_value", "number_value").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("column_name").orderBy(
        F.col("n").desc(), F.col("number_value").asc_nulls_last(), F.col("text_value").asc_nulls_last()
    )
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

