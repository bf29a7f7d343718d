"""Row filters and code conformance against a lookup list, for any table."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borderstar.operators.joins import maybe_broadcast


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is null; other columns may hold nulls. NaN is not null."""
    return df.where(functools.reduce(Column.__and__, [F.col(c).isNotNull() for c in columns]))


def _codes(lookup: DataFrame, key: str, broadcast: bool) -> DataFrame:
    codes = lookup.select(F.col(key).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return maybe_broadcast(codes, broadcast)


def conform_codes(
    df: DataFrame, column: str, lookup: DataFrame, key: str, policy: str = "drop", other=None, broadcast: bool = False
) -> DataFrame:
    """Conform ``column`` to the codes listed in ``lookup[key]`` (exact match; null is never listed).

    ``policy='drop'`` keeps only rows with a listed code (a semi join, so rows never multiply);
    ``policy='other'`` keeps every row and replaces unlisted codes and nulls by ``other``. The lookup is reduced
    to its distinct codes first; pass ``broadcast`` when it was proven small.
    """
    codes = _codes(lookup, key, broadcast)
    if policy == "drop":
        return df.join(codes, df[column] == F.col("_code"), "left_semi")
    if policy == "other":
        joined = df.join(codes, df[column] == F.col("_code"), "left")
        value = F.when(F.col("_code").isNotNull(), F.col(column)).otherwise(F.lit(other))
        return joined.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])
    raise ValueError(f"unknown policy {policy!r}; use 'drop' or 'other'")


def flag_listed(df: DataFrame, column: str, lookup: DataFrame, key: str, flag: str, broadcast: bool = False) -> DataFrame:
    """All rows of ``df`` plus boolean ``flag``: whether ``column`` is a listed code."""
    codes = _codes(lookup, key, broadcast)
    joined = df.join(codes, df[column] == F.col("_code"), "left")
    return joined.select(*df.columns, F.col("_code").isNotNull().alias(flag))


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as temp view ``view`` and run ``sql`` (which refers to it) in the same session."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql)
