"""Top-k per group and peak/valley flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark cut each group to k rows inside every task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def flag_extremes(df: DataFrame, group: Sequence[str], value: str = "n") -> DataFrame:
    """Add is_peak / is_valley: ``value`` equals the largest / smallest in its group; ties all flagged."""
    w = Window.partitionBy(*group)
    return df.withColumn("is_peak", F.col(value) == F.max(value).over(w)).withColumn(
        "is_valley", F.col(value) == F.min(value).over(w)
    )
