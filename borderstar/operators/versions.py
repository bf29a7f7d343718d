"""Exact repeats and record versions.

Both combine rows inside each map task before the shuffle, so a row or key repeated very often never gathers in one
task. Distinct rows are hashed; latest versions compare whole rows, which Spark aggregates by sorting: two versions can
tie in all but their last column, and every report has to pick the same one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; all columns compared, null equal to null."""
    return df.distinct()


def latest_versions(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """For each ``key`` value keep the row that is greatest by ``order`` (nulls lowest).

    Ties on ``order`` are broken by the row's own values, so the choice is deterministic and exact repeats
    count once. Implemented as ``max`` over a struct, which aggregates partially before the shuffle.
    """
    cols = df.columns
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    best = df.groupBy(key).agg(F.max(rank).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])
