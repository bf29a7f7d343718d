"""Broadcast only what is proven small.

A dimension is broadcast when a row count proves it small: either its own count, or the count of the table it
is derived from when it cannot have more rows than that table (each code-list entry is one line of the
code-list text). Above the limit the join is left to Spark's planner, which shuffles both sides instead.
Counting a Parquet table reads only its footers, so the check is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def is_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1`` of them)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, bound_by: DataFrame | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when ``bound_by`` (``df`` itself by default) has at most ``max_rows`` rows.

    Pass as ``bound_by`` a table that ``df`` cannot outgrow, such as the source it was filtered or parsed
    from; then the check does not evaluate ``df``'s own plan.
    """
    return F.broadcast(df) if is_bounded(bound_by if bound_by is not None else df, max_rows) else df


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """``df`` with a broadcast hint when ``small`` has been established by one of the checks above."""
    return F.broadcast(df) if small else df


# Largest number of keys that ``with_join_hint`` broadcasts; a hash table of them takes some 20 MB.
MAX_BROADCAST_KEYS = 200_000


def with_join_hint(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``keys``, to filter a large table by, with a hint to broadcast them if they are few and to sort and merge otherwise.

    Counts them first. Without a hint, Spark may find out that they are few or none only after it has shuffled the large
    table. It then gives out the shuffled rows by the tasks that wrote them, and one task can get most of the table.
    """
    few = keys.count() <= (MAX_BROADCAST_KEYS if max_rows is None else max_rows)
    return keys.hint("broadcast" if few else "merge")
