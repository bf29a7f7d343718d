"""Dense surrogate ids without a single-task global sort.

A global ``row_number()`` would pull every row into one task. Instead each row is numbered inside its input
partition (``monotonically_increasing_id`` holds the row's position in its lower 33 bits) and shifted by the
number of rows in all earlier partitions. The offsets come from a tiny table with one row per partition, so
broadcasting it is bounded by the partition count, not by the data.

The input must be reproducible partition by partition (a file scan, or a plan of narrow steps over one), so
that the counting pass and the numbering pass see the same partitions; every row then gets exactly one id and
the ids cover ``start`` .. ``start + n - 1`` whatever the number of files or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART, _POS, _N, _OFFSET = "_dense_part", "_dense_pos", "_dense_n", "_dense_offset"


def with_dense_id(df: DataFrame, id_col: str = "id", start=0) -> DataFrame:
    """Add ``id_col``: unique bigint ids covering start .. start + n - 1 with no gaps.

    ``start`` is an int or a one-row, one-column DataFrame holding it (for example the next id after an
    existing table's maximum), so that the start never passes through the driver.
    """
    return _shifted(df.select("*", *_places()), df.columns, id_col, start)


def write_in_order(df: DataFrame, order_by: Sequence[str], path: str, columns: Sequence[Column | str] = ("*",)) -> None:
    """Writes ``columns`` of ``df`` to ``path``, sorted by ``order_by`` across all files, for ``read_numbered``.

    Nulls come first and NaN last. The rows are dealt to tasks by ranges of ``order_by`` and, within equal values, of
    their place in the input, so a value that a large share of all rows have is spread over many tasks.
    """
    order = [*order_by, _POS]
    ranged = df.withColumn(_POS, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.drop(_POS).select(*columns, *_places()).write.mode("overwrite").parquet(path)


def read_numbered(spark: SparkSession, path: str, id_col: str = "id", start=0) -> DataFrame:
    """The rows that ``write_in_order`` wrote to ``path``, with ids from ``start`` in their order.

    Rows that differ in the columns they were ordered by have the same ids however the input was split or ordered.
    """
    rows = spark.read.parquet(path)
    return _shifted(rows, [c for c in rows.columns if c not in (_PART, _POS)], id_col, start)


def _places() -> tuple[Column, Column]:
    """Each row's partition and its position there."""
    partition = F.spark_partition_id()
    return partition.alias(_PART), (F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33)).alias(_POS)


def _shifted(tagged: DataFrame, cols: Sequence[str], id_col: str, start) -> DataFrame:
    """Ids from each row's partition and position, and the number of rows in the partitions before."""
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).cast("long").alias(_N))
    # The start enters as a pseudo partition -1 whose "row count" is the start, so the running sum adds it.
    if isinstance(start, DataFrame):
        first = start.select(F.lit(-1).alias(_PART), F.col(start.columns[0]).cast("long").alias(_N))
    else:
        first = counts.sparkSession.range(1).select(F.lit(-1).alias(_PART), F.lit(int(start)).cast("long").alias(_N))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.unionByName(first)
        .select(_PART, F.coalesce(F.sum(_N).over(before), F.lit(0)).cast("long").alias(_OFFSET))
        .where(F.col(_PART) >= 0)
    )
    return tagged.join(F.broadcast(offsets), _PART).select(
        *[F.col(c) for c in cols], (F.col(_OFFSET) + F.col(_POS)).cast("long").alias(id_col)
    )
