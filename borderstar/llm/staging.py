"""Intermediate tables of a job, written where all executors and the driver can read them.

A written table cuts the lineage, so a lost executor costs at most the tasks it was running.
"""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import borderstar
from borderstar.sources.workspace import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the session's checkpoint folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs(batches: Iterable[pd.DataFrame], by: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Splits batches sorted by ``by`` into one frame per key, joining keys that span batches.

    Like grouping with ``applyInPandas``, but without the fixed cost that Spark has for each group.
    """
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[list(by)]
        new = (keys != keys.shift()).any(axis=1).to_numpy()
        starts = [0, *(i for i in new.nonzero()[0].tolist() if i)]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            key = tuple(keys.iloc[start])
            if held and key != last:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:end])
            last = key
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def release_memory() -> None:
    """Gives memory that earlier batches and jobs left unused in this worker back to the system.

    Workers live on between jobs and share an executor's memory with Spark itself.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable on the executors, once per application.

    Needed when neither an installed copy nor ``--py-files`` brings it there.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(borderstar.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def columns_of(schema: str) -> list[str]:
    """The column names of a schema given as text."""
    return [column.split()[0] for column in schema.split(", ")]


def frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Result rows as a frame of plain Python values, in which whole numbers and nulls can stand in one column."""
    return pd.DataFrame(rows, columns=columns_of(schema), dtype=object)


def whole_numbers(column: pd.Series) -> list[int | None]:
    """The values of a column of integers, which pandas holds as floating-point numbers if some are null."""
    return [None if x is None or x != x else int(x) for x in column.tolist()]
