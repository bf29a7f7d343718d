"""An arrival fact stored month by month, whose small files can be merged while it is in use.

Every load and every merge writes new files in a folder of its own below ``data``. ``log`` says, for each month, which
folders hold it now; its rows are written last and at once. So a stop midway neither loses nor doubles rows, and readers
see a month either before or after a merge. Merged files replace the earlier ones for readers but don't delete them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from borderstar.schemas import FACT, FACT_NAMES
from borderstar.sources import write_all

FILE_BYTES = 128 << 20
MONTH = ["i94yr", "i94mon"]
LOG_SCHEMA = "step long, folder string, i94yr int, i94mon int, merged boolean"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def _log_months(spark: SparkSession, root: str, months: DataFrame, folder: str, step: int, merged: bool) -> None:
    entries = months.select(F.lit(step).cast("long").alias("step"), F.lit(folder).alias("folder"), *MONTH, F.lit(merged).alias("merged"))
    entries.coalesce(1).write.mode("append").parquet(f"{root}/log")


def begin(spark: SparkSession, root: str) -> None:
    """Starts an empty fact in the new folder ``root``."""
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{root}/log")


def append_rows(spark: SparkSession, root: str, fact_rows: DataFrame) -> None:
    """Adds the rows of one load. Loads and merges of a fact run one after another."""
    step, folder = _next_step(spark, root), uuid.uuid4().hex
    rows = fact_rows.select(*FACT_NAMES)
    rows.write.partitionBy(*MONTH).parquet(f"{root}/data/folder={folder}")
    months = spark.read.schema(rows.schema).parquet(f"{root}/data/folder={folder}").select(*MONTH).distinct()
    _log_months(spark, root, months, folder, step, merged=False)


def _next_step(spark: SparkSession, root: str) -> int:
    return _log(spark, root).agg(F.coalesce(F.max("step") + 1, F.lit(0))).first()[0]


def _folders(spark: SparkSession, root: str) -> DataFrame:
    """The folders that hold each month now: its last merge and the loads since."""
    last_merge = F.max(F.when(F.col("merged"), F.col("step"))).over(Window.partitionBy(*MONTH))
    return _log(spark, root).withColumn("_last", F.coalesce(last_merge, F.lit(0))).where("step >= _last").drop("_last")


def _month_path(root: str, folder: str, year: int | None, month: int | None) -> str:
    parts = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for c, value in zip(MONTH, (year, month))]
    return "/".join([f"{root}/data/folder={folder}", *parts])


def _paths(spark: SparkSession, root: str) -> dict[tuple, list[str]]:
    """For each (year, month) one path for each folder in use."""
    paths: dict[tuple, list[str]] = {}
    for r in _folders(spark, root).collect():
        paths.setdefault((r.i94yr, r.i94mon), []).append(_month_path(root, r.folder, r.i94yr, r.i94mon))
    return paths


def _read(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    schema = StructType([*FACT.fields]).add("folder", StringType())
    return spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*paths).select(*FACT_NAMES)


def read_months(spark: SparkSession, root: str, months: set[tuple] | None = None) -> DataFrame:
    """The fact's rows, of all months or of the given (year, month) pairs."""
    paths = [p for month, own in _paths(spark, root).items() if months is None or month in months for p in own]
    return _read(spark, root, paths) if paths else spark.createDataFrame([], FACT)


def month_files(spark: SparkSession, root: str) -> DataFrame:
    """(i94yr, i94mon, n_files, n_bytes) of the data files in use; lists them without opening any."""
    paths = [p for own in _paths(spark, root).values() for p in own]
    if not paths:
        return spark.createDataFrame([], "i94yr int, i94mon int, n_files int, n_bytes long")
    files = spark.read.format("binaryFile").option("basePath", f"{root}/data").option("pathGlobFilter", "*.parquet").load(paths)
    typed = files.select(*[F.col(c).cast("int").alias(c) for c in MONTH], "length")
    return typed.groupBy(*MONTH).agg(F.count(F.lit(1)).cast("int").alias("n_files"), F.sum("length").alias("n_bytes"))


def merge_small_files(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> int:
    """Rewrites each month that has more files than it needs into files of about ``file_bytes``; returns how many it rewrote.

    Months merged before and not loaded since stay as they are. Every file is written by one task, which gets an equal
    share of its month's rows whatever their values. Each month is written by itself, since Spark sorts the rows of a task
    that writes by month, and a large file's rows take many times its size in memory.
    """
    merged = {(r.i94yr, r.i94mon) for r in _folders(spark, root).groupBy(*MONTH).agg(F.every("merged").alias("done")).where("done").collect()}
    sizes = {(r.i94yr, r.i94mon): (r.n_files, max(math.ceil(r.n_bytes / file_bytes), 1)) for r in month_files(spark, root).collect()}
    wanted = {month: n for month, (n_files, n) in sizes.items() if n_files > n and month not in merged}
    if not wanted:
        return 0
    step, folder, paths, files = _next_step(spark, root), uuid.uuid4().hex, _paths(spark, root), {}
    for month, n in wanted.items():
        rows = _read(spark, root, paths[month]).withColumn("_row", F.monotonically_increasing_id())
        files[_month_path(root, folder, *month)] = rows.repartitionById(n, (F.col("_row") % n).cast("int")).drop("_row", *MONTH)
    write_all(files)
    _log_months(spark, root, spark.createDataFrame(list(wanted), "i94yr int, i94mon int"), folder, step, merged=True)
    return len(wanted)


def month_report(spark: SparkSession, root: str) -> DataFrame:
    """(i94yr, i94mon, n_rows, n_files) of every month, its rows read back."""
    rows = read_months(spark, root).groupBy(*MONTH).agg(F.count(F.lit(1)).alias("n_rows"))
    files = month_files(spark, root).select(F.col("i94yr").alias("_year"), F.col("i94mon").alias("_month"), "n_files")
    same = F.col("i94yr").eqNullSafe(F.col("_year")) & F.col("i94mon").eqNullSafe(F.col("_month"))
    return rows.join(files, same).select(*MONTH, "n_rows", "n_files")
