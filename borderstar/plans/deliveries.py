"""Monthly SAS deliveries appended to an arrival fact, each exactly once.

The fact is kept below one folder: ``fact`` holds its rows by delivery, ``log`` one row for each delivery that is
completely loaded. A delivery counts only once it is in the log. If a load breaks off before that, its rows are not part
of the fact, and the next attempt replaces them and gives out the same ids again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borderstar.plans.fact import DELIVERY, fact_columns, read_delivered_fact, start_fact
from borderstar.plans.staging import stage_arrivals
from borderstar.schemas import FACT_NAMES, RAW_ARRIVALS
from borderstar.sources.transport import read_observations, with_layout

LOG_SCHEMA = "delivery string, first_id bigint, n_rows bigint"


def begin_fact(spark: SparkSession, root: str, arrivals: DataFrame, delivery: str = "arrivals") -> None:
    """Starts a fact in the new folder ``root`` with the rows of ``arrivals``, ids from 0."""
    start_fact(f"{root}/fact", arrivals, delivery)
    loaded = read_delivered_fact(spark, f"{root}/fact").agg(
        F.lit(delivery).alias("delivery"), F.lit(0).cast("long").alias("first_id"), F.count(F.lit(1)).alias("n_rows")
    )
    loaded.write.parquet(f"{root}/log")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """(delivery, first_id, n_rows) of each loaded delivery."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def append_sas_deliveries(spark: SparkSession, root: str, exports: DataFrame) -> int:
    """Appends the observations of the SAS files in ``exports`` (file_id, content) that aren't loaded yet.

    Returns how many deliveries were new. Files without content are passed over. Earlier rows are not rewritten. Each delivery gets one unbroken range of ids,
    in the order of file_id. An id follows from the place of the observation in its file, so a task that runs again gives
    the same ids. Only the sizes of the files, one row each, are put in one order.
    """
    log = read_log(spark, root)
    files = exports.where("content IS NOT NULL").select("file_id", "content", F.col("file_id").cast("string").alias(DELIVERY))
    new = files.join(log.select(DELIVERY), DELIVERY, "left_anti")
    next_id = log.agg(F.max(F.col("first_id") + F.col("n_rows"))).first()[0]
    before = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = with_layout(new, RAW_ARRIVALS).select("file_id", DELIVERY, F.col("n_observations").cast("long").alias("n_rows")).select(
        DELIVERY, (F.lit(next_id) + F.coalesce(F.sum("n_rows").over(before), F.lit(0))).alias("first_id"), "n_rows"
    )
    attempt = f"{root}/ranges-from-{next_id}-{log.count()}"
    ranges.coalesce(1).write.mode("overwrite").parquet(attempt)
    ranges = spark.read.schema(LOG_SCHEMA).parquet(attempt)
    n_new = ranges.count()
    if n_new == 0:
        return 0
    observations = read_observations(new.select(DELIVERY, "content"), RAW_ARRIVALS)
    staged = stage_arrivals(observations, keep=[DELIVERY, "row_no"])
    rows = fact_columns(staged, keep=[DELIVERY, "row_no"]).join(ranges.select(DELIVERY, "first_id"), DELIVERY)
    (
        rows.withColumn("id", F.col("first_id") + F.col("row_no")).select(*FACT_NAMES, DELIVERY)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DELIVERY).parquet(f"{root}/fact")
    )
    ranges.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return n_new


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact's columns and ``delivery``, of the deliveries that are completely loaded."""
    return read_delivered_fact(spark, f"{root}/fact").join(read_log(spark, root).select(DELIVERY), DELIVERY, "left_semi")


def delivery_report(spark: SparkSession, root: str, exports: DataFrame) -> DataFrame:
    """(file_id, n_rows, first_id, last_id) of every delivery, as found in the fact; ids are null if it has no rows."""
    found = read_fact(spark, root).groupBy(DELIVERY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    offered = exports.select("file_id", F.col("file_id").cast("string").alias(DELIVERY))
    return offered.join(found, DELIVERY, "left").select(
        "file_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "first_id", "last_id"
    )
