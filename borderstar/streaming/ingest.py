"""Streaming loads of arrival files.

New arrival files are picked up by a file stream. Each job keeps its progress in a checkpoint folder, so a
restart continues where the last run stopped and a run without new files adds nothing.

Every micro-batch is written by ``foreachBatch`` into a folder partition named after the batch id, with
dynamic partition overwrite. A batch that is replayed after a failure therefore replaces its own earlier
output instead of adding to it, which makes the sinks idempotent without a transactional table format.

* ``ingest_fact`` appends fact rows, partitioned by year and month (and batch below them).
* ``upsert_latest_versions`` keeps the latest version of every record: each batch writes its winning versions
  and readers resolve the latest one per record id over all batches (merge on read).
* ``maintain_daily_port_counts`` counts distinct records per port and arrival day; each batch counts those that no
  earlier batch brought, so a record resent in a later file is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from borderstar.functions import sas_date
from borderstar.plans.cleaning import latest_records
from borderstar.plans.fact import build_fact
from borderstar.schemas import FACT, FACT_NAMES, RAW_ARRIVALS, RAW_NAMES

BATCH = "batch_id"
# Ids of a batch start at batch_id << 40, leaving room for 2^40 rows per batch.
BATCH_ID_SHIFT = 40


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BATCH, LongType(), True)])


def arrival_stream(spark: SparkSession, source_dir: str, path_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw arrival rows from the Parquet files in ``source_dir`` (optionally those matching
    ``path_glob``), read with the raw schema."""
    reader = spark.readStream.schema(RAW_ARRIVALS)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(*RAW_NAMES)


def _overwrite_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def run_until_caught_up(stream_writer, checkpoint_dir: str) -> None:
    """Start ``stream_writer`` with the checkpoint, process all available input, then stop.

    A failed micro-batch stops the query and its error is raised here; the next run replays that batch.
    """
    query = stream_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fact_batch_writer(fact_dir: str):
    """The ``foreachBatch`` function of ``ingest_fact``: writes one micro-batch's fact rows.

    Ids are unique: a batch numbers its rows densely from ``batch_id << 40``. Rerunning it for the same batch
    replaces that batch's partitions, so a replay after a failure does not duplicate rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = build_fact(batch, start=batch_id << BATCH_ID_SHIFT).withColumn(BATCH, F.lit(batch_id))
        _overwrite_batch(rows.hint("rebalance", "i94yr", "i94mon"), fact_dir, ["i94yr", "i94mon", BATCH])

    return write


def ingest_fact(stream: DataFrame, fact_dir: str, checkpoint_dir: str) -> None:
    """Append fact rows for every new arrival file to ``fact_dir``, then stop."""
    run_until_caught_up(stream.writeStream.foreachBatch(fact_batch_writer(fact_dir)), checkpoint_dir)


def read_ingested_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The ingested fact in table column order."""
    return spark.read.schema(_with_batch(FACT)).parquet(fact_dir).select(*FACT_NAMES)


def upsert_latest_versions(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Upsert the latest version per cicid from every new arrival file into ``table_dir``, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(latest_records(batch).withColumn(BATCH, F.lit(batch_id)), table_dir, [BATCH])

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint_dir)


def read_latest_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted table: one row per cicid, its latest version over all batches.

    A version from a later batch never replaces a newer one, because versions are compared by their own
    added date and update flag, not by arrival order.
    """
    return latest_records(spark.read.schema(_with_batch(RAW_ARRIVALS)).parquet(table_dir).select(*RAW_NAMES))


def compact_latest_versions(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the resolved table (one latest version per cicid) to ``out_dir`` and return it read back.

    Readers of the compacted copy no longer resolve versions; the stream keeps appending to ``table_dir``.
    """
    read_latest_versions(spark, table_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


_DAILY_KEY = ["i94port", "arrival_date", "cicid"]


def daily_count_writer(table_dir: str):
    """The ``foreachBatch`` function of ``maintain_daily_port_counts``.

    A batch adds to ``<table_dir>/keys`` the records that it is the first to bring for their port and day, and to
    ``<table_dir>/counts`` how many these are. Of the earlier keys it reads only the arrival months that it has rows for.
    Its own earlier output is never among them, so a replayed batch writes the same again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = sas_date("arrdate").alias("arrival_date")
        keys = batch.where(F.col("i94port").isNotNull()).select("i94port", day, "cicid").where("arrival_date IS NOT NULL")
        keys = keys.distinct().withColumn("arrival_month", F.trunc("arrival_date", "month"))
        known = spark.read.schema("i94port string, arrival_date date, cicid double, batch_id long, arrival_month date")
        if batch_id > 0:
            months = [month for month, in keys.select("arrival_month").distinct().collect()]
            earlier = known.parquet(f"{table_dir}/keys").where((F.col(BATCH) < batch_id) & F.col("arrival_month").isin(months))
            keys = keys.join(earlier.select(_DAILY_KEY), _DAILY_KEY, "left_anti")
        new = keys.withColumn(BATCH, F.lit(batch_id)).hint("rebalance", "arrival_month")
        _overwrite_batch(new, f"{table_dir}/keys", [BATCH, "arrival_month"])
        added = known.parquet(f"{table_dir}/keys").where(F.col(BATCH) == batch_id)
        counts = added.groupBy("i94port", "arrival_date", BATCH).agg(F.count("cicid").alias("n"))
        _overwrite_batch(counts, f"{table_dir}/counts", [BATCH])

    return write


def maintain_daily_port_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Keep distinct-record counts per (i94port, arrival_date) in ``table_dir`` from new files, then stop.

    The stream itself has no state. Late rows are never dropped: which records were counted is kept in the table, by month.
    """
    run_until_caught_up(stream.writeStream.foreachBatch(daily_count_writer(table_dir)), checkpoint_dir)


def read_daily_port_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(i94port, arrival_date, n): what all batches added to each group."""
    log = spark.read.schema("i94port string, arrival_date date, n long, batch_id long").parquet(f"{table_dir}/counts")
    return log.groupBy("i94port", "arrival_date").agg(F.sum("n").alias("n"))


# References in DuckDB SQL for the final stream results: distinct records per port and day; the latest versions
# are those of borderstar.plans.cleaning.LATEST_RECORDS_SQL.
DAILY_PORT_COUNTS_SQL = """
SELECT i94port, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date, count(DISTINCT cicid) AS n
FROM arrivals WHERE i94port IS NOT NULL AND arrdate IS NOT NULL AND TRY_CAST(trunc(arrdate) AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""
