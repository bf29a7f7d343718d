"""A clean, current arrival fact kept up to date from monthly deliveries.

Below one folder, ``received`` keeps each delivery's rows, bad ones apart with their reason, and ``versions`` the best
clean row of each record in each delivery. ``changes`` says which of these a later load has outdated, so no row is ever
rewritten and readers need not compare versions. A delivery counts from when it is in ``log``, which is written last: a
load that broke off leaves the fact as it was and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructField, StructType

from borderstar.operators import with_join_hint
from borderstar.plans.cleaning import quarantine_reason, version_order
from borderstar.plans.fact import DELIVERY, fact_columns
from borderstar.schemas import FACT, RAW_ARRIVALS, RAW_NAMES

COLUMNS = ["cicid", *[f.name for f in FACT.fields if f.name != "id"]]
LOG_SCHEMA = "delivery string, load long, n_rows long, n_quarantined long, n_new long, n_replaced long"
_CHANGES = "cicid double, delivery string, is_new boolean, replaces boolean, outdated boolean, load long"
_ORDER = ["added_date", "is_update"]
_DELIVERY = StructField(DELIVERY, StringType())
_VERSIONS = StructType([
    StructField("added_date", DateType()), StructField("is_update", BooleanType()), StructField("cicid", DoubleType()),
    *[f for f in FACT.fields if f.name != "id"], _DELIVERY,
])
_RECEIVED = StructType([*RAW_ARRIVALS.fields, StructField("reason", StringType()), _DELIVERY, StructField("outcome", StringType())])


def begin(spark: SparkSession, root: str) -> None:
    """Starts an empty fact in the new folder ``root``."""
    for name, schema in (("log", LOG_SCHEMA), ("versions", _VERSIONS), ("changes", _CHANGES)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each loaded delivery: its rows, those held back, record ids it brought first, and records it replaced."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def not_loaded(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``delivery`` isn't loaded yet."""
    return rows.join(read_log(spark, root).select(DELIVERY), DELIVERY, "left_anti")


def load_deliveries(spark: SparkSession, root: str, rows: DataFrame, states: DataFrame, broadcast: bool = False) -> int:
    """Takes in the raw arrivals ``rows``, each with its ``delivery``, and returns how many deliveries were new.

    Deliveries loaded before are skipped. Rows without a period, mode or listed state are held back. Of a record's other
    rows the one added last counts, an update before others of its day, then the greatest by the fact's columns.
    """
    load = read_log(spark, root).count()
    tagged = quarantine_reason(not_loaded(spark, root, rows), states, broadcast, keep=[DELIVERY])
    tagged = tagged.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
    received = f"{root}/received/load={load}"
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DELIVERY, "outcome").parquet(received)
    written = spark.read.schema(_RECEIVED).parquet(received)
    counts = written.groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("n_rows"), F.count("reason").alias("n_quarantined"))

    added, is_update = version_order()
    clean = written.where(F.col("outcome") == "clean").withColumn("added_date", added).withColumn("is_update", is_update)
    version = F.struct(*_ORDER, *COLUMNS)
    best = fact_columns(clean, keep=[DELIVERY, *_ORDER, "cicid"]).groupBy(DELIVERY, "cicid").agg(F.max(version).alias("version"))
    versions = best.select("version.*", DELIVERY)
    versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DELIVERY).parquet(f"{root}/versions")

    deliveries = counts.select(DELIVERY)
    new = spark.read.schema(_VERSIONS).parquet(f"{root}/versions").join(F.broadcast(deliveries), DELIVERY, "left_semi")
    ids = with_join_hint(new.select(F.col("cicid").alias("new_id")).distinct())
    old = _current_versions(spark, root).join(ids, F.col("cicid").eqNullSafe(F.col("new_id")), "left_semi")
    met = old.withColumn("is_old", F.lit(True)).unionByName(new.withColumn("is_old", F.lit(False)))
    met = met.select("cicid", DELIVERY, "is_old", version.alias("version"))
    in_turn = [F.desc("is_old"), DELIVERY]
    before = F.max("version").over(Window.partitionBy("cicid").orderBy(*in_turn).rowsBetween(Window.unboundedPreceding, -1))
    place = F.row_number().over(Window.partitionBy("cicid").orderBy(F.desc("version"), *in_turn))
    changes = met.select(
        "cicid", DELIVERY, (before.isNull() & ~F.col("is_old")).alias("is_new"),
        F.coalesce(F.col("version") > before, F.lit(False)).alias("replaces"), (place > 1).alias("outdated"),
    )
    changes.write.mode("overwrite").parquet(f"{root}/changes/load={load}")

    changed = spark.read.schema(_CHANGES).parquet(f"{root}/changes/load={load}").groupBy(DELIVERY)
    changed = changed.agg(F.count_if("is_new").alias("n_new"), F.count_if("replaces").alias("n_replaced"))
    report = counts.join(changed, DELIVERY, "left").na.fill(0, ["n_new", "n_replaced"]).withColumn("load", F.lit(load).cast("long"))
    n_new = deliveries.count()
    if n_new:
        report.select(*read_log(spark, root).columns).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return n_new


def _current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions that count now. Changes of a load that isn't in the log are left out."""
    log = read_log(spark, root)
    changes = spark.read.schema(_CHANGES).parquet(f"{root}/changes").where("outdated")
    outdated = changes.join(F.broadcast(log.select("load").distinct()), "load", "left_semi").select(F.col("cicid").alias("old_id"), F.col(DELIVERY).alias("of"))
    versions = spark.read.schema(_VERSIONS).parquet(f"{root}/versions").join(F.broadcast(log.select(DELIVERY)), DELIVERY, "left_semi")
    return versions.join(with_join_hint(outdated), F.col("cicid").eqNullSafe(F.col("old_id")) & (F.col(DELIVERY) == F.col("of")), "left_anti")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """One row for each record with a clean row: ``cicid`` and the fact's columns but the id."""
    return _current_versions(spark, root).select(*COLUMNS)


def read_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows held back from loaded deliveries, with their delivery and reason."""
    schema = StructType([*_RECEIVED.fields]).add("load", "long")
    rows = spark.read.schema(schema).parquet(f"{root}/received").where("outcome = 'quarantined'")
    return rows.join(read_log(spark, root).select(DELIVERY, "load"), [DELIVERY, "load"], "left_semi").select(DELIVERY, "reason", *RAW_NAMES)
