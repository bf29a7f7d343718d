"""Record ids of deliveries checked against all earlier ones.

A delivery is what was added on one day. The ids of checked deliveries are kept as bitmaps, one bit an id, so a further
delivery is compared with these instead of with all earlier rows, and the counts are exact all the same. Record ids are
whole numbers; one that isn't fails the check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borderstar.functions import parse_yyyymmdd

REPORT = ["added_date", "n_rows", "n_new", "n_known", "n_repeated"]
_SEEN = "part long, bits binary, delivery string"


def with_added_date(raw: DataFrame) -> DataFrame:
    """``cicid`` and the date that each row was added, null if it has none that can be read."""
    return raw.select("cicid", parse_yyyymmdd("dtadfile").alias("added_date"))


def delivery_report(rows: DataFrame) -> DataFrame:
    """For all deliveries in ``rows(cicid, added_date)``: rows, ids not in an earlier delivery, ids in one, and ids on several rows.

    Rows without a date are the first delivery. Null ids count as rows only.
    """
    place = F.coalesce("added_date", F.lit("0001-01-01").cast("date"))
    ids = rows.groupBy("cicid", "added_date").agg(F.count(F.lit(1)).alias("n"))
    ids = ids.withColumn("is_first", place == F.min(place).over(Window.partitionBy("cicid")))
    known_id = F.col("cicid").isNotNull()
    return ids.groupBy("added_date").agg(
        F.sum("n").alias("n_rows"), F.count_if(known_id & F.col("is_first")).alias("n_new"),
        F.count_if(known_id & ~F.col("is_first")).alias("n_known"), F.count_if(known_id & (F.col("n") > 1)).alias("n_repeated"),
    )


def _bitmaps(rows: DataFrame) -> DataFrame:
    whole = F.col("cicid").try_cast("long")
    checked = F.when(whole == F.col("cicid"), whole).otherwise(F.raise_error(F.concat(F.lit("not a whole record id: "), F.col("cicid").cast("string"))))
    ids = rows.where("cicid IS NOT NULL").select(checked.alias("id"))
    return ids.groupBy(F.bitmap_bucket_number("id").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))


def remember(rows: DataFrame, store: str, delivery: str) -> None:
    """Keeps the ids of ``rows`` below ``store`` as those of ``delivery``; a repeated call replaces them."""
    _bitmaps(rows).write.mode("overwrite").parquet(f"{store}/delivery={delivery}")


def check_delivery(spark: SparkSession, rows: DataFrame, store: str, delivery: str) -> DataFrame:
    """The report of one further delivery, ``rows(cicid, added_date)``, against the ids kept in ``store``, to which it is added.

    Ids kept for the same delivery before don't count, so a delivery can be checked again.
    """
    seen = spark.read.schema(_SEEN).parquet(store).where(F.col("delivery") != delivery).select("part", "bits", F.lit(False).alias("own"))
    own = _bitmaps(rows).withColumn("own", F.lit(True))
    in_parts = seen.join(own.select("part"), "part", "left_semi").unionByName(own)

    def ids(which: Column | None = None) -> Column:
        bits = F.col("bits") if which is None else F.when(which, F.col("bits"))
        return F.bitmap_count(F.bitmap_or_agg(bits))

    parts = in_parts.groupBy("part").agg(ids().alias("all"), ids(F.col("own")).alias("delivered"), ids(~F.col("own")).alias("earlier"))
    counts = parts.agg(
        F.coalesce(F.sum(F.col("all") - F.col("earlier")), F.lit(0)).alias("n_new"),
        F.coalesce(F.sum(F.col("delivered") + F.col("earlier") - F.col("all")), F.lit(0)).alias("n_known"),
    )
    per_id = rows.groupBy("cicid").agg(F.count(F.lit(1)).alias("n"), F.max("added_date").alias("added_date"))
    sizes = per_id.agg(
        F.max("added_date").alias("added_date"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.count_if((F.col("n") > 1) & F.col("cicid").isNotNull()).alias("n_repeated"),
    )
    # two tables of one row each
    report = sizes.join(F.broadcast(counts), F.lit(True)).select(REPORT)
    result = spark.createDataFrame(report.collect(), report.schema)
    remember(rows, store, delivery)
    return result


# Reference for the delivery report in DuckDB SQL.
DELIVERY_KEYS_SQL = """
WITH rows AS (SELECT cicid, CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS added_date
              FROM arrivals),
ids AS (SELECT cicid, added_date, count(*) AS n FROM rows GROUP BY ALL)
SELECT added_date, CAST(sum(n) AS BIGINT) AS n_rows,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM ids e WHERE e.cicid = i.cicid
                                    AND coalesce(e.added_date, DATE '0001-01-01') < coalesce(i.added_date, DATE '0001-01-01'))) AS n_new,
       count(*) FILTER (EXISTS (SELECT 1 FROM ids e WHERE e.cicid = i.cicid
                                AND coalesce(e.added_date, DATE '0001-01-01') < coalesce(i.added_date, DATE '0001-01-01'))) AS n_known,
       count(*) FILTER (n > 1) AS n_repeated
FROM ids i GROUP BY added_date
"""
