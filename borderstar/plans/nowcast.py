"""How many arrivals the latest months will have once late records are in.

Records are reported days or weeks after the arrival. How many of the known records took how long tells which share of a
day's records is reported by now, even though the slowest records of recent days are still missing: each delay is judged
only by the days that are old enough to show it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderstar.functions import parse_yyyymmdd, sas_date


def nowcast_months(raw: DataFrame, as_of: datetime.date) -> DataFrame:
    """(arrival_month, n_known, n_expected, n_final) of each month with records known at ``as_of``.

    A record id counts once, with its earliest arrival and its earliest readable report date; ids without either are left
    out. ``n_expected`` is null if nothing tells what share is reported. ``n_final`` counts all records, also later ones.
    """
    records = raw.groupBy("cicid").agg(F.min(sas_date("arrdate")).alias("arrival"), F.min(parse_yyyymmdd("dtadfile")).alias("reported"))
    delay = F.greatest(F.date_diff("reported", "arrival"), F.lit(0))
    known = (F.col("arrival") <= F.lit(as_of)) & (F.col("reported") <= F.lit(as_of))
    # from here on one row for each day, delay and known or not
    days = (
        records.where("arrival IS NOT NULL AND reported IS NOT NULL")
        .groupBy("arrival", F.when(known, delay).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("age", F.when(F.col("delay").isNotNull(), F.date_diff(F.lit(as_of), "arrival")))
    )
    seen = days.where("delay IS NOT NULL")
    # A record with this delay and age is judged at all delays from the one to the other.
    steps = F.inline(F.array(
        F.struct(F.col("delay").alias("day"), F.col("n").alias("x"), F.col("n").alias("change")),
        F.struct((F.col("age") + 1).alias("day"), F.lit(0).cast("long").alias("x"), (-F.col("n")).alias("change")),
        F.struct(F.col("age").alias("day"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("change")),
    ))
    per_day = seen.select(steps).groupBy("day").agg(F.sum("x").alias("x"), F.sum("change").alias("change"))
    judged = per_day.withColumn("at_risk", F.sum("change").over(Window.orderBy("day")))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    all_late = F.coalesce(F.max(F.col("x") == F.col("at_risk")).over(later), F.lit(False))
    factor = F.when((F.col("x") > 0) & (F.col("x") < F.col("at_risk")), F.log(1 - F.col("x") / F.col("at_risk"))).otherwise(0.0)
    share = judged.where("x > 0 OR at_risk > 0 OR change = 0").select(
        F.col("day").alias("age"), F.when(~all_late, F.exp(F.coalesce(F.sum(factor).over(later), F.lit(0.0)))).alias("share")
    )
    months = days.join(share, "age", "left").groupBy(F.trunc("arrival", "month").alias("arrival_month"))
    is_known = F.col("delay").isNotNull()
    return months.agg(
        F.sum(F.when(is_known, F.col("n")).otherwise(0)).alias("n_known"),
        F.when(F.count_if(is_known & F.col("share").isNull()) == 0, F.sum(F.when(is_known, F.col("n") / F.col("share")))).alias("n_expected"),
        F.sum("n").alias("n_final"),
    ).where("n_known > 0")
