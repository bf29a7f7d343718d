"""How far the content of each month has moved from the month before, column by column.

Each month is summarised once as counts of the values in every column. Months are compared by these summaries, so a new
month needs only its own rows and the summary of the month before.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from borderstar.schemas import RAW_ARRIVAL_COLUMNS

KEYS = ("cicid", "i94yr", "i94mon")
_SUMMARY = "column_name string, value string, n long, i94yr int, i94mon int"


def summarize_months(raw: DataFrame, path: str) -> None:
    """Writes the summaries of the months in ``raw`` to ``path``; those of other months stay.

    Numbers are compared by value, NaN as null; text compares exactly. Rows without a year or month belong to no month.
    """
    values = []
    for name, kind in RAW_ARRIVAL_COLUMNS:
        if name not in KEYS:
            value = F.nanvl(F.col(name), F.lit(None).cast("double")) + 0.0 if isinstance(kind, DoubleType) else F.col(name)
            values.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")))
    month = [F.col(c).try_cast("int").alias(c) for c in ("i94yr", "i94mon")]
    rows = raw.select(*month, F.inline(F.array(*values))).where("i94yr IS NOT NULL AND i94mon IS NOT NULL")
    counts = rows.groupBy("i94yr", "i94mon", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    (
        counts.hint("rebalance", "i94yr", "i94mon").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("i94yr", "i94mon").parquet(path)
    )


def monthly_shifts(spark: SparkSession, path: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Compares every summarised month, or the given one, with the latest earlier one that has rows.

    Returns ``i94yr, i94mon, column_name, n_rows, n_previous, distance, chance_distance``. The distance is the share of rows that
    would have to change their value to turn one month into the other; the chance distance is what months of these sizes
    would differ by if both were drawn from the same rows. The first month is in no row.
    """
    summary = spark.read.schema(_SUMMARY).parquet(path)
    a_column = next(name for name, _ in RAW_ARRIVAL_COLUMNS if name not in KEYS)
    sizes = summary.where(F.col("column_name") == a_column).groupBy("i94yr", "i94mon").agg(F.sum("n").alias("n_rows"))
    # one row a month
    in_order = Window.orderBy("i94yr", "i94mon")
    months = sizes.select("*", *[F.lag(c).over(in_order).alias(f"previous_{c}") for c in ("i94yr", "i94mon", "n_rows")])
    months = months.where("previous_n_rows IS NOT NULL")
    if year is not None:
        months = months.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    of = F.struct("i94yr", "i94mon", "n_rows", F.col("previous_n_rows").alias("n_previous"))
    compared = months.select("i94yr", "i94mon", of.alias("of"), F.lit(True).alias("is_now")).union(
        months.select("previous_i94yr", "previous_i94mon", of, F.lit(False))
    )
    # A value has one row in each month. So they are shuffled first: combining them before would only fill the memory of the tasks.
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = summary.join(F.broadcast(compared), ["i94yr", "i94mon"]).repartition(slots, "column_name", "value")
    both = met.groupBy("of", "column_name", "value").agg(
        F.sum(F.when(F.col("is_now"), F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(F.col("is_now"), 0).otherwise(F.col("n"))).alias("before")
    )
    n_now, n_before = F.col("of.n_rows"), F.col("of.n_previous")
    share = (F.col("now") + F.col("before")) / (n_now + n_before)
    chance = F.sqrt(F.lit(2 / math.pi) * share * (1 - share) * (1 / n_now + 1 / n_before))
    distances = both.groupBy("of", "column_name").agg(
        (F.sum(F.abs(F.col("now") / n_now - F.col("before") / n_before)) / 2).alias("distance"), (F.sum(chance) / 2).alias("chance_distance")
    )
    return distances.select("of.i94yr", "of.i94mon", "column_name", "of.n_rows", "of.n_previous", F.least("distance", F.lit(1.0)).alias("distance"), "chance_distance")


def _monthly_shifts_sql() -> str:
    parts = []
    for name, kind in RAW_ARRIVAL_COLUMNS:
        if name not in KEYS:
            value = f"CASE WHEN isnan({name}) THEN NULL ELSE CAST({name} + 0.0 AS VARCHAR) END" if isinstance(kind, DoubleType) else name
            parts.append(f"SELECT CAST(i94yr AS INTEGER) AS y, CAST(i94mon AS INTEGER) AS m, '{name}' AS column_name, {value} AS v FROM arrivals")
    return f"""
WITH cells AS ({" UNION ALL ".join(parts)}),
months AS (SELECT *, lag(y) OVER w AS py, lag(m) OVER w AS pm, lag(n) OVER w AS pn
           FROM (SELECT y, m, count(*) AS n FROM cells WHERE column_name = 'count' AND y IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2)
           WINDOW w AS (ORDER BY y, m)),
counts AS (SELECT y, m, column_name, v, count(*) AS c FROM cells GROUP BY ALL),
compared AS (SELECT o.y, o.m, o.n, o.pn, column_name, v, sum(c) FILTER (c.y = o.y AND c.m = o.m) AS a, sum(c) FILTER (c.y = o.py AND c.m = o.pm) AS b
         FROM months o JOIN counts c ON (c.y = o.y AND c.m = o.m) OR (c.y = o.py AND c.m = o.pm) WHERE o.pn IS NOT NULL GROUP BY ALL)
SELECT y AS i94yr, m AS i94mon, column_name, n AS n_rows, pn AS n_previous,
       sum(abs(coalesce(a, 0) / n - coalesce(b, 0) / pn)) / 2 AS distance,
       sum(sqrt(2 / pi() * s * (1 - s) * (1 / n + 1 / pn))) / 2 AS chance_distance
FROM (SELECT *, (coalesce(a, 0) + coalesce(b, 0)) / (n + pn) AS s FROM compared) GROUP BY ALL
"""


# Reference for the shift of every month in DuckDB SQL.
MONTHLY_SHIFTS_SQL = _monthly_shifts_sql()
