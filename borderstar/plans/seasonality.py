"""Seasonal structure of arrivals: clusters of ports by monthly profile, and a monthly forecast.

Both start from one aggregation of arrivals per (port, year, month); only that small table reaches the model,
which is fitted with Spark ML, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderstar.functions import double_to_int
from borderstar.sources import work_dir, write_parquet

MONTHS = list(range(1, 13))


def monthly_counts(arrivals: DataFrame) -> DataFrame:
    """(i94port_id, i94yr, i94mon, n) for rows with a port, year and month 1-12."""
    return (
        arrivals.select(
            F.col("i94port").alias("i94port_id"),
            double_to_int("i94yr").alias("i94yr"),
            double_to_int("i94mon").alias("i94mon"),
        )
        .where(F.col("i94port_id").isNotNull() & F.col("i94yr").isNotNull() & F.col("i94mon").between(1, 12))
        .groupBy("i94port_id", "i94yr", "i94mon")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_profiles(counts: DataFrame) -> DataFrame:
    """(i94port_id, n, peak_month, m1..m12): each port's share of its arrivals in each calendar month."""
    per_month = counts.groupBy("i94port_id", "i94mon").agg(F.sum("n").alias("n"))
    wide = per_month.groupBy("i94port_id").pivot("i94mon", MONTHS).agg(F.first("n")).na.fill(0)
    total = sum((F.col(str(m)) for m in MONTHS), F.lit(0))
    peak = F.greatest(*[F.struct(F.col(str(m)).alias("n"), F.lit(-m).alias("neg"), F.lit(m).alias("m")) for m in MONTHS])
    return wide.select(
        "i94port_id", total.cast("long").alias("n"), peak["m"].alias("peak_month"), *[(F.col(str(m)) / total).alias(f"m{m}") for m in MONTHS]
    )


def cluster_ports_by_seasonality(arrivals: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """(i94port_id, n, peak_month, cluster, cluster_peak_month, cluster_ports): ports grouped by profile.

    K-means over the twelve monthly shares puts ports with similar seasonal curves together; each cluster is
    described by its number of ports and its own peak month (largest mean share). The profiles are written once, so the
    passes of k-means and the result don't read the arrivals again.
    """
    spark = arrivals.sparkSession
    path = work_dir(spark, "port-profiles")
    computed = monthly_profiles(monthly_counts(arrivals))
    write_parquet(computed, path)
    profiles = spark.read.schema(computed.schema).parquet(path)
    features = VectorAssembler(inputCols=[f"m{m}" for m in MONTHS], outputCol="features").transform(profiles)
    n_ports = profiles.count()  # one row per port: a small, aggregated table
    if n_ports == 0:
        empty = "i94port_id string, n bigint, peak_month int, cluster int, cluster_peak_month int, cluster_ports bigint"
        return spark.createDataFrame([], empty + "".join(f", m{m} double" for m in MONTHS))
    model = KMeans(k=min(k, n_ports), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features).drop("features")
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_ports"), *[F.avg(f"m{m}").alias(f"c{m}") for m in MONTHS]
    )
    best = F.greatest(*[F.struct(F.col(f"c{m}").alias("share"), F.lit(-m).alias("neg"), F.lit(m).alias("m")) for m in MONTHS])
    clusters = means.select("cluster", "cluster_ports", best["m"].alias("cluster_peak_month"))
    return assigned.join(clusters, "cluster").select(
        "i94port_id", "n", "peak_month", F.col("cluster").cast("int").alias("cluster"), "cluster_peak_month",
        "cluster_ports", *[f"m{m}" for m in MONTHS],
    )


def forecast_monthly_arrivals(arrivals: DataFrame) -> DataFrame:
    """(level, i94port_id, i94yr, i94mon, history_n, growth, forecast_n) for the year after the last complete one.

    A year is complete when it has arrivals in all twelve months; without such a year the last one serves. So a new
    year's first rows don't replace a full year of history.

    A seasonal naive forecast: each month of that year, scaled by the series' growth from the year
    before over the months both years have (1 when there is no earlier year). Series are the nation
    (level 'national', no port) and each port (level 'port'). Both levels come from one rollup over a single
    scan; the rest runs on the aggregated series (ports x years x months rows).
    """
    base = arrivals.select(
        F.col("i94port").alias("i94port_id"),
        double_to_int("i94yr").alias("i94yr"),
        double_to_int("i94mon").alias("i94mon"),
    ).where(F.col("i94yr").isNotNull() & F.col("i94mon").between(1, 12))
    rolled = base.rollup("i94yr", "i94mon", "i94port_id").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")
    )
    series = rolled.where(
        ((F.col("_g") == 0) & F.col("i94port_id").isNotNull()) | (F.col("_g") == 1)
    ).select(
        F.when(F.col("_g") == 1, "national").otherwise("port").alias("level"), "i94port_id", "i94yr", "i94mon", "n"
    )
    same_month = Window.partitionBy("level", "i94port_id", "i94mon").orderBy("i94yr")
    prev_n = F.when(F.lag("i94yr").over(same_month) == F.col("i94yr") - 1, F.lag("n").over(same_month))
    months = F.count("*").over(Window.partitionBy("level", "i94port_id", "i94yr"))
    complete = F.when((F.col("level") == "national") & (F.col("_months") == 12), F.col("i94yr"))
    everything = Window.partitionBy()
    with_prev = series.withColumn("prev_n", prev_n).withColumn("_months", months)
    with_prev = with_prev.withColumn("_last", F.coalesce(F.max(complete).over(everything), F.max("i94yr").over(everything)))
    latest = with_prev.where(F.col("i94yr") == F.col("_last"))
    key = Window.partitionBy("level", "i94port_id")
    both_now = F.sum(F.when(F.col("prev_n").isNotNull(), F.col("n"))).over(key)
    both_before = F.sum("prev_n").over(key)
    growth = F.coalesce(both_now / both_before, F.lit(1.0))
    return latest.select(
        "level", "i94port_id", (F.col("i94yr") + 1).alias("i94yr"), "i94mon", F.col("n").alias("history_n"),
        growth.alias("growth"), (F.col("n") * growth).alias("forecast_n"),
    )


# Reference for the forecast in DuckDB SQL over the raw arrivals.
FORECAST_MONTHLY_ARRIVALS_SQL = """
WITH base AS (
  SELECT i94port, TRY_CAST(trunc(i94yr) AS INTEGER) AS yr, TRY_CAST(trunc(i94mon) AS INTEGER) AS mon FROM arrivals),
kept AS (SELECT * FROM base WHERE yr IS NOT NULL AND mon BETWEEN 1 AND 12),
series AS (
  SELECT 'national' AS level, CAST(NULL AS VARCHAR) AS i94port_id, yr, mon, count(*) AS n FROM kept GROUP BY yr, mon
  UNION ALL
  SELECT 'port', i94port, yr, mon, count(*) FROM kept WHERE i94port IS NOT NULL GROUP BY i94port, yr, mon),
w AS (
  SELECT *, CASE WHEN lag(yr) OVER (PARTITION BY level, i94port_id, mon ORDER BY yr) = yr - 1
                 THEN lag(n) OVER (PARTITION BY level, i94port_id, mon ORDER BY yr) END AS prev_n,
         coalesce((SELECT max(yr) FROM (SELECT yr FROM kept GROUP BY yr HAVING count(DISTINCT mon) = 12)), max(yr) OVER ()) AS last_year
  FROM series),
l AS (
  SELECT *, coalesce(sum(CASE WHEN prev_n IS NOT NULL THEN n END) OVER (PARTITION BY level, i94port_id)
                     / sum(prev_n) OVER (PARTITION BY level, i94port_id), 1.0) AS growth
  FROM w WHERE yr = last_year)
SELECT level, i94port_id, yr + 1 AS i94yr, mon AS i94mon, n AS history_n, growth, n * growth AS forecast_n FROM l
"""
