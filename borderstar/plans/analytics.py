"""Analyses of arrivals: ports, origins, states, seasons, airlines, stays and demographics.

Every analysis aggregates the arrivals first (partial aggregation in each task, then one shuffle on the group
key) and joins labels afterwards, so joins only ever see one row per group. Dimensions are reduced to one row
per key before any join, so a repeated key in a list can never multiply arrival rows.

Several functions have a reference query in DuckDB SQL next to them, over the raw tables registered as views
under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderstar.functions import double_to_int, parse_mmddyyyy, parse_yyyymmdd, sas_date
from borderstar.operators import flag_extremes, least_squares, pearson_r, top_k_per_group
from borderstar.operators.joins import maybe_broadcast
from borderstar.plans.dimensions import airline_by_code, city_demographics, clean_airlines
from borderstar.plans.labels import BUILD_COUNTRIES_SQL

def _rows():
    return F.count(F.lit(1))


def _one_per_key(dim: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) with one row per key, the smallest value; a list with a repeated key cannot fan out."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


# --- counts by port, month, origin -------------------------------------------------------------------------


def port_value_counts(arrivals: DataFrame) -> DataFrame:
    """(i94port, n): rows per exact port value, null a group; n descending, then port ascending, null last."""
    return (
        arrivals.groupBy("i94port")
        .agg(_rows().alias("n"))
        .orderBy(F.col("n").desc(), F.col("i94port").asc_nulls_last())
    )


PORT_VALUE_COUNTS_SQL = """
SELECT i94port, count(*) AS n FROM arrivals GROUP BY i94port
"""


def arrivals_by_port_month(arrivals: DataFrame) -> DataFrame:
    """Rows per (port, month), per port, and in total, with ``level`` naming the grouping."""
    base = arrivals.select(F.col("i94port").alias("i94port_id"), double_to_int("i94mon").alias("i94mon"))
    rolled = base.rollup("i94port_id", "i94mon").agg(_rows().alias("n"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "port_month").when(F.col("_g") == 1, "port").otherwise("all")
    return rolled.select(level.alias("level"), "i94port_id", "i94mon", "n")


ARRIVALS_BY_PORT_MONTH_SQL = """
SELECT CASE grouping(i94port, m) WHEN 0 THEN 'port_month' WHEN 1 THEN 'port' ELSE 'all' END AS level,
       i94port AS i94port_id, m AS i94mon, count(*) AS n
FROM (SELECT i94port, TRY_CAST(trunc(i94mon) AS INTEGER) AS m FROM arrivals)
GROUP BY ROLLUP (i94port, m)
"""


def arrivals_cube_residence_visa(arrivals: DataFrame) -> DataFrame:
    """Rows over all four grouping sets of residence and visa category, with roll-up flags."""
    base = arrivals.select(double_to_int("i94res").alias("i94res_id"), double_to_int("i94visa").alias("i94visa_id"))
    return base.cube("i94res_id", "i94visa_id").agg(
        F.grouping("i94res_id").cast("boolean").alias("all_res"),
        F.grouping("i94visa_id").cast("boolean").alias("all_visa"),
        _rows().alias("n"),
    ).select("i94res_id", "i94visa_id", "all_res", "all_visa", "n")


ARRIVALS_CUBE_RESIDENCE_VISA_SQL = """
SELECT r AS i94res_id, v AS i94visa_id, grouping(r) = 1 AS all_res, grouping(v) = 1 AS all_visa, count(*) AS n
FROM (SELECT TRY_CAST(trunc(i94res) AS INTEGER) AS r, TRY_CAST(trunc(i94visa) AS INTEGER) AS v FROM arrivals)
GROUP BY CUBE (r, v)
"""


def _top_ports(arrivals: DataFrame, origin_col: str, countries: DataFrame, ports: DataFrame, k: int, broadcast: bool) -> DataFrame:
    counts = (
        arrivals.where(F.col(origin_col).isNotNull() & F.col("i94port").isNotNull())
        .groupBy(double_to_int(origin_col).alias("origin_id"), F.col("i94port").alias("i94port_id"))
        .agg(_rows().alias("n"))
        .where(F.col("origin_id").isNotNull())
    )
    top = top_k_per_group(counts, ["origin_id"], [F.col("n").desc(), F.col("i94port_id").asc()], k)
    names = maybe_broadcast(_one_per_key(countries, "country_id", "country_name"), broadcast).withColumnRenamed(
        "country_id", "origin_id"
    )
    pnames = maybe_broadcast(_one_per_key(ports, "port_id", "port_name"), broadcast).withColumnRenamed(
        "port_id", "i94port_id"
    )
    return (
        top.join(names, "origin_id", "left")
        .join(pnames, "i94port_id", "left")
        .select(
            "origin_id", F.col("country_name").alias("origin_name"), "rank", "i94port_id", "port_name", "n"
        )
    )


def top_ports_by_origin(arrivals: DataFrame, countries: DataFrame, ports: DataFrame, k: int = 3, broadcast: bool = False) -> DataFrame:
    """For each country of residence, its ``k`` most used ports of entry, ties by port code."""
    return _top_ports(arrivals, "i94res", countries, ports, k, broadcast)


def top_ports_by_citizenship(arrivals: DataFrame, countries: DataFrame, ports: DataFrame, k: int = 3, broadcast: bool = False) -> DataFrame:
    """For each country of citizenship, its ``k`` most used ports of entry, ties by port code."""
    return _top_ports(arrivals, "i94cit", countries, ports, k, broadcast)


def _top_ports_sql(origin: str) -> str:
    return f"""
SELECT origin_id, rank, i94port_id, n FROM (
  SELECT origin_id, i94port_id, n,
         row_number() OVER (PARTITION BY origin_id ORDER BY n DESC, i94port_id) AS rank
  FROM (SELECT TRY_CAST(trunc({origin}) AS INTEGER) AS origin_id, i94port AS i94port_id, count(*) AS n
        FROM arrivals WHERE {origin} IS NOT NULL AND i94port IS NOT NULL GROUP BY 1, 2)
  WHERE origin_id IS NOT NULL)
WHERE rank <= 3
"""


# Reference for the counts and ranks; the names come from the parsed code lists.
TOP_PORTS_BY_ORIGIN_COUNTS_SQL = _top_ports_sql("i94res")
TOP_PORTS_BY_CITIZENSHIP_COUNTS_SQL = _top_ports_sql("i94cit")


def residence_to_state_flows(arrivals: DataFrame) -> DataFrame:
    """(i94res_id, i94addr_id, n, share): how each residence country's travellers spread over states."""
    counts = (
        arrivals.where(F.col("i94res").isNotNull() & F.col("i94addr").isNotNull())
        .groupBy(double_to_int("i94res").alias("i94res_id"), F.col("i94addr").alias("i94addr_id"))
        .agg(_rows().alias("n"))
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("i94res_id")))


RESIDENCE_TO_STATE_FLOWS_SQL = """
SELECT i94res_id, i94addr_id, n, n / sum(n) OVER (PARTITION BY i94res_id) AS share FROM (
  SELECT TRY_CAST(trunc(i94res) AS INTEGER) AS i94res_id, i94addr AS i94addr_id, count(*) AS n
  FROM arrivals WHERE i94res IS NOT NULL AND i94addr IS NOT NULL GROUP BY 1, 2)
"""


def age_bands_by_residence(arrivals: DataFrame) -> DataFrame:
    """(i94res_id, age_band, n, share): arrivals per residence in fixed age bands."""
    # whole years: the fraction is dropped toward zero before any band is chosen
    age = F.when(~F.isnan("i94bir"), F.col("i94bir") - F.col("i94bir") % 1)
    band = (
        F.when(age.isNull(), "unknown")
        .when(age < 0, "invalid")
        .when(age <= 17, "0-17")
        .when(age <= 34, "18-34")
        .when(age <= 54, "35-54")
        .when(age <= 74, "55-74")
        .otherwise("75+")
    )
    counts = arrivals.groupBy(double_to_int("i94res").alias("i94res_id"), band.alias("age_band")).agg(_rows().alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("i94res_id")))


AGE_BANDS_BY_RESIDENCE_SQL = """
SELECT i94res_id, age_band, n, n / sum(n) OVER (PARTITION BY i94res_id) AS share FROM (
  SELECT TRY_CAST(trunc(i94res) AS INTEGER) AS i94res_id,
         CASE WHEN i94bir IS NULL THEN 'unknown' WHEN trunc(i94bir) < 0 THEN 'invalid'
              WHEN trunc(i94bir) <= 17 THEN '0-17' WHEN trunc(i94bir) <= 34 THEN '18-34'
              WHEN trunc(i94bir) <= 54 THEN '35-54' WHEN trunc(i94bir) <= 74 THEN '55-74' ELSE '75+' END AS age_band,
         count(*) AS n
  FROM arrivals GROUP BY 1, 2)
"""


def gender_mix_by_port(arrivals: DataFrame) -> DataFrame:
    """(i94port_id, n, n_female, n_male, n_other, n_unknown) per exact port value."""
    g = F.col("gender")
    return arrivals.groupBy(F.col("i94port").alias("i94port_id")).agg(
        _rows().alias("n"),
        F.count_if(g == "F").alias("n_female"),
        F.count_if(g == "M").alias("n_male"),
        F.count_if(g.isNotNull() & (g != "F") & (g != "M")).alias("n_other"),
        F.count_if(g.isNull()).alias("n_unknown"),
    )


GENDER_MIX_BY_PORT_SQL = """
SELECT i94port AS i94port_id, count(*) AS n, count(*) FILTER (WHERE gender = 'F') AS n_female,
       count(*) FILTER (WHERE gender = 'M') AS n_male,
       count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')) AS n_other,
       count(*) FILTER (WHERE gender IS NULL) AS n_unknown
FROM arrivals GROUP BY 1
"""


def visa_type_mix_by_month(arrivals: DataFrame) -> DataFrame:
    """(i94mon, visatype_id, n, share): share of each class of admission in its month's arrivals."""
    counts = (
        arrivals.where(F.col("i94mon").isNotNull())
        .groupBy(double_to_int("i94mon").alias("i94mon"), F.col("visatype").alias("visatype_id"))
        .agg(_rows().alias("n"))
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("i94mon")))


VISA_TYPE_MIX_BY_MONTH_SQL = """
SELECT i94mon, visatype_id, n, n / sum(n) OVER (PARTITION BY i94mon) AS share FROM (
  SELECT TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon, visatype AS visatype_id, count(*) AS n
  FROM arrivals WHERE i94mon IS NOT NULL GROUP BY 1, 2)
"""


def top_flights_by_month(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """(i94mon, rank, airline_id, fltno, n): the ``k`` busiest flights of each month."""
    counts = (
        arrivals.where(
            F.col("i94mon").isNotNull() & F.col("airline").isNotNull() & F.col("fltno").isNotNull()
            & (F.col("fltno") != "LAND")
        )
        .groupBy(double_to_int("i94mon").alias("i94mon"), F.col("airline").alias("airline_id"), "fltno")
        .agg(_rows().alias("n"))
    )
    top = top_k_per_group(counts, ["i94mon"], [F.col("n").desc(), F.col("airline_id"), F.col("fltno")], k)
    return top.select("i94mon", "rank", "airline_id", "fltno", "n")


TOP_FLIGHTS_BY_MONTH_SQL = """
SELECT i94mon, rank, airline_id, fltno, n FROM (
  SELECT *, row_number() OVER (PARTITION BY i94mon ORDER BY n DESC, airline_id, fltno) AS rank FROM (
    SELECT TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon, airline AS airline_id, fltno, count(*) AS n
    FROM arrivals WHERE i94mon IS NOT NULL AND airline IS NOT NULL AND fltno IS NOT NULL AND fltno <> 'LAND'
    GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


# --- seasons --------------------------------------------------------------------------------------------


def monthly_peaks_national(arrivals: DataFrame) -> DataFrame:
    """(i94yr, i94mon, n, is_peak, is_valley) for months with rows; ties all flagged."""
    counts = (
        arrivals.select(double_to_int("i94yr").alias("i94yr"), double_to_int("i94mon").alias("i94mon"))
        .where(F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
        .groupBy("i94yr", "i94mon")
        .agg(_rows().alias("n"))
    )
    return flag_extremes(counts, ["i94yr"])


MONTHLY_PEAKS_NATIONAL_SQL = """
SELECT i94yr, i94mon, n, n = max(n) OVER (PARTITION BY i94yr) AS is_peak,
       n = min(n) OVER (PARTITION BY i94yr) AS is_valley FROM (
  SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr, TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon, count(*) AS n
  FROM arrivals WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL GROUP BY 1, 2)
"""


def monthly_peaks_by_state(arrivals: DataFrame) -> DataFrame:
    """(i94addr_id, i94yr, i94mon, n, is_peak, is_valley) per state of address and year."""
    counts = (
        arrivals.where(F.col("i94addr").isNotNull() & F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
        .groupBy(
            F.col("i94addr").alias("i94addr_id"),
            double_to_int("i94yr").alias("i94yr"),
            double_to_int("i94mon").alias("i94mon"),
        )
        .agg(_rows().alias("n"))
    )
    return flag_extremes(counts, ["i94addr_id", "i94yr"])


MONTHLY_PEAKS_BY_STATE_SQL = """
SELECT i94addr_id, i94yr, i94mon, n, n = max(n) OVER (PARTITION BY i94addr_id, i94yr) AS is_peak,
       n = min(n) OVER (PARTITION BY i94addr_id, i94yr) AS is_valley FROM (
  SELECT i94addr AS i94addr_id, TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr,
         TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon, count(*) AS n
  FROM arrivals WHERE i94addr IS NOT NULL AND i94yr IS NOT NULL AND i94mon IS NOT NULL GROUP BY 1, 2, 3)
"""


def seasonal_index_by_port(arrivals: DataFrame) -> DataFrame:
    """(i94port_id, i94yr, i94mon, n, seasonal_index): 12 * month's rows / port's rows in the year."""
    counts = (
        arrivals.where(F.col("i94port").isNotNull() & F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
        .groupBy(
            F.col("i94port").alias("i94port_id"),
            double_to_int("i94yr").alias("i94yr"),
            double_to_int("i94mon").alias("i94mon"),
        )
        .agg(_rows().alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("i94port_id", "i94yr"))
    return counts.withColumn("seasonal_index", 12 * F.col("n") / total)


SEASONAL_INDEX_BY_PORT_SQL = """
SELECT i94port_id, i94yr, i94mon, n, 12 * n / sum(n) OVER (PARTITION BY i94port_id, i94yr) AS seasonal_index FROM (
  SELECT i94port AS i94port_id, TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr,
         TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon, count(*) AS n
  FROM arrivals WHERE i94port IS NOT NULL AND i94yr IS NOT NULL AND i94mon IS NOT NULL GROUP BY 1, 2, 3)
"""


def daily_counts(arrivals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per arrival date (and ``by`` columns); rows without an arrival date are left out."""
    by = by or []
    return (
        arrivals.where(F.col("arrdate").isNotNull())
        .groupBy(*by, sas_date("arrdate").alias("arrival_date"))
        .agg(_rows().alias("n"))
        .where(F.col("arrival_date").isNotNull())
    )


def daily_arrivals_moving_average(arrivals: DataFrame, days: int = 7) -> DataFrame:
    """(arrival_date, n, avg_7d) for every calendar day from the first to the last arrival date.

    One scan: arrivals are counted per day first; the gaps between counted days are filled with zero days
    and the trailing average is a window over the day series, whose length is the calendar span of the data
    (a few thousand rows for a decade), not the number of arrivals.
    """
    counts = daily_counts(arrivals).withColumn("_next", F.lead("arrival_date").over(Window.orderBy("arrival_date")))
    following = F.col("_next")
    gaps = F.when(
        F.datediff(following, F.col("arrival_date")) > 1,
        F.sequence(F.date_add("arrival_date", 1), F.date_sub(following, 1)),
    )
    filled = counts.select(
        F.explode(
            F.concat(
                F.array(F.struct(F.col("arrival_date").alias("arrival_date"), F.col("n").alias("n"))),
                F.transform(F.coalesce(gaps, F.array().cast("array<date>")), lambda d: F.struct(d.alias("arrival_date"), F.lit(0).cast("long").alias("n"))),
            )
        ).alias("day")
    ).select("day.arrival_date", "day.n")
    trailing = Window.orderBy("arrival_date").rowsBetween(-(days - 1), Window.currentRow)
    return filled.select("arrival_date", "n", (F.sum("n").over(trailing) / days).alias("avg_7d"))


DAILY_ARRIVALS_MOVING_AVERAGE_SQL = """
WITH c AS (SELECT DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS d, count(*) AS n
           FROM arrivals WHERE arrdate IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
f AS (SELECT cal.d, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c ON cal.d = c.d)
SELECT d AS arrival_date, n, sum(n) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d FROM f
"""


def busiest_day_per_port(arrivals: DataFrame) -> DataFrame:
    """(i94port_id, arrival_date, n, n_days): each port's busiest day, ties to the earliest date."""
    counts = daily_counts(arrivals.where(F.col("i94port").isNotNull()), ["i94port"])
    best = counts.groupBy(F.col("i94port").alias("i94port_id")).agg(
        F.max(F.struct(F.col("n"), F.negative(F.datediff("arrival_date", F.lit("1970-01-01"))).alias("neg"),
                       F.col("arrival_date"))).alias("_b"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return best.select("i94port_id", "_b.arrival_date", "_b.n", "n_days")


BUSIEST_DAY_PER_PORT_SQL = """
SELECT i94port_id, arrival_date, n, n_days FROM (
  SELECT i94port AS i94port_id, d AS arrival_date, n,
         row_number() OVER (PARTITION BY i94port ORDER BY n DESC, d) AS rk,
         count(*) OVER (PARTITION BY i94port) AS n_days
  FROM (SELECT i94port, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS d, count(*) AS n
        FROM arrivals WHERE i94port IS NOT NULL AND arrdate IS NOT NULL GROUP BY 1, 2))
WHERE rk = 1
"""


def port_day_anomalies(arrivals: DataFrame, threshold: int = 3) -> DataFrame:
    """(i94port_id, arrival_date, n, mean_n, z) for port-days more than ``threshold`` deviations from the mean.

    Mean and population deviation are over the port's days with rows, computed as windows over the per-day
    counts, so the arrivals are scanned once. The outlier test is exact in integers,
    (k*n - S)^2 > t^2 * (k*Q - S^2) with k days, S = sum(n), Q = sum(n^2), so days lying exactly on the
    threshold are never decided by rounding.
    """
    counts = daily_counts(arrivals.where(F.col("i94port").isNotNull()), ["i94port"])
    port = Window.partitionBy("i94port")
    stats = counts.select(
        "i94port", "arrival_date", "n",
        F.count(F.lit(1)).over(port).alias("_k"), F.sum("n").over(port).alias("_s"),
        F.sum(F.col("n").cast("decimal(19,0)") * F.col("n")).over(port).alias("_q"),
        F.avg("n").over(port).alias("mean_n"), F.stddev_pop("n").over(port).alias("_sd"),
    )
    big = "decimal(38,0)"
    k, n, s_, q = (F.col(c).cast(big) for c in ["_k", "n", "_s", "_q"])
    spread = k * q - s_ * s_
    outlier = (spread > 0) & ((k * n - s_) * (k * n - s_) > F.lit(threshold * threshold).cast(big) * spread)
    return stats.where(outlier).select(
        F.col("i94port").alias("i94port_id"),
        "arrival_date",
        "n",
        "mean_n",
        ((F.col("n") - F.col("mean_n")) / F.col("_sd")).alias("z"),
    )


PORT_DAY_ANOMALIES_SQL = """
WITH c AS (SELECT i94port, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS d, count(*) AS n
           FROM arrivals WHERE i94port IS NOT NULL AND arrdate IS NOT NULL GROUP BY 1, 2),
s AS (SELECT i94port, CAST(count(*) AS HUGEINT) AS k, CAST(sum(n) AS HUGEINT) AS sn, CAST(sum(n * n) AS HUGEINT) AS q,
             avg(n) AS m, stddev_pop(n) AS sd FROM c GROUP BY 1)
SELECT c.i94port AS i94port_id, d AS arrival_date, n, m AS mean_n, (n - m) / sd AS z
FROM c JOIN s USING (i94port)
WHERE k * q - sn * sn > 0 AND (k * n - sn) * (k * n - sn) > 9 * (k * q - sn * sn)
"""


# --- stays and departures -------------------------------------------------------------------------------


def _stay():
    """Days from arrival to departure, both day counts with their fraction dropped."""
    return F.datediff(sas_date("depdate"), sas_date("arrdate"))


def length_of_stay_by_visa_type(latest: DataFrame) -> DataFrame:
    """(visatype_id, n, avg_stay, min_stay, max_stay, n_negative) over records with both dates.

    ``latest`` holds one row per record (its latest version).
    """
    dated = latest.where(sas_date("arrdate").isNotNull() & sas_date("depdate").isNotNull()).select(
        F.col("visatype").alias("visatype_id"), _stay().alias("stay")
    )
    ok = F.col("stay") >= 0
    return (
        dated.groupBy("visatype_id")
        .agg(
            F.count_if(ok).alias("n"),
            F.avg(F.when(ok, F.col("stay"))).alias("avg_stay"),
            F.min(F.when(ok, F.col("stay"))).alias("min_stay"),
            F.max(F.when(ok, F.col("stay"))).alias("max_stay"),
            F.count_if(~ok).alias("n_negative"),
        )
        .where(F.col("n") >= 1)
    )


def approx_stay_quantiles_by_visa(latest: DataFrame, accuracy: int = 1000) -> DataFrame:
    """(i94visa_id, n, median_stay, p90_stay) per visa category, quantiles within 1/accuracy rank error."""
    stays = latest.where(sas_date("arrdate").isNotNull() & sas_date("depdate").isNotNull()).select(
        double_to_int("i94visa").alias("i94visa_id"), _stay().alias("stay")
    ).where(F.col("stay") >= 0)
    return stays.groupBy("i94visa_id").agg(
        _rows().alias("n"),
        F.percentile_approx("stay", 0.5, accuracy).cast("int").alias("median_stay"),
        F.percentile_approx("stay", 0.9, accuracy).cast("int").alias("p90_stay"),
    )


def departure_match_rate_by_port(latest: DataFrame) -> DataFrame:
    """(i94port_id, n, n_matched, match_rate) over one latest version per record."""
    return latest.groupBy(F.col("i94port").alias("i94port_id")).agg(
        _rows().alias("n"), F.count_if(F.col("matflag") == "M").alias("n_matched")
    ).withColumn("match_rate", F.col("n_matched") / F.col("n"))


def overstayed_admissions(latest: DataFrame) -> DataFrame:
    """(cicid, visatype, admitted_until, departure_date, days_over) for departures after the admitted date."""
    rows = latest.select(
        "cicid", "visatype", parse_mmddyyyy("dtaddto").alias("admitted_until"),
        sas_date("depdate").alias("departure_date"),
    )
    return rows.where(F.col("departure_date") > F.col("admitted_until")).withColumn(
        "days_over", F.datediff("departure_date", "admitted_until")
    )


def approx_distinct_admissions_by_port(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(i94port_id, n_rows, distinct_admissions): exact rows and an estimate of distinct admission numbers.

    HyperLogLog++ sketches merge across tasks, so a port holding a large share of rows needs no exact
    distinct set in any one task. ``rsd`` is the relative standard deviation of the estimate.
    """
    return arrivals.groupBy(F.col("i94port").alias("i94port_id")).agg(
        _rows().alias("n_rows"), F.approx_count_distinct("admnum", rsd).cast("double").alias("distinct_admissions")
    )


# --- airlines and ports ---------------------------------------------------------------------------------


def arrivals_by_airline(arrivals: DataFrame, airlines: DataFrame, broadcast: bool = False) -> DataFrame:
    """(airline_id, airline_name, i94port_id, n): arrivals per airline code and port, one name per code."""
    counts = arrivals.groupBy(F.col("airline").alias("airline_id"), F.col("i94port").alias("i94port_id")).agg(
        _rows().alias("n")
    )
    names = maybe_broadcast(
        airline_by_code(clean_airlines(airlines)).select(F.col("airline_iata_id").alias("airline_id"), "airline_name"),
        broadcast,
    )
    return counts.join(names, "airline_id", "left").select("airline_id", "airline_name", "i94port_id", "n")


def arrivals_by_port_state(arrivals: DataFrame, ports: DataFrame, broadcast: bool = False) -> DataFrame:
    """(port_state, n_rows, n_ports): arrivals per state part of the port name; unmatched ports form null."""
    per_port = arrivals.groupBy("i94port").agg(_rows().alias("n"))
    states = maybe_broadcast(_one_per_key(ports, "port_id", "port_state"), broadcast)
    joined = per_port.join(states, per_port["i94port"] == states["port_id"], "left")
    return joined.groupBy("port_state").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("i94port").alias("n_ports")
    )


# --- demographics ---------------------------------------------------------------------------------------


def state_demographics(demographics: DataFrame) -> DataFrame:
    """(state_code, population, foreign_born, foreign_born_share) over the listed cities of each state."""
    per_state = city_demographics(demographics).groupBy("state_code").agg(
        F.sum("total_population").cast("long").alias("population"),
        F.sum("foreign_born").cast("long").alias("foreign_born"),
    )
    share = F.when(F.col("population") != 0, F.col("foreign_born") / F.col("population"))
    return per_state.withColumn("foreign_born_share", share)


def _arrivals_per_state(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(F.col("i94addr").isNotNull()).groupBy(F.col("i94addr").alias("state_code")).agg(
        _rows().alias("arrivals")
    )


def arrivals_vs_demographics(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals and foreign-born share per state, with Pearson's r across states in every row.

    Both sides are reduced to one row per state before the join; r is an aggregate over those state rows.
    """
    joined = _arrivals_per_state(arrivals).join(state_demographics(demographics), "state_code")
    r = pearson_r(F.col("arrivals").cast("double"), F.col("foreign_born_share"), over=Window.partitionBy())
    return joined.select(
        "state_code", "arrivals", "population", "foreign_born", "foreign_born_share", r.alias("r")
    )


def correlation_interval(points: DataFrame, x: str, y: str, order_by: str, resamples: int = 20_000, seed: int = 7) -> DataFrame:
    """(n_points, r, r_low, r_high): Pearson's r of ``x`` and ``y`` with a 95 % interval from resampling the points.

    ``points`` has a row for each of a bounded number of places; rows with a null ``x`` or ``y`` are left out. Each resample draws as
    many points as there are, with replacement, by hashes of its number, so the same points always give the same interval. One
    in which either variable is constant has no r and doesn't count. All but n_points are null for fewer than three points.
    """
    points = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.row_number().over(Window.orderBy(order_by, x, y)).alias("place"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in "xy" for f in (F.min, F.max)]
    varies = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    r = pearson_r(F.col("x"), F.col("y")).alias("r")
    whole = points.agg(F.count("x").alias("n_points"), r, *ends)
    drawn = (
        points.sparkSession.range(resamples).withColumnRenamed("id", "resample")
        .join(F.broadcast(whole.select("n_points")))
        .select("resample", "n_points", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("n_points", F.lit(1)))).alias("draw"))
        .select("resample", (F.pmod(F.xxhash64("resample", "draw", F.lit(seed)), F.greatest("n_points", F.lit(1))) + 1).cast("int").alias("place"))
    )
    each = drawn.join(F.broadcast(points), "place").groupBy("resample").agg(r, *ends).where(varies)
    low, high = (F.percentile("r", F.lit(p)) for p in (0.025, 0.975))
    interval = each.agg(low.alias("r_low"), high.alias("r_high"))
    enough = varies & (F.col("n_points") >= 3)
    return whole.join(F.broadcast(interval)).select("n_points", *[F.when(enough, F.col(c)).alias(c) for c in ("r", "r_low", "r_high")])


def regress_arrivals_on_foreign_born(per_state: DataFrame) -> DataFrame:
    """(n_states, slope, intercept, r_squared): least squares of arrivals on foreign-born share."""
    fit = least_squares(F.col("foreign_born_share"), F.col("arrivals").cast("double"))
    return per_state.agg(
        fit["n"].cast("long").alias("n_states"),
        fit["slope"].alias("slope"),
        fit["intercept"].alias("intercept"),
        fit["r_squared"].alias("r_squared"),
    )


def arrivals_per_capita_by_state(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """(state_code, arrivals, population, per_1000, rank) for states with listed residents."""
    joined = _arrivals_per_state(arrivals).join(
        state_demographics(demographics).select("state_code", "population"), "state_code"
    ).where(F.col("population") > 0)
    per = joined.withColumn("per_1000", 1000 * F.col("arrivals") / F.col("population"))
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.col("per_1000").desc())).cast("int"))


_STATE_DEMOGRAPHICS_SQL = """
city AS (SELECT city, upper(trim(state_code)) AS state_code, max(total_population) AS tp, max(foreign_born) AS fb
         FROM demographics GROUP BY 1, 2),
st AS (SELECT state_code, CAST(sum(tp) AS BIGINT) AS population, CAST(sum(fb) AS BIGINT) AS foreign_born
       FROM city GROUP BY 1),
arr AS (SELECT i94addr AS state_code, count(*) AS arrivals FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1)
"""

ARRIVALS_PER_CAPITA_BY_STATE_SQL = f"""
WITH {_STATE_DEMOGRAPHICS_SQL}
SELECT state_code, arrivals, population, 1000 * arrivals / population AS per_1000,
       CAST(rank() OVER (ORDER BY 1000 * arrivals / population DESC) AS INTEGER) AS rank
FROM arr JOIN st USING (state_code) WHERE population > 0
"""

ARRIVALS_VS_DEMOGRAPHICS_SQL = f"""
WITH {_STATE_DEMOGRAPHICS_SQL},
j AS (SELECT state_code, arrivals, population, foreign_born,
             CASE WHEN population <> 0 THEN foreign_born / population END AS foreign_born_share
      FROM arr JOIN st USING (state_code)),
r AS (SELECT CASE WHEN count(foreign_born_share) >= 2 AND stddev_pop(arrivals) FILTER (WHERE foreign_born_share IS NOT NULL) > 0
                  AND stddev_pop(foreign_born_share) > 0
             THEN corr(arrivals, foreign_born_share) END AS r FROM j)
SELECT j.*, r.r FROM j, r
"""

REGRESS_ARRIVALS_ON_FOREIGN_BORN_SQL = f"""
WITH {_STATE_DEMOGRAPHICS_SQL},
j AS (SELECT arrivals, CASE WHEN population <> 0 THEN foreign_born / population END AS x
      FROM arr JOIN st USING (state_code))
SELECT count(*) AS n_states,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(arrivals, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(arrivals, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(arrivals) > 0 THEN regr_r2(arrivals, x) END AS r_squared
FROM j WHERE x IS NOT NULL
"""


# --- further analyses ---------------------------------------------------------------------------------


def airline_share_by_port(arrivals: DataFrame, k: int = 5) -> DataFrame:
    """(i94port_id, rank, airline_id, n, share): each port's ``k`` largest airlines by arrival rows.

    share is the airline's fraction of all the port's rows (rows without an airline count in the total but
    are not ranked). Rows are aggregated per (port, airline) before the per-port window, so a port holding a
    large share of all rows reaches the window as one row per airline.
    """
    counts = (
        arrivals.where(F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("i94port_id"), F.col("airline").alias("airline_id"))
        .agg(_rows().alias("n"))
    )
    with_share = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("i94port_id")))
    ranked = top_k_per_group(
        with_share.where(F.col("airline_id").isNotNull()), ["i94port_id"], [F.col("n").desc(), F.col("airline_id")], k
    )
    return ranked.select("i94port_id", "rank", "airline_id", "n", "share")


AIRLINE_SHARE_BY_PORT_SQL = """
SELECT i94port_id, rank, airline_id, n, share FROM (
  SELECT *, row_number() OVER (PARTITION BY i94port_id ORDER BY n DESC, airline_id) AS rank FROM (
    SELECT i94port_id, airline_id, n, n / sum(n) OVER (PARTITION BY i94port_id) AS share FROM (
      SELECT i94port AS i94port_id, airline AS airline_id, count(*) AS n FROM arrivals
      WHERE i94port IS NOT NULL GROUP BY 1, 2))
  WHERE airline_id IS NOT NULL)
WHERE rank <= 5
"""


def citizenship_residence_mismatch(arrivals: DataFrame) -> DataFrame:
    """(i94res_id, n, n_other_citizenship, share): per residence country, travellers of another citizenship.

    Only rows with both codes count; codes are compared as whole numbers.
    """
    res, cit = double_to_int("i94res"), double_to_int("i94cit")
    rows = arrivals.select(res.alias("i94res_id"), cit.alias("_cit")).where(
        F.col("i94res_id").isNotNull() & F.col("_cit").isNotNull()
    )
    return rows.groupBy("i94res_id").agg(
        _rows().alias("n"), F.count_if(F.col("_cit") != F.col("i94res_id")).alias("n_other_citizenship")
    ).withColumn("share", F.col("n_other_citizenship") / F.col("n"))


CITIZENSHIP_RESIDENCE_MISMATCH_SQL = """
SELECT r AS i94res_id, count(*) AS n, count(*) FILTER (WHERE c <> r) AS n_other_citizenship,
       count(*) FILTER (WHERE c <> r) / count(*) AS share
FROM (SELECT TRY_CAST(trunc(i94res) AS INTEGER) AS r, TRY_CAST(trunc(i94cit) AS INTEGER) AS c FROM arrivals)
WHERE r IS NOT NULL AND c IS NOT NULL GROUP BY 1
"""

# Upper bounds (inclusive, in days) and names of the stay-length buckets; longer stays fall in the last one.
STAY_BUCKETS = [(0, "0"), (3, "1-3"), (7, "4-7"), (14, "8-14"), (30, "15-30"), (90, "31-90")]
LONGEST_STAY_BUCKET = "91+"


def stay_length_histogram(latest: DataFrame) -> DataFrame:
    """(i94visa_id, stay_bucket, n, share): stays of recorded departures per visa category in fixed buckets.

    ``latest`` holds one row per record. Departures before arrival are left out; share is relative to the
    category's counted stays.
    """
    stays = latest.where(sas_date("arrdate").isNotNull() & sas_date("depdate").isNotNull()).select(
        double_to_int("i94visa").alias("i94visa_id"), _stay().alias("stay")
    ).where(F.col("stay") >= 0)
    bucket = F.lit(LONGEST_STAY_BUCKET)
    for upper, name in reversed(STAY_BUCKETS):
        bucket = F.when(F.col("stay") <= upper, name).otherwise(bucket)
    counts = stays.groupBy("i94visa_id", bucket.alias("stay_bucket")).agg(_rows().alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("i94visa_id")))


def _with_dimensions(body: str) -> str:
    """A reference query with the code-list dimensions as CTEs ``countries`` and ``ports``."""
    from borderstar.plans.labels import BUILD_COUNTRIES_SQL, BUILD_PORTS_SQL

    return f"WITH countries AS ({BUILD_COUNTRIES_SQL}), ports AS ({BUILD_PORTS_SQL})\n{body}"


def _top_ports_named_sql(counts_sql: str) -> str:
    return _with_dimensions(f"""
SELECT t.origin_id, c.country_name AS origin_name, t.rank, t.i94port_id, p.port_name, t.n
FROM ({counts_sql}) t
LEFT JOIN (SELECT country_id, min(country_name) AS country_name FROM countries GROUP BY 1) c ON c.country_id = t.origin_id
LEFT JOIN (SELECT port_id, min(port_name) AS port_name FROM ports GROUP BY 1) p ON p.port_id = t.i94port_id
""")


TOP_PORTS_BY_ORIGIN_SQL = _top_ports_named_sql(TOP_PORTS_BY_ORIGIN_COUNTS_SQL)
TOP_PORTS_BY_CITIZENSHIP_SQL = _top_ports_named_sql(TOP_PORTS_BY_CITIZENSHIP_COUNTS_SQL)

ARRIVALS_BY_PORT_STATE_SQL = _with_dimensions("""
SELECT s.port_state, CAST(sum(a.n) AS BIGINT) AS n_rows, count(a.i94port) AS n_ports
FROM (SELECT i94port, count(*) AS n FROM arrivals GROUP BY 1) a
LEFT JOIN (SELECT port_id, min(port_state) AS port_state FROM ports GROUP BY 1) s ON s.port_id = a.i94port
GROUP BY 1
""")


def _arrivals_by_airline_sql() -> str:
    from borderstar.plans.dimensions import AIRLINE_BY_CODE_SQL

    return f"""
WITH names AS ({AIRLINE_BY_CODE_SQL})
SELECT a.airline AS airline_id, names.airline_name, a.i94port AS i94port_id, count(*) AS n
FROM arrivals a LEFT JOIN names ON names.airline_iata_id = a.airline
GROUP BY 1, 2, 3
"""


ARRIVALS_BY_AIRLINE_SQL = _arrivals_by_airline_sql()


def _over_latest(body: str) -> str:
    """A reference query over ``latest``, the latest version of every record, and its stays."""
    from borderstar.plans.cleaning import LATEST_RECORDS_SQL

    return f"""
WITH latest AS ({LATEST_RECORDS_SQL}),
dated AS (SELECT *, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS a,
                 DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS d FROM latest)
{body}"""


LENGTH_OF_STAY_BY_VISA_TYPE_SQL = _over_latest("""
SELECT visatype AS visatype_id, count(*) FILTER (WHERE d - a >= 0) AS n, avg(d - a) FILTER (WHERE d - a >= 0) AS avg_stay,
       CAST(min(d - a) FILTER (WHERE d - a >= 0) AS INTEGER) AS min_stay,
       CAST(max(d - a) FILTER (WHERE d - a >= 0) AS INTEGER) AS max_stay,
       count(*) FILTER (WHERE d - a < 0) AS n_negative
FROM dated WHERE a IS NOT NULL AND d IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE d - a >= 0) >= 1
""")

DEPARTURE_MATCH_RATE_BY_PORT_SQL = _over_latest("""
SELECT i94port AS i94port_id, count(*) AS n, count(*) FILTER (WHERE matflag = 'M') AS n_matched,
       count(*) FILTER (WHERE matflag = 'M') / count(*) AS match_rate
FROM latest GROUP BY 1
""")

OVERSTAYED_ADMISSIONS_SQL = _over_latest("""
SELECT cicid, visatype, u AS admitted_until, d AS departure_date, CAST(d - u AS INTEGER) AS days_over FROM (
  SELECT *, CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS u
  FROM dated)
WHERE d > u
""")

STAY_LENGTH_HISTOGRAM_SQL = _over_latest("""
, b AS (SELECT TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa_id,
               CASE WHEN d - a <= 0 THEN '0' WHEN d - a <= 3 THEN '1-3' WHEN d - a <= 7 THEN '4-7'
                    WHEN d - a <= 14 THEN '8-14' WHEN d - a <= 30 THEN '15-30' WHEN d - a <= 90 THEN '31-90'
                    ELSE '91+' END AS stay_bucket
        FROM dated WHERE a IS NOT NULL AND d IS NOT NULL AND d - a >= 0)
SELECT i94visa_id, stay_bucket, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY i94visa_id) AS share
FROM b GROUP BY 1, 2
""")


# --- overstays and presence ---------------------------------------------------------------------------------


def latest_added_date(arrivals: DataFrame) -> datetime.date | None:
    """The latest day on which a record was added to the files; null if no record has a readable one."""
    return arrivals.agg(F.max(parse_yyyymmdd("dtadfile"))).first()[0]


def overstay_rate_by_citizenship(
    latest: DataFrame, countries: DataFrame, as_of: datetime.date | None, broadcast: bool = False
) -> DataFrame:
    """Per country of citizenship, the travellers due to leave before ``as_of`` who left late or have no departure.

    A traveller without a readable admitted-until date is never due.
    """
    until, left = F.col("admitted_until"), F.col("departure_date")
    due = latest.select(
        double_to_int("i94cit").alias("country_id"), parse_mmddyyyy("dtaddto").alias("admitted_until"),
        sas_date("depdate").alias("departure_date"),
    ).where(until < F.lit(as_of).cast("date"))
    counts = due.groupBy("country_id").agg(
        _rows().alias("n_due"), F.count_if(left > until).alias("n_left_late"), F.count_if(left.isNull()).alias("n_no_departure")
    )
    names = maybe_broadcast(_one_per_key(countries, "country_id", "country_name"), broadcast)
    return counts.join(names, "country_id", "left").select(
        "country_id", "country_name", "n_due", "n_left_late", "n_no_departure",
        ((F.col("n_left_late") + F.col("n_no_departure")) / F.col("n_due")).alias("overstay_rate"),
    )


OVERSTAY_RATE_BY_CITIZENSHIP_SQL = _over_latest(f"""
, countries AS ({BUILD_COUNTRIES_SQL}),
due AS (
  SELECT TRY_CAST(trunc(i94cit) AS INTEGER) AS country_id, d,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS u
  FROM dated)
SELECT country_id, (SELECT min(country_name) FROM countries c WHERE c.country_id = due.country_id) AS country_name,
       count(*) AS n_due, count(*) FILTER (WHERE d > u) AS n_left_late, count(*) FILTER (WHERE d IS NULL) AS n_no_departure,
       count(*) FILTER (WHERE d > u OR d IS NULL) / count(*) AS overstay_rate
FROM due
WHERE u < (SELECT max(CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE)) FROM arrivals WHERE regexp_full_match(dtadfile, '[0-9]{{8}}'))
GROUP BY 1
""")


def travellers_present_by_state_day(latest: DataFrame) -> DataFrame:
    """(i94addr_id, day, n_departed, n_open): travellers in the country on each day, by state of address.

    A stay lasts from arrival to departure, both included; without a departure it stays open. Days end with the last
    arrival. Stays are not spread over their days: arrivals and departures are counted per state and day, and running
    sums of these few counts give who is present.
    """
    arrival, departure = F.col("arrival"), F.col("departure")
    stays = latest.select(
        F.col("i94addr").alias("i94addr_id"), sas_date("arrdate").alias("arrival"), sas_date("depdate").alias("departure")
    ).where(arrival.isNotNull() & (departure.isNull() | (departure >= arrival)))
    comes = F.struct(arrival.alias("day"), departure.isNotNull().cast("long").alias("departed"), departure.isNull().cast("long").alias("open"))
    goes = F.struct(F.date_add(departure, 1).alias("day"), F.lit(-1).cast("long").alias("departed"), F.lit(0).cast("long").alias("open"))
    changes = (
        stays.select("i94addr_id", "arrival", F.inline(F.array(comes, goes)))
        .where(F.col("day").isNotNull())
        .groupBy("i94addr_id", "day")
        .agg(F.sum("departed").alias("departed"), F.sum("open").alias("open"), F.max("arrival").alias("arrival"))
    )
    so_far = Window.partitionBy("i94addr_id").orderBy("day")
    last_day = F.col("last_day")
    with_end = changes.withColumn("last_day", F.max("arrival").over(Window.partitionBy()))  # one row per state and day
    levels = with_end.where(F.col("day") <= last_day).select(
        "i94addr_id", "day", F.sum("departed").over(so_far).alias("n_departed"), F.sum("open").over(so_far).alias("n_open"),
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), last_day).alias("until"),
    )
    return levels.where(F.col("n_departed") + F.col("n_open") > 0).select(
        "i94addr_id", F.explode(F.sequence("day", "until")).alias("day"), "n_departed", "n_open"
    )


TRAVELLERS_PRESENT_BY_STATE_DAY_SQL = _over_latest("""
, stays AS (SELECT i94addr, a, d FROM dated WHERE a IS NOT NULL AND (d IS NULL OR d >= a)),
days AS (SELECT CAST(unnest(generate_series(min(a), max(a), INTERVAL 1 DAY)) AS DATE) AS day FROM stays)
SELECT i94addr AS i94addr_id, day, count(d) AS n_departed, count(*) - count(d) AS n_open
FROM stays JOIN days ON day >= a AND (d IS NULL OR day <= d)
GROUP BY 1, 2
""")
