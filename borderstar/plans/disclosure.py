"""Traveller counts for open publication: no published group is smaller than a limit.

Travellers in groups that are too small lose one detail after another, the least needed first, and are grouped again among
themselves until their group is large enough. Those who stay in small groups with all details gone are withheld.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderstar.plans.cleaning import current_records
from borderstar.plans.fact import fact_columns

FIELDS = ["i94yr", "i94mon", "i94res_id", "i94addr_id", "i94visa_id", "gender"]
#: The details that may be blanked, in this order.
BLANKED = ["gender", "i94visa_id", "i94addr_id", "i94res_id"]


def publish_release(spark: SparkSession, raw: DataFrame, release_path: str, work_path: str, k: int = 10) -> tuple[DataFrame, int]:
    """Writes the groups of at least ``k`` travellers to ``release_path``; returns them and how many travellers are withheld.

    A traveller is a record id in its current version. Columns: the six fields, null where missing or blanked; ``n_blanked``, which
    tells the two apart; ``n_travellers``. Counts of small groups go to ``work_path`` only, which is not for publication.
    """
    groups = fact_columns(current_records(raw)).groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n"))
    published = []
    for blanked in range(len(BLANKED) + 1):
        if blanked:
            left = groups.where(F.col("n") < k).withColumn(BLANKED[blanked - 1], F.lit(None).cast(groups.schema[BLANKED[blanked - 1]].dataType))
            groups = left.groupBy(*FIELDS).agg(F.sum("n").alias("n"))
        path = f"{work_path}/blanked={blanked}"
        groups.write.mode("overwrite").parquet(path)
        groups = spark.read.schema(groups.schema).parquet(path)
        published.append(groups.where(F.col("n") >= k).select(*FIELDS, F.lit(blanked).alias("n_blanked"), F.col("n").alias("n_travellers")))
    withheld = groups.where(F.col("n") < k).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    functools.reduce(DataFrame.union, published).write.mode("overwrite").parquet(release_path)
    return spark.read.parquet(release_path), withheld


def _published_groups_sql(k: int = 10) -> str:
    from borderstar.plans.cleaning import VERSION_HISTORY_SQL
    from borderstar.plans.fact import FACT_COLUMNS_SQL

    parts = [f"current AS (SELECT * FROM ({VERSION_HISTORY_SQL}) WHERE is_current)"]
    parts.append(f"t0 AS ({FACT_COLUMNS_SQL.replace('FROM arrivals', 'FROM current')})")
    for i in range(len(BLANKED) + 1):
        fields = ", ".join(FIELDS)
        parts.append(f"g{i} AS (SELECT {fields}, count(*) AS n FROM t{i} GROUP BY {fields})")
        same = " AND ".join(f"t.{f} IS NOT DISTINCT FROM g.{f}" for f in FIELDS)
        if i < len(BLANKED):
            left = ", ".join(f"NULL AS {f}" if f == BLANKED[i] else f"t.{f}" for f in FIELDS)
            parts.append(f"t{i + 1} AS (SELECT {left} FROM t{i} t JOIN g{i} g ON {same} WHERE n < {k})")
    selects = [f"SELECT {', '.join(FIELDS)}, {i} AS n_blanked, n AS n_travellers FROM g{i} WHERE n >= {k}" for i in range(len(BLANKED) + 1)]
    return f"WITH {', '.join(parts)}\n" + " UNION ALL ".join(selects)


# Reference for the published groups in DuckDB SQL, traveller by traveller.
PUBLISHED_GROUPS_SQL = _published_groups_sql()
