"""The star schema: enrichment of the fact with labels, and the whole load.

The load runs convert -> stage -> dimensions -> fact -> checks as Spark writes to one output folder given by
the caller. Every table is overwritten, so running the load again gives the same tables and the same report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderstar.operators.joins import maybe_broadcast
from borderstar.operators.quality import non_empty_report
from borderstar.plans.dimensions import dimension_tables
from borderstar.plans.fact import build_fact, fact_columns, write_months
from borderstar.plans.staging import stage_arrivals
from borderstar.schemas import FACT, FACT_NAMES
from borderstar.sources import write_all

# Tables of the star schema in load order: staging, the eight dimensions, then the fact.
STAR_TABLES = [
    "immigration_staging", "ports", "countries", "modes", "states", "visa_categories", "visa_types", "airlines",
    "demographics", "immigration",
]


def _first_per_key(dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key (the smallest by ``cols``, nulls last), so joining it never multiplies rows."""
    order = [x for c in cols for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = F.min(F.struct(*order)).alias("_b")
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def enrich(fact: DataFrame, dims: Mapping[str, DataFrame], broadcast: bool = False) -> DataFrame:
    """Fact columns (no id) plus their labels; unmatched or null codes give null labels.

    Each dimension is reduced to one row per key, so the row count stays the fact's. With ``broadcast``
    (the dimensions were proven small) every join is a broadcast hash join and the fact is never shuffled.
    """

    def one(name, key, cols):
        return maybe_broadcast(_first_per_key(dims[name], key, cols), broadcast)

    ports = one("ports", "port_id", ["port_name", "port_state"])
    countries = one("countries", "country_id", ["country_name"])
    modes = one("modes", "mode_id", ["mode_name"])
    states = one("states", "state_id", ["state_name"])
    cats = one("visa_categories", "visa_id", ["visa_category"])
    types = one("visa_types", "visa_type_id", ["visa_type"])
    f = fact.select(*[c for c in FACT_NAMES if c != "id"])
    out = (
        f.join(ports.withColumnRenamed("port_id", "i94port_id"), "i94port_id", "left")
        .join(countries.select(F.col("country_id").alias("i94cit_id"), F.col("country_name").alias("citizenship")), "i94cit_id", "left")
        .join(countries.select(F.col("country_id").alias("i94res_id"), F.col("country_name").alias("residence")), "i94res_id", "left")
        .join(modes.withColumnRenamed("mode_id", "i94mode_id"), "i94mode_id", "left")
        .join(states.withColumnRenamed("state_id", "i94addr_id"), "i94addr_id", "left")
        .join(cats.withColumnRenamed("visa_id", "i94visa_id"), "i94visa_id", "left")
        .join(types.withColumnRenamed("visa_type_id", "visatype_id"), "visatype_id", "left")
    )
    labels = ["port_name", "port_state", "citizenship", "residence", "mode_name", "state_name", "visa_category", "visa_type"]
    return out.select(*[c for c in FACT_NAMES if c != "id"], *labels)


def enrich_raw(raw: DataFrame, dims: Mapping[str, DataFrame], broadcast: bool = False) -> DataFrame:
    """Enrichment straight from raw arrivals: fact columns are derived on the fly, no ids needed."""
    return enrich(fact_columns(raw), dims, broadcast)


def load_star_schema(
    spark: SparkSession,
    raw: DataFrame,
    label_lines: DataFrame,
    visa_types: DataFrame,
    airlines: DataFrame,
    demographics: DataFrame,
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load all ten tables under ``out_dir`` and return the non-empty check of each.

    Staging is written first and read back, so the fact's dense ids are computed over a stable file scan.
    The fact is partitioned by year and month. ``strict`` raises when a table has no rows.
    """
    staging_path = f"{out_dir}/immigration_staging"
    dims = dimension_tables(label_lines, visa_types, airlines, demographics)
    # staging and the eight dimensions do not depend on each other, so their writes run side by side
    write_all({staging_path: stage_arrivals(raw), **{f"{out_dir}/{name}": df for name, df in dims.items()}})
    staged = spark.read.parquet(staging_path)
    fact_path = f"{out_dir}/immigration"
    write_months(build_fact(staged), fact_path)
    written = {}
    for name in STAR_TABLES:
        if name == "immigration":
            written[name] = spark.read.schema(FACT).parquet(fact_path)
        else:
            written[name] = spark.read.parquet(f"{out_dir}/{name}")
    return non_empty_report(written, strict=strict)


def _enriched_arrivals_sql() -> str:
    from borderstar.plans import labels
    from borderstar.plans.fact import FACT_COLUMNS_SQL

    return f"""
WITH f AS ({FACT_COLUMNS_SQL}),
ports AS ({labels.BUILD_PORTS_SQL}), countries AS ({labels.BUILD_COUNTRIES_SQL}), modes AS ({labels.BUILD_MODES_SQL}),
states AS ({labels.BUILD_STATES_SQL}), cats AS ({labels.BUILD_VISA_CATEGORIES_SQL}),
p AS (SELECT port_id, arg_min(port_name, (port_name, port_state)) AS port_name,
             arg_min(port_state, (port_name, port_state)) AS port_state FROM ports GROUP BY 1),
c AS (SELECT country_id, min(country_name) AS country_name FROM countries GROUP BY 1),
m AS (SELECT mode_id, min(mode_name) AS mode_name FROM modes GROUP BY 1),
s AS (SELECT state_id, min(state_name) AS state_name FROM states GROUP BY 1),
v AS (SELECT visa_id, min(visa_category) AS visa_category FROM cats GROUP BY 1),
t AS (SELECT visa_type_id, min(visa_type) AS visa_type FROM visa_types GROUP BY 1)
SELECT f.*, p.port_name, p.port_state, c1.country_name AS citizenship, c2.country_name AS residence, m.mode_name,
       s.state_name, v.visa_category, t.visa_type
FROM f
LEFT JOIN p ON p.port_id = f.i94port_id
LEFT JOIN c c1 ON c1.country_id = f.i94cit_id
LEFT JOIN c c2 ON c2.country_id = f.i94res_id
LEFT JOIN m ON m.mode_id = f.i94mode_id
LEFT JOIN s ON s.state_id = f.i94addr_id
LEFT JOIN v ON v.visa_id = f.i94visa_id
LEFT JOIN t ON t.visa_type_id = f.visatype_id
"""


# Reference for the enrichment in DuckDB SQL over the raw tables.
ENRICHED_ARRIVALS_SQL = _enriched_arrivals_sql()


def _star_schema_counts_sql() -> str:
    from borderstar.plans.dimensions import DIMENSION_COUNTS_SQL

    return f"""
WITH c AS (
  SELECT 'immigration_staging' AS table_name, count(*) AS n_rows FROM arrivals
  UNION ALL {DIMENSION_COUNTS_SQL}
  UNION ALL SELECT 'immigration', count(*) FROM arrivals)
SELECT table_name, n_rows, n_rows >= 1 AS passed FROM c
"""


# Reference for the load report in DuckDB SQL: staging and fact keep every arrival row.
STAR_SCHEMA_COUNTS_SQL = _star_schema_counts_sql()
