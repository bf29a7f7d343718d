"""Checks and defect reports over arrivals and the dimensions.

Key and orphan checks aggregate the checked table by key first, so every join they make sees one row per
distinct value, never the arrival rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borderstar.functions import double_to_int, parse_yyyymmdd, sas_date
from borderstar.operators import key_violations
from borderstar.operators.joins import maybe_broadcast
from borderstar.schemas import RAW_NAMES

def _rows():
    return F.count(F.lit(1))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_report(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Null and duplicate values of the declared keys of the given dimension tables.

    ``dims`` maps table names (ports, countries, visa_types, airlines, demographics, ...) to their rows. The
    countries table is also checked for its unique name.
    """
    from borderstar.schemas import PRIMARY_KEYS, UNIQUE_KEYS

    parts = []
    for name, df in dims.items():
        parts.append(key_violations(df, name, PRIMARY_KEYS[name]))
        if name in UNIQUE_KEYS:
            parts.append(key_violations(df, name, UNIQUE_KEYS[name]))
    return _union(parts)


# Foreign keys of the fact: (fact column, dimension, parent key column).
FACT_FOREIGN_KEYS = [
    ("i94cit_id", "countries", "country_id"),
    ("i94res_id", "countries", "country_id"),
    ("i94port_id", "ports", "port_id"),
    ("i94mode_id", "modes", "mode_id"),
    ("i94addr_id", "states", "state_id"),
    ("i94visa_id", "visa_categories", "visa_id"),
    ("visatype_id", "visa_types", "visa_type_id"),
]


def _pairs(df: DataFrame, items: list[tuple[str, Column]]) -> DataFrame:
    """(relation, value) for each row and item, values as text; one scan of ``df`` for all items."""
    structs = [F.struct(F.lit(rel).alias("relation"), v.cast("string").alias("value")) for rel, v in items]
    return df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def foreign_key_report(
    fact: DataFrame, dims: Mapping[str, DataFrame], airlines: DataFrame, demographics: DataFrame, broadcast: bool = False
) -> DataFrame:
    """(relation, value, n_rows) for every non-null child value without a parent.

    ``fact`` has the fact's columns (id not needed); ``dims`` holds countries, ports, modes, states,
    visa_categories and visa_types. Airline countries match country names trimmed and upper-cased.
    All fact keys are unpivoted in one scan and counted in one aggregation, then checked in one anti join
    against the parents' keys (broadcast when ``broadcast`` says the dimensions are proven small).
    """
    fact_items = [(f"{c} -> {dim}.{key}", F.col(c)) for c, dim, key in FACT_FOREIGN_KEYS]
    children = (
        _pairs(fact, fact_items)
        .unionByName(_pairs(airlines, [("airlines.country -> countries.country_name", F.upper(F.trim("country")))]))
        .unionByName(_pairs(demographics, [("demographics.state_code -> states.state_id", F.col("state_code"))]))
    )
    counted = children.groupBy("relation", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    parent_items = [
        (f"{c} -> {dim}.{key}", dims[dim].select(F.col(key).cast("string").alias("value"))) for c, dim, key in FACT_FOREIGN_KEYS
    ] + [
        ("airlines.country -> countries.country_name", dims["countries"].select(F.upper(F.trim("country_name")).alias("value"))),
        ("demographics.state_code -> states.state_id", dims["states"].select(F.col("state_id").alias("value"))),
    ]
    parents = _union([df.select(F.lit(rel).alias("relation"), "value") for rel, df in parent_items])
    parents = maybe_broadcast(parents.where(F.col("value").isNotNull()).distinct(), broadcast)
    return counted.join(parents, ["relation", "value"], "left_anti").select("relation", "value", "n_rows")


def reconcile_counts(raw: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """(stage, n_rows, matches_previous) for raw, staging and fact, each compared with the stage before."""
    stages = [("raw", raw), ("staging", staged), ("fact", fact)]
    counts = _union(
        [df.agg(_rows().alias("n_rows")).select(F.lit(i).alias("_i"), F.lit(name).alias("stage"), "n_rows")
         for i, (name, df) in enumerate(stages)]
    )
    previous = F.lag("n_rows").over(Window.orderBy("_i"))
    return counts.select("stage", "n_rows", (F.col("n_rows") == previous).alias("matches_previous"))


def date_consistency_report(raw: DataFrame) -> DataFrame:
    """Per monthly file (i94yr, i94mon): rows, arrivals outside the month, departures before arrival,
    missing departures and unreadable added dates."""
    yr, mon = double_to_int("i94yr"), double_to_int("i94mon")
    arrival, departure = sas_date("arrdate"), sas_date("depdate")
    outside = arrival.isNotNull() & ((F.year(arrival) != yr) | (F.month(arrival) != mon))
    return raw.groupBy(yr.alias("i94yr"), mon.alias("i94mon")).agg(
        _rows().alias("n_rows"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("n_outside_month"),
        F.count_if(F.coalesce(departure < arrival, F.lit(False))).alias("n_depart_before_arrival"),
        F.count_if(F.col("depdate").isNull()).alias("n_no_departure"),
        F.count_if(parse_yyyymmdd("dtadfile").isNull()).alias("n_bad_added"),
    )


DATE_CONSISTENCY_REPORT_SQL = """
SELECT yr AS i94yr, mon AS i94mon, count(*) AS n_rows,
       count(*) FILTER (WHERE a IS NOT NULL AND (year(a) <> yr OR month(a) <> mon)) AS n_outside_month,
       count(*) FILTER (WHERE d < a) AS n_depart_before_arrival,
       count(*) FILTER (WHERE depdate IS NULL) AS n_no_departure,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(dtadfile, '[0-9]{8}'), false)
                          OR try_strptime(dtadfile, '%Y%m%d') IS NULL) AS n_bad_added
FROM (SELECT *, TRY_CAST(trunc(i94yr) AS INTEGER) AS yr, TRY_CAST(trunc(i94mon) AS INTEGER) AS mon,
             DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS a,
             DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS d FROM arrivals)
GROUP BY 1, 2
"""


def late_arrival_records(raw: DataFrame) -> DataFrame:
    """Rows whose arrival date is outside their file's month, with the days until they were added."""
    yr, mon = double_to_int("i94yr"), double_to_int("i94mon")
    arrival = sas_date("arrdate")
    rows = raw.select(
        "cicid", yr.alias("i94yr"), mon.alias("i94mon"), arrival.alias("arrival_date"),
        parse_yyyymmdd("dtadfile").alias("added_date"),
    ).where(F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull() & F.col("arrival_date").isNotNull())
    late = (F.year("arrival_date") != F.col("i94yr")) | (F.month("arrival_date") != F.col("i94mon"))
    return rows.where(late).withColumn("lag_days", F.datediff("added_date", "arrival_date"))


LATE_ARRIVAL_RECORDS_SQL = """
SELECT cicid, yr AS i94yr, mon AS i94mon, a AS arrival_date, added AS added_date,
       CAST(added - a AS INTEGER) AS lag_days
FROM (SELECT cicid, TRY_CAST(trunc(i94yr) AS INTEGER) AS yr, TRY_CAST(trunc(i94mon) AS INTEGER) AS mon,
             DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS a,
             CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS added
      FROM arrivals)
WHERE yr IS NOT NULL AND mon IS NOT NULL AND a IS NOT NULL AND (year(a) <> yr OR month(a) <> mon)
"""


def implausible_ages(raw: DataFrame, max_age: int = 120) -> DataFrame:
    """(cicid, i94bir, biryear, problem) for ages out of range or birth years that disagree with the age."""
    gap = F.col("i94yr") - F.col("i94bir") - F.col("biryear")
    problem = F.when((F.col("i94bir") < 0) | (F.col("i94bir") > max_age), "age_out_of_range").when(
        F.col("i94yr").isNotNull() & F.col("biryear").isNotNull() & ~gap.isin(0, 1), "birth_year_mismatch"
    )
    return raw.where(F.col("i94bir").isNotNull()).select("cicid", "i94bir", "biryear", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


IMPLAUSIBLE_AGES_SQL = """
SELECT cicid, i94bir, biryear, problem FROM (
  SELECT cicid, i94bir, biryear,
         CASE WHEN i94bir < 0 OR i94bir > 120 THEN 'age_out_of_range'
              WHEN i94yr IS NOT NULL AND biryear IS NOT NULL AND i94yr - i94bir - biryear NOT IN (0, 1)
              THEN 'birth_year_mismatch' END AS problem
  FROM arrivals WHERE i94bir IS NOT NULL)
WHERE problem IS NOT NULL
"""


def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """(cicid, n_rows, n_versions, has_update) for record ids that occur more than once.

    Rows are first reduced to distinct rows with their multiplicity (one shuffle on all columns, combined per
    task), then grouped by cicid.
    """
    versions = raw.groupBy(*RAW_NAMES).agg(_rows().alias("_copies"))
    per_id = versions.groupBy("cicid").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        _rows().alias("n_versions"),
        F.coalesce(F.max(F.col("entdepu") == "U"), F.lit(False)).alias("has_update"),
    )
    return per_id.where(F.col("n_rows") >= 2)


DUPLICATE_RECORD_REPORT_SQL = """
SELECT cicid, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions, coalesce(bool_or(entdepu = 'U'), false) AS has_update
FROM (SELECT cicid, entdepu, count(*) AS c FROM arrivals
      GROUP BY cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa,
               count, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender,
               insnum, airline, admnum, fltno, visatype)
GROUP BY cicid HAVING sum(c) >= 2
"""

NULL_PROFILE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (" OR isnan(" + c + ")" if c in {"cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate",
                                       "i94bir", "i94visa", "count", "biryear", "admnum"} else "")
    + ") AS n_null, count(*) AS n_rows FROM arrivals"
    for c in RAW_NAMES
)


def _key_violations_sql() -> str:
    from borderstar.plans import labels

    def group(table: str, cols: list[str], source: str | None = None) -> str:
        value = "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        return (
            f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_name, {value} AS key_value, "
            f"bool_or({any_null}) AS any_null, count(*) AS n_rows FROM {source or table} GROUP BY {', '.join(cols)}"
        )

    parts = [
        group("visa_types", ["visa_type_id"]),
        group("airlines", ["airline_iata_id", "airline_icao", "airline_name"]),
        group("demographics", ["city", "state_code", "race"]),
        group("ports", ["port_id"]),
        group("countries", ["country_id"]),
        group("countries", ["country_name"]),
    ]
    return (
        f"WITH ports AS ({labels.BUILD_PORTS_SQL}), countries AS ({labels.BUILD_COUNTRIES_SQL}),\n"
        "k AS (" + "\nUNION ALL\n".join(parts) + ")\n"
        "SELECT table_name, key_name, key_value, CASE WHEN any_null THEN 'null' ELSE 'duplicate' END AS problem, n_rows\n"
        "FROM k WHERE any_null OR n_rows > 1"
    )


def _foreign_key_orphans_sql() -> str:
    from borderstar.plans import labels
    from borderstar.plans.fact import FACT_COLUMNS_SQL

    dims = {"countries": labels.BUILD_COUNTRIES_SQL, "ports": labels.BUILD_PORTS_SQL, "modes": labels.BUILD_MODES_SQL,
            "states": labels.BUILD_STATES_SQL, "visa_categories": labels.BUILD_VISA_CATEGORIES_SQL}
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in dims.items())
    child = [f"SELECT '{c} -> {d}.{k}' AS relation, CAST({c} AS VARCHAR) AS value FROM f" for c, d, k in FACT_FOREIGN_KEYS]
    child += [
        "SELECT 'airlines.country -> countries.country_name', upper(trim(country)) FROM airlines",
        "SELECT 'demographics.state_code -> states.state_id', state_code FROM demographics",
    ]
    parent = [f"SELECT '{c} -> {d}.{k}' AS relation, CAST({k} AS VARCHAR) AS value FROM {d}" for c, d, k in FACT_FOREIGN_KEYS]
    parent += [
        "SELECT 'airlines.country -> countries.country_name', upper(trim(country_name)) FROM countries",
        "SELECT 'demographics.state_code -> states.state_id', state_id FROM states",
    ]
    return (
        f"WITH f AS ({FACT_COLUMNS_SQL}), {ctes},\n"
        "child AS (" + "\nUNION ALL\n".join(child) + "),\n"
        "parent AS (" + "\nUNION ALL\n".join(parent) + ")\n"
        "SELECT relation, value, count(*) AS n_rows FROM child\n"
        "WHERE value IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM parent p WHERE p.relation = child.relation AND p.value = child.value)\n"
        "GROUP BY 1, 2"
    )


# References for the key checks in DuckDB SQL over the raw tables.
PRIMARY_KEY_VIOLATIONS_SQL = _key_violations_sql()
FOREIGN_KEY_ORPHANS_SQL = _foreign_key_orphans_sql()


def _profile_sql(exclude=("cicid", "i94yr", "i94mon"), k: int = 100) -> str:
    from borderstar.schemas import RAW_ARRIVAL_COLUMNS
    from pyspark.sql.types import StringType

    parts = []
    for name, dtype in RAW_ARRIVAL_COLUMNS:
        if name in exclude:
            continue
        if isinstance(dtype, StringType):
            parts.append(f"SELECT '{name}' AS column_name, {name} AS text_value, CAST(NULL AS DOUBLE) AS number_value, "
                         f"count(*) AS n FROM arrivals GROUP BY {name}")
        else:
            parts.append(f"SELECT '{name}' AS column_name, CAST(NULL AS VARCHAR) AS text_value, "
                         f"CAST({name} AS DOUBLE) AS number_value, count(*) AS n FROM arrivals GROUP BY {name}")
    return (
        "SELECT column_name, text_value, number_value, n, CAST(rank AS INTEGER) AS rank FROM (\n"
        "  SELECT *, row_number() OVER (PARTITION BY column_name\n"
        "                               ORDER BY n DESC, number_value ASC NULLS LAST, text_value ASC NULLS LAST) AS rank\n"
        "  FROM (" + "\n  UNION ALL\n".join(parts) + "))\n"
        f"WHERE rank <= {k}"
    )


# References in DuckDB SQL: the column profile, the non-empty check of the inputs and the load counts.
PROFILE_ARRIVALS_SQL = _profile_sql()

TABLES_NON_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(*) >= 1 AS passed FROM {t}"
    for t in ["arrivals", "label_lines", "visa_types", "airlines", "demographics"]
)

LOAD_COUNTS_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows, CAST(NULL AS BOOLEAN) AS matches_previous FROM arrivals
UNION ALL SELECT 'staging', count(*), true FROM arrivals
UNION ALL SELECT 'fact', count(*), true FROM arrivals
"""
