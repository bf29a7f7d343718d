"""Row-level cleaning of raw arrivals: incomplete rows, unknown states, repeats, versions and decoding.

State codes are checked against the states dimension with a semi or outer join on the distinct listed codes.
That dimension comes from the code-list text; when the text's line count proves it small it is broadcast, so
the arrivals are never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderstar.functions import double_to_int, parse_mmddyyyy, parse_yyyymmdd, sas_date_rounded, text_to_int
from borderstar.operators import conform_codes, distinct_rows, drop_null_rows, flag_listed, latest_versions
from borderstar.plans.labels import OTHER_STATE_CODE
from borderstar.schemas import RAW_NAMES


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows whose i94mode and i94addr are both non-null; an empty i94addr is not null and stays."""
    return drop_null_rows(raw, ["i94mode", "i94addr"])


def keep_listed_states(raw: DataFrame, states: DataFrame, broadcast: bool = False) -> DataFrame:
    """Rows whose i94addr exactly equals a listed state code; null never matches."""
    return conform_codes(raw, "i94addr", states, "state_id", "drop", broadcast=broadcast)


def map_unlisted_states(raw: DataFrame, states: DataFrame, broadcast: bool = False) -> DataFrame:
    """Every row; i94addr becomes the catch-all '99' unless it exactly equals a listed state code."""
    return conform_codes(raw, "i94addr", states, "state_id", "other", OTHER_STATE_CODE, broadcast)


# Quarantine reasons in the order the rules are applied.
QUARANTINE_REASONS = ["missing_period", "missing_mode", "missing_state", "unknown_state"]


def quarantine_reason(raw: DataFrame, states: DataFrame, broadcast: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The columns in ``keep``, all raw columns and ``reason``: the first failing rule, null for a clean row."""
    joined = flag_listed(raw, "i94addr", states, "state_id", "_listed", broadcast)
    reason = (
        F.when(F.col("i94yr").isNull() | F.col("i94mon").isNull(), "missing_period")
        .when(F.col("i94mode").isNull(), "missing_mode")
        .when(F.col("i94addr").isNull(), "missing_state")
        .when(~F.col("_listed"), "unknown_state")
    )
    return joined.select(*keep, *RAW_NAMES, reason.alias("reason"))


def version_order() -> list:
    """Ordering of record versions: latest added date first (null or unreadable earliest), then updates."""
    return [parse_yyyymmdd("dtadfile"), F.coalesce(F.col("entdepu") == "U", F.lit(False))]


def latest_records(raw: DataFrame) -> DataFrame:
    """One row per cicid: its latest version by added date, an update flag winning ties."""
    return latest_versions(raw, "cicid", version_order())


def _tie_order() -> list[str]:
    """The columns that decide between versions of a record that ``version_order`` leaves tied in its history."""
    return [c for c in RAW_NAMES if c not in ("cicid", "dtadfile", "entdepu")] + ["dtadfile", "entdepu"]


def current_records(raw: DataFrame) -> DataFrame:
    """One row per cicid: the version that is current in its history."""
    return latest_versions(raw, "cicid", [*version_order(), *[F.col(c) for c in _tie_order()]])


#: Records with more rows than this have their repeated rows merged before the shuffle; at most one in as many rows is such a record.
MANY_ROWS = 10_000


def version_history(raw: DataFrame) -> DataFrame:
    """Every distinct version of every record, with ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``.

    Versions follow the order of ``latest_records``; those it leaves tied follow their other columns, nulls first, so the
    result doesn't depend on the order of the input. All rows of a record are shuffled to one place once. Only of records
    with very many rows are the repeated ones merged before, so that these never gather in one task.
    """
    added, is_update = version_order()
    in_order = Window.partitionBy("_record", "cicid").orderBy(
        F.col("valid_from").asc_nulls_first(), is_update.asc(), *[F.col(c).asc_nulls_first() for c in _tie_order()]
    )
    frequent = raw.groupBy("cicid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > MANY_ROWS).select(F.col("cicid").alias("_id"))
    is_frequent = F.col("cicid").eqNullSafe(F.col("_id"))
    others = raw.join(F.broadcast(frequent), is_frequent, "left_anti")
    rows = others.unionByName(distinct_rows(raw.join(F.broadcast(frequent), is_frequent, "left_semi")))
    # Spark would shuffle once more for a key that is a floating-point number, since it groups these by a normalized form.
    slots = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_record", F.xxhash64("cicid")).repartition(slots, "_record")
    return distinct_rows(rows).withColumn("valid_from", added).select(
        *RAW_NAMES,
        F.row_number().over(in_order).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("is_current"),
    )


def dedupe_records(raw: DataFrame) -> DataFrame:
    """One row per distinct row; versions that differ in any column all stay."""
    return distinct_rows(raw)


def int_codes(raw: DataFrame) -> DataFrame:
    """cicid with i94cit as int and flight number and admitted-until text as int (null when malformed)."""
    return raw.select(
        "cicid",
        double_to_int("i94cit").alias("i94cit_id"),
        text_to_int("fltno").alias("fltno_num"),
        text_to_int("dtaddto").alias("dtaddto_num"),
    )


def decoded_dates(raw: DataFrame) -> DataFrame:
    """cicid with arrival and departure dates from day counts, rounded to whole days."""
    return raw.select(
        "cicid",
        sas_date_rounded("arrdate").alias("arrival_date"),
        sas_date_rounded("depdate").alias("departure_date"),
    )


def admitted_until(raw: DataFrame) -> DataFrame:
    """cicid, dtaddto and the date it spells as MMddyyyy (null for D/S and malformed text)."""
    return raw.select("cicid", "dtaddto", parse_mmddyyyy("dtaddto").alias("admitted_until"))


def quarantine(spark, raw: DataFrame, states: DataFrame, out_dir: str, broadcast: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into ``<out_dir>/outcome=clean`` and ``<out_dir>/outcome=quarantined`` in one pass.

    Both tables are written by a single job partitioned by outcome, so the input is read once. Returns the
    report (outcome, n_rows) and the quarantined rows (raw columns and reason) as written.
    """
    tagged = quarantine_reason(raw, states, broadcast).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    )
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(out_dir)
    written = spark.read.schema(tagged.schema).parquet(out_dir)
    report = written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
    quarantined = written.where(F.col("outcome") == "quarantined").select(*RAW_NAMES, "reason")
    return report, quarantined


# Reference queries in DuckDB SQL over the raw tables, for checking the jobs above.
INCOMPLETE_ARRIVALS_DROPPED_SQL = "SELECT * FROM arrivals WHERE i94mode IS NOT NULL AND i94addr IS NOT NULL"

DISTINCT_ARRIVAL_ROWS_SQL = "SELECT DISTINCT * FROM arrivals"

INT_CODES_SQL = """
SELECT cicid, TRY_CAST(trunc(i94cit) AS INTEGER) AS i94cit_id,
       CASE WHEN regexp_full_match(trim(fltno), '[+-]?[0-9]+') THEN TRY_CAST(trim(fltno) AS INTEGER) END AS fltno_num,
       CASE WHEN regexp_full_match(trim(dtaddto), '[+-]?[0-9]+') THEN TRY_CAST(trim(dtaddto) AS INTEGER) END AS dtaddto_num
FROM arrivals
"""

DECODED_DATES_SQL = """
SELECT cicid, DATE '1960-01-01' + TRY_CAST(round(arrdate) AS INTEGER) AS arrival_date,
       DATE '1960-01-01' + TRY_CAST(round(depdate) AS INTEGER) AS departure_date
FROM arrivals
"""

ADMITTED_UNTIL_SQL = """
SELECT cicid, dtaddto,
       CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
FROM arrivals
"""

LISTED_STATE_ROWS_SQL = r"""
WITH start AS (SELECT min(line_no) AS s FROM label_lines WHERE regexp_matches(text, '^\s*value\s+i94addrl')),
stop AS (SELECT min(line_no) AS e FROM label_lines, start
         WHERE line_no > s AND regexp_replace(text, '''[^'']*''', '', 'g') LIKE '%;%'),
codes AS (SELECT trim(regexp_extract(text, '^\s*''([^'']*)''\s*=', 1)) AS code FROM label_lines, start, stop
          WHERE line_no > s AND line_no <= e AND regexp_matches(text, '^\s*''[^'']*''\s*='))
SELECT * FROM arrivals WHERE i94addr IN (SELECT code FROM codes WHERE code <> '99')
"""


QUARANTINED_ROWS_SQL = r"""
WITH start AS (SELECT min(line_no) AS s FROM label_lines WHERE regexp_matches(text, '^\s*value\s+i94addrl')),
stop AS (SELECT min(line_no) AS e FROM label_lines, start
         WHERE line_no > s AND regexp_replace(text, '''[^'']*''', '', 'g') LIKE '%;%'),
codes AS (SELECT DISTINCT trim(regexp_extract(text, '^\s*''([^'']*)''\s*=', 1)) AS code FROM label_lines, start, stop
          WHERE line_no > s AND line_no <= e AND regexp_matches(text, '^\s*''[^'']*''\s*=')),
listed AS (SELECT code FROM codes WHERE code <> '99'),
tagged AS (SELECT cicid, dtadfile,
                  CASE WHEN i94yr IS NULL OR i94mon IS NULL THEN 'missing_period'
                       WHEN i94mode IS NULL THEN 'missing_mode'
                       WHEN i94addr IS NULL THEN 'missing_state'
                       WHEN i94addr NOT IN (SELECT code FROM listed) THEN 'unknown_state' END AS reason
           FROM arrivals)
SELECT cicid, dtadfile, reason FROM tagged WHERE reason IS NOT NULL
"""


def _unknown_states_mapped_sql() -> str:
    from borderstar.plans.labels import BUILD_STATES_SQL

    columns = ", ".join(
        "CASE WHEN i94addr IN (SELECT state_id FROM states) THEN i94addr ELSE '99' END AS i94addr" if c == "i94addr" else c
        for c in RAW_NAMES
    )
    return f"WITH states AS ({BUILD_STATES_SQL})\nSELECT {columns} FROM arrivals"


UNKNOWN_STATES_MAPPED_SQL = _unknown_states_mapped_sql()


def _latest_records_sql() -> str:
    # Same order as latest_records: added date, update flag, then every column, each greatest first, null lowest.
    tie_break = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_NAMES)
    return f"""
SELECT {", ".join(RAW_NAMES)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cicid
    ORDER BY CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END
               DESC NULLS LAST,
             coalesce(entdepu = 'U', false) DESC, {tie_break}) AS rk
  FROM arrivals)
WHERE rk = 1
"""


# Reference for the latest version per record in DuckDB SQL.
LATEST_RECORDS_SQL = _latest_records_sql()


def _version_history_sql() -> str:
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in RAW_NAMES if c not in ("cicid", "dtadfile", "entdepu"))
    return f"""
SELECT {", ".join(RAW_NAMES)}, CAST(row_number() OVER w AS INTEGER) AS version_no, valid_from,
       lead(valid_from) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY cicid) AS is_current
FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}')
                              THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS valid_from FROM arrivals)
WINDOW w AS (PARTITION BY cicid ORDER BY valid_from ASC NULLS FIRST, coalesce(entdepu = 'U', false), {ties},
             dtadfile ASC NULLS FIRST, entdepu ASC NULLS FIRST)
"""


# Reference for the version history in DuckDB SQL.
VERSION_HISTORY_SQL = _version_history_sql()
