"""Dimensions from the collected lists: airlines, visa types and city demographics.

These lists are small and fixed in size; the jobs still stay in Spark so that they run next to the fact load
and write where it writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from borderstar.functions import blank_to_null, collapse_blanks
from borderstar.plans.labels import label_dimensions
from borderstar.schemas import AIRLINES, DEMOGRAPHICS, DEMOGRAPHICS_EXPORT_HEADERS, VISA_TYPES
from borderstar.sources import load_csv_typed, write_all

# A valid IATA airline code: two characters, each an upper-case letter or a digit.
IATA_CODE = r"^[A-Z0-9]{2}$"
# Characters kept in airline text: letters of any alphabet with their accents, digits and blanks.
_NOT_KEPT = r"[^\p{L}\p{M}\p{Nd} ]"


def clean_text(c) -> F.Column:
    """Delete every character that is not a letter, digit or blank, collapse blanks, trim; empty is null."""
    return blank_to_null(collapse_blanks(F.regexp_replace(F.col(c) if isinstance(c, str) else c, _NOT_KEPT, "")))


def clean_airlines(airlines: DataFrame) -> DataFrame:
    """Rows with a valid two-character IATA code (trimmed); other columns stripped of special characters."""
    code = F.trim(F.col("airline_iata_id"))
    return airlines.where(code.rlike(IATA_CODE)).select(
        code.alias("airline_iata_id"),
        *[clean_text(c).alias(c) for c in ["airline_icao", "airline_name", "airline_callsign", "country", "comment"]],
    )


def airline_by_code(clean: DataFrame) -> DataFrame:
    """One airline per IATA code: the first by (name, icao) in code-point order, nulls after values.

    Remaining ties take the smallest non-null country. A ``min`` over a struct aggregates partially per task.
    """
    first = F.min(
        F.struct(
            F.col("airline_name").isNull().alias("a"), F.col("airline_name").alias("airline_name"),
            F.col("airline_icao").isNull().alias("b"), F.col("airline_icao").alias("airline_icao"),
            F.col("country").isNull().alias("c"), F.col("country").alias("country"),
        )
    )
    return clean.groupBy("airline_iata_id").agg(first.alias("_f")).select(
        "airline_iata_id", "_f.airline_name", "_f.airline_icao", "_f.country"
    )


def city_demographics(demographics: DataFrame) -> DataFrame:
    """One row per city and state code (trimmed, upper case) with city totals counted once."""
    return demographics.groupBy("city", F.upper(F.trim("state_code")).alias("state_code")).agg(
        F.max("total_population").cast("long").alias("total_population"),
        F.max("foreign_born").cast("long").alias("foreign_born"),
        F.count_distinct("race").cast("int").alias("n_race_groups"),
    )


def read_demographics_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the ';'-delimited demographics export by column position into the twelve declared columns."""
    return load_csv_typed(spark, path, DEMOGRAPHICS, sep=";", keep_empty=True)


def write_demographics_export(df: DataFrame, path: str) -> None:
    """Write demographics as the ';'-delimited export: original headers, null as an empty field."""
    renamed = df.select(*[F.col(f.name).alias(h) for f, h in zip(DEMOGRAPHICS.fields, DEMOGRAPHICS_EXPORT_HEADERS)])
    renamed.write.mode("overwrite").option("header", True).option("sep", ";").option("nullValue", "").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)


def typed_by_position(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Take ``df``'s columns by position into ``schema``; a value that does not fit raises when evaluated."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{table}: {len(df.columns)} columns, the declared table has {len(schema.fields)}")
    out = []
    for src, f in zip(df.columns, schema.fields):
        v = F.col(src)
        cast = v.try_cast(f.dataType)
        bad = v.isNotNull() & cast.isNull()
        if isinstance(f.dataType, IntegralType):  # a cast drops fractions silently
            bad |= v.try_cast("decimal(38,10)") != cast
        message = F.concat(F.lit(f"{table}.{f.name}: value does not fit {f.dataType.simpleString()}: "), v.cast("string"))
        out.append(F.when(bad, F.raise_error(message)).otherwise(cast).alias(f.name))
    return df.select(*out)


DIMENSION_LIST_SCHEMAS = {"visa_types": VISA_TYPES, "airlines": AIRLINES, "demographics": DEMOGRAPHICS}


def load_dimension_tables(spark: SparkSession, inputs: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the collected lists into typed tables under ``out_dir``; report (table_name, n_rows).

    Every value is checked before anything is written, so a value that does not fit its type fails the whole
    load and writes nothing.
    """
    typed = {name: typed_by_position(df, DIMENSION_LIST_SCHEMAS[name], name) for name, df in inputs.items()}
    # The hash of every typed column is kept in the result, so no check can be pruned away.
    checks = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.hash(*df.columns)).alias("_touch")).select(
            F.lit(name).alias("table_name"), "n_rows", "_touch"
        )
        for name, df in typed.items()
    ]
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    rows = [(r.table_name, r.n_rows) for r in report.collect()]
    write_all({f"{out_dir}/{name}": df for name, df in typed.items()})
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def dimension_tables(label_lines: DataFrame, visa_types: DataFrame, airlines: DataFrame, demographics: DataFrame) -> dict[str, DataFrame]:
    """The eight dimension tables: five from the code-list text, cleaned airlines, and two lists as given."""
    dims = label_dimensions(label_lines)
    dims["visa_types"] = visa_types
    dims["airlines"] = clean_airlines(airlines)
    dims["demographics"] = demographics
    return dims


def write_dimensions(spark: SparkSession, dims: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each dimension over ``<out_dir>/<name>`` and report (table_name, n_rows) of the written tables."""
    write_all({f"{out_dir}/{name}": df for name, df in dims.items()})
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in dims
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


# Reference for city_demographics in DuckDB SQL over the raw demographics table.
CITY_DEMOGRAPHICS_SQL = """
SELECT city, upper(trim(state_code)) AS state_code, CAST(max(total_population) AS BIGINT) AS total_population,
       CAST(max(foreign_born) AS BIGINT) AS foreign_born, CAST(count(DISTINCT race) AS INTEGER) AS n_race_groups
FROM demographics GROUP BY 1, 2
"""

# Reference for clean_airlines in DuckDB SQL over the raw airlines table.
CLEAN_AIRLINES_SQL = """
SELECT trim(airline_iata_id) AS airline_iata_id,
       nullif(trim(regexp_replace(regexp_replace(airline_icao, '[^\\p{L}\\p{M}\\p{Nd} ]', '', 'g'), ' {2,}', ' ', 'g')), '') AS airline_icao,
       nullif(trim(regexp_replace(regexp_replace(airline_name, '[^\\p{L}\\p{M}\\p{Nd} ]', '', 'g'), ' {2,}', ' ', 'g')), '') AS airline_name,
       nullif(trim(regexp_replace(regexp_replace(airline_callsign, '[^\\p{L}\\p{M}\\p{Nd} ]', '', 'g'), ' {2,}', ' ', 'g')), '') AS airline_callsign,
       nullif(trim(regexp_replace(regexp_replace(country, '[^\\p{L}\\p{M}\\p{Nd} ]', '', 'g'), ' {2,}', ' ', 'g')), '') AS country,
       nullif(trim(regexp_replace(regexp_replace(comment, '[^\\p{L}\\p{M}\\p{Nd} ]', '', 'g'), ' {2,}', ' ', 'g')), '') AS comment
FROM airlines WHERE regexp_full_match(trim(airline_iata_id), '[A-Z0-9]{2}')
"""

# Reference for airline_by_code in DuckDB SQL: the first cleaned row per code by name, then icao, then country.
AIRLINE_BY_CODE_SQL = f"""
WITH clean AS ({CLEAN_AIRLINES_SQL})
SELECT airline_iata_id, airline_name, airline_icao, country FROM (
  SELECT *, row_number() OVER (PARTITION BY airline_iata_id
                               ORDER BY airline_name NULLS LAST, airline_icao NULLS LAST, country NULLS LAST) AS rk
  FROM clean)
WHERE rk = 1
"""

# Reference for the demographics export read back: the table itself.
DEMOGRAPHICS_ROWS_SQL = "SELECT * FROM demographics"


def _dimension_counts_sql() -> str:
    from borderstar.plans import labels

    counted = {
        "ports": labels.BUILD_PORTS_SQL, "countries": labels.BUILD_COUNTRIES_SQL, "modes": labels.BUILD_MODES_SQL,
        "states": labels.BUILD_STATES_SQL, "visa_categories": labels.BUILD_VISA_CATEGORIES_SQL,
        "visa_types": "SELECT * FROM visa_types", "airlines": CLEAN_AIRLINES_SQL, "demographics": "SELECT * FROM demographics",
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})" for name, sql in counted.items())


# References for the row counts reported by the dimension loads.
DIMENSION_COUNTS_SQL = _dimension_counts_sql()
LIST_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in ["visa_types", "airlines", "demographics"]
)
