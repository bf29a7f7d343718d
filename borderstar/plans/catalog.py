"""The star schema as catalog tables: create, drop and insert by position.

The catalog manages the tables, in a database whose files lie at the given location: dropping a table drops its rows, so
none come back when it is created again. Parents are created before the tables that refer to them. Keys are not enforced
by Parquet tables; ``borderstar.plans.quality`` checks them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from borderstar.schemas import (
    AIRLINES,
    COUNTRIES,
    DEMOGRAPHICS,
    FACT,
    MODES,
    PORTS,
    STAGED_ARRIVALS,
    STATES,
    VISA_CATEGORIES,
    VISA_TYPES,
)

# The ten tables in creation order: staging, then parents, then the tables that refer to them.
STAR_SCHEMA: dict[str, StructType] = {
    "immigration_staging": STAGED_ARRIVALS,
    "ports": PORTS,
    "countries": COUNTRIES,
    "modes": MODES,
    "states": STATES,
    "visa_categories": VISA_CATEGORIES,
    "visa_types": VISA_TYPES,
    "airlines": AIRLINES,
    "demographics": DEMOGRAPHICS,
    "immigration": FACT,
}


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the ten tables if absent; return the qualified table names in order.

    Tables that exist keep their rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for table, schema in STAR_SCHEMA.items():
        name = f"{database}.{table}"
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")
        names.append(name)
    return names


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop the ten tables and their rows, if present, children first."""
    for table in reversed(list(STAR_SCHEMA)):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into catalog table ``table`` by column position.

    The rows are first put in the table's column order by name, so the positional insert cannot swap
    columns; a missing column fails before anything is written.
    """
    target = df.sparkSession.table(table).columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: input lacks columns {missing}")
    df.select(*target).write.insertInto(table, overwrite=overwrite)


def insert_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to catalog table ``table``: each value goes to the column at its place, whatever its name."""
    df.write.insertInto(table, overwrite=False)


def reset_report(spark: SparkSession, database: str, location: str, lists: dict[str, DataFrame]) -> DataFrame:
    """Create the schema, load ``lists`` into their tables, reset it, and drop it; report the rows of each table.

    One row per table: (table_name, definition, n_kept, n_after_reset). ``n_kept`` is counted after the tables were
    created a second time, which must not change them, ``n_after_reset`` after they were dropped and created again.
    """
    create_tables(spark, database, location)
    for table, rows in lists.items():
        insert_rows(rows, f"{database}.{table}")
    create_tables(spark, database, location)
    kept = {t: spark.table(f"{database}.{t}").count() for t in STAR_SCHEMA}
    drop_tables(spark, database)
    create_tables(spark, database, location)
    report = []
    for t in STAR_SCHEMA:
        table = spark.table(f"{database}.{t}")
        definition = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
        report.append((t, definition, kept[t], table.count()))
    drop_tables(spark, database)
    return spark.createDataFrame(report, "table_name string, definition string, n_kept bigint, n_after_reset bigint")
