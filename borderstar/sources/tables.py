"""Table readers and writers.

Readers never infer what they can be told: arrivals are checked against the raw schema, lists given as CSV are
read by column position into declared types. Writers always name their target; there is no default path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from borderstar.schemas import RAW_ARRIVALS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def check_columns(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """Check that ``df`` has every column of ``schema`` with its type; return them in schema order.

    Extra columns are dropped. A missing column or a different type raises ``ValueError`` naming all problems.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what} does not match its schema: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_raw_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Read raw arrival records from Parquet and check them against the 28-column raw schema."""
    return check_columns(spark.read.parquet(path), RAW_ARRIVALS, "raw arrivals")


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read CSV files with a header line, inferring each column's type from the values.

    Inference makes an extra pass over the data; prefer ``load_csv_typed`` for recurring loads.
    """
    return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)


def load_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",", keep_empty: bool = False) -> DataFrame:
    """Read CSV files by column position into ``schema``, skipping each file's header line.

    Header names are ignored, so the file's own naming does not matter. A value that does not fit its column
    type fails the read (FAILFAST) instead of becoming null. An empty field is null. So is one that holds just a pair of
    quotes, unless ``keep_empty`` makes it empty text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("sep", sep)
        .option("nullValue", "\0" if keep_empty else "")  # what the parser puts into empty fields
        .option("emptyValue", "")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet dataset at ``path``, replacing it by default."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``by``, replacing the whole dataset by default.

    Rows are first rebalanced on the partition columns so that each output folder is written by few tasks and
    a hot value is split evenly across tasks instead of landing in one. The overwrite is static whatever the
    session's default, so partitions missing from ``df`` do not survive a replacement.
    """
    (
        df.hint("rebalance", *by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def write_all(writes: dict[str, DataFrame], max_parallel: int = 8) -> None:
    """Overwrite several independent Parquet datasets (path -> rows), submitting the jobs concurrently.

    Small tables are dominated by per-job overhead, so their jobs run side by side on Spark's scheduler
    instead of one after another. The first failure is raised after all submitted writes have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(write_parquet, df, path) for path, df in writes.items()]
    for f in futures:
        f.result()
