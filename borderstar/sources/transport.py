"""SAS transport files (XPORT, version 5) held as binary values, decoded with built-in Spark expressions.

Such a file consists of 80-byte header records, one description per column, and fixed-width observations. The task that
holds a file cuts it into its observations, first into blocks, since each cut copies the value that it cuts from. A task
needs memory for a few copies of one file, and no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

_RECORD = 80
# Headers of the library and of its data set; then the column descriptions begin.
_DESCRIPTIONS_AT = 8 * _RECORD
_NUMERIC = 1
_BLOCK = 128  # observations


def _bytes(value: Column, start, length) -> Column:
    """``length`` bytes of ``value`` from the offset ``start``, counted from 0."""
    as_column = [x if isinstance(x, Column) else F.lit(x) for x in (start, length)]
    return F.substring(value, as_column[0] + 1, as_column[1])


def _text(value: Column, start, length) -> Column:
    return F.decode(_bytes(value, start, length), "ISO-8859-1")


def _unsigned(value: Column, start, length) -> Column:
    return F.conv(F.hex(_bytes(value, start, length)), 16, 10).cast("int")


def _number(first: Column, fraction: Column) -> Column:
    """The value of a base-16 floating-point number: ``first`` holds its sign bit and 7 bits of exponent.

    With a fraction of 0, any other first byte than that of a zero is a missing-value code.
    """
    size = fraction.cast("double") * F.pow(F.lit(16.0), (first.bitwiseAND(127) - 64 - 14).cast("double"))
    return (
        F.when(fraction != 0, F.when(first >= 128, -size).otherwise(size))
        .when(first.isin(0, 128), 0.0)
    )


def _with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that are computed once a row.

    The optimizer would otherwise put their expressions wherever they are used, also inside loops over observations.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_layout(files: DataFrame, schema: StructType, content: str = "content") -> DataFrame:
    """``files`` with ``n_observations``, ``layout``, ``width`` and ``data_at``: where to find which observations.

    ``layout`` holds the offset and width of each column of ``schema`` within an observation. Columns are found by name,
    whatever their case or position. A file without one of them, with one of another type, or that isn't a transport
    file with one data set fails the job.
    """
    data = F.col(content)
    numeric = {f.name.lower(): isinstance(f.dataType, DoubleType) for f in schema.fields}
    size = F.col("_description_size")

    def described(i: Column) -> Column:
        at = _DESCRIPTIONS_AT + i * size
        return F.struct(
            F.lower(F.trim(_text(data, at + 8, 8))).alias("name"),
            (_unsigned(data, at, 2) == _NUMERIC).alias("numeric"),
            _unsigned(data, at + 84, 4).alias("at"),
            _unsigned(data, at + 4, 2).alias("width"),
        )

    others = [c for c in files.columns if c != content]
    sized = _with_computed(
        files.select(*others, content),
        _description_size=_text(data, 3 * _RECORD + 74, 4).try_cast("int"),
        _n_columns=_text(data, 7 * _RECORD + 54, 4).try_cast("int"),
    )
    described_files = _with_computed(
        sized,
        _columns=F.transform(F.sequence(F.lit(0), F.col("_n_columns") - 1), described),
        _data_header=_DESCRIPTIONS_AT + F.ceil(F.col("_n_columns") * size / _RECORD).cast("int") * _RECORD,
    )
    found = F.transform(
        F.array(*[F.struct(F.lit(n).alias("name"), F.lit(is_number).alias("numeric")) for n, is_number in numeric.items()]),
        lambda wanted: F.get(
            F.filter("_columns", lambda c: (c["name"] == wanted["name"]) & (c["numeric"] == wanted["numeric"])), F.lit(0)
        ),
    )
    is_transport_file = F.coalesce(_text(data, F.col("_data_header"), 23) == "HEADER RECORD*******OBS", F.lit(False))
    layout = (
        F.when(~is_transport_file, F.raise_error(F.lit("not a SAS transport file with one data set")))
        .when(
            F.exists(found, lambda c: c.isNull()),
            F.raise_error(F.concat(
                F.lit("a SAS file lacks one of the expected columns, or has it with another type; it has "),
                F.array_join(F.transform("_columns", lambda c: c["name"]), ", "),
            )),
        )
        .otherwise(found)
    )
    width = F.aggregate("_columns", F.lit(0), lambda total, c: total + c["width"])
    start = F.col("_data_header") + _RECORD
    # The last record is filled up with blanks, which are no observations even where these are short.
    end = F.length(data) - _RECORD + F.length(F.rtrim(_text(data, F.length(data) - _RECORD, _RECORD)))
    return _with_computed(
        described_files,
        layout=layout, width=width, data_at=start, n_observations=F.greatest(F.ceil((end - start) / width), F.lit(0)).cast("int"),
    ).select(*others, content, "layout", "width", "data_at", "n_observations")


def _cut(value: Column, first, length: Column, n: Column) -> Column:
    """``n`` successive parts of ``value`` from offset ``first``; null if there are none."""
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: _bytes(value, first + i * length, length)))


def read_observations(files: DataFrame, schema: StructType, content: str = "content") -> DataFrame:
    """One row per observation of every file: the other columns of ``files``, ``row_no`` and the columns of ``schema``.

    ``row_no`` counts the observations of a file from 0. Numbers are exact and every missing-value code gives null. Text
    loses trailing blanks only; blank text is null. Further columns of a file are dropped, null content gives no rows.
    """
    others = [c for c in files.columns if c != content]
    n, width = F.col("n_observations"), F.col("width")
    blocks = with_layout(files.where(F.col(content).isNotNull()), schema, content).select(
        *others, "layout", "width", "n_observations",
        F.posexplode(_cut(F.col(content), F.col("data_at"), width * _BLOCK, F.ceil(n / _BLOCK).cast("int"))).alias("_block_no", "_block"),
    )
    in_block = F.least(n - F.col("_block_no") * _BLOCK, F.lit(_BLOCK))
    rows = blocks.select(
        *others, "layout", "_block_no", F.posexplode(_cut(F.col("_block"), F.lit(0), width, in_block)).alias("_place", "_observation")
    ).withColumn("row_no", F.col("_block_no") * _BLOCK + F.col("_place"))
    parts, values = [], []
    for i, f in enumerate(schema.fields):
        place = F.col("layout")[i]
        field = _bytes(F.col("_observation"), place["at"], place["width"])
        if isinstance(f.dataType, DoubleType):
            # numbers of fewer than 8 bytes lack the end of the fraction
            digits = F.rpad(F.hex(field), 16, "0")
            parts.append(F.conv(F.substring(digits, 1, 2), 16, 10).cast("int").alias(f"_first_{i}"))
            parts.append(F.conv(F.substring(digits, 3, 14), 16, 10).cast("long").alias(f"_fraction_{i}"))
            values.append(_number(F.col(f"_first_{i}"), F.col(f"_fraction_{i}")).alias(f.name))
        else:
            parts.append(F.rtrim(F.decode(field, "ISO-8859-1")).alias(f"_text_{i}"))
            values.append(F.when(F.col(f"_text_{i}") != "", F.col(f"_text_{i}")).alias(f.name))
    return rows.select(*others, "row_no", *parts).select(*others, "row_no", *values)
