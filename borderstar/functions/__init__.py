"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay in codegen."""

from borderstar.functions.codes import (
    SAS_EPOCH,
    double_to_int,
    text_to_int,
    sas_date,
    sas_date_rounded,
    parse_mmddyyyy,
    parse_yyyymmdd,
    collapse_blanks,
    blank_to_null,
)

__all__ = [
    "SAS_EPOCH",
    "double_to_int",
    "text_to_int",
    "sas_date",
    "sas_date_rounded",
    "parse_mmddyyyy",
    "parse_yyyymmdd",
    "collapse_blanks",
    "blank_to_null",
]
