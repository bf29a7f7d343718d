"""Decoding of the arrival export's numbers, day counts and character dates.

The export stores codes and counts as doubles and some numbers as text. Every conversion here gives null for
a value that does not fit instead of failing the job, because a single malformed record must not stop a load.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the export's day counts.
SAS_EPOCH = datetime.date(1960, 1, 1)

_INT_TEXT = r"^[+-]?[0-9]+$"
_EIGHT_DIGITS = r"^[0-9]{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_to_int(c) -> Column:
    """Double to int with the fraction dropped; null, NaN and values outside 32-bit range give null."""
    return _col(c).try_cast("int")


def text_to_int(c) -> Column:
    """Text to int: after trimming blanks, an optional sign and digits within 32-bit range, else null.

    '07152016' gives 7152016, ' 12 ' gives 12; 'D/S', '', '12.7' and 'LAND' give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def sas_date(c) -> Column:
    """Day count since 1960-01-01 to a date, the fraction dropped; null or NaN gives null."""
    return F.date_add(F.lit(SAS_EPOCH), _col(c).try_cast("int"))


def sas_date_rounded(c) -> Column:
    """Day count since 1960-01-01 to a date, rounded to whole days with halves away from zero."""
    return F.date_add(F.lit(SAS_EPOCH), F.round(_col(c)).try_cast("int"))


def parse_mmddyyyy(c) -> Column:
    """Admitted-until text to a date: exactly eight digits forming a real date as MMddyyyy, else null."""
    t = _col(c)
    return F.when(t.rlike(_EIGHT_DIGITS), F.try_to_date(t, "MMddyyyy"))


def parse_yyyymmdd(c) -> Column:
    """Date-added text to a date: exactly eight digits forming a real date as yyyyMMdd, else null."""
    t = _col(c)
    return F.when(t.rlike(_EIGHT_DIGITS), F.try_to_date(t, "yyyyMMdd"))


def collapse_blanks(c) -> Column:
    """Collapse runs of blanks to one and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), r" {2,}", " "))


def blank_to_null(c) -> Column:
    """Empty text becomes null."""
    t = _col(c)
    return F.when(t != "", t)
