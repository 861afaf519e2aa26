"""Scalar column expressions: missing-value tests, parsing, dates and labels.

All of them are built from native Spark functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """True when a value is missing: NULL, NaN for floating columns, '' for strings.

    White space alone is a value.
    """
    c = col_of(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def present(c: str | Column) -> Column:
    """A numeric value that is neither NULL nor NaN; other values become NULL."""
    c = col_of(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_money(c: str | Column) -> Column:
    """Money text such as ``$1,234.50`` as DECIMAL(18,2); NULL when it is not a number.

    Surrounding spaces are trimmed and ``$`` and ``,`` removed before the cast.
    """
    cleaned = F.regexp_replace(F.trim(col_of(c)), r"[$,]", "")
    return cleaned.try_cast(T.DecimalType(18, 2))


def parse_flag(c: str | Column) -> Column:
    """``'t'`` is true, ``'f'`` is false, anything else NULL."""
    c = col_of(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a DATE; NULL when it does not parse."""
    return F.try_to_date(col_of(c), "yyyy-MM-dd")


def us_date(c: str | Column, default: str | None = None) -> Column:
    """``M/d/yyyy`` text (padded or not) as a DATE.

    Blank or NULL text takes ``default`` (also ``M/d/yyyy``) when one is given.
    """
    c = col_of(c)
    if default is not None:
        c = F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
    return F.try_to_date(c, "M/d/yyyy")


def days_between(start: Column, as_of: str | _dt.date) -> Column:
    """Whole days from ``start`` to the ``as_of`` date."""
    return F.datediff(F.lit(as_of_date(as_of)), start).cast("int")


def as_of_date(as_of: str | _dt.date) -> _dt.date:
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(as_of)


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(col_of(d), "EEEE")


def label_title(c: str | Column) -> Column:
    """Readable label name: ``medical_help`` gives ``Medical Help``."""
    return F.initcap(F.translate(col_of(c), "_", " "))


def stable_unit_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the given values."""
    h = F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53)))
