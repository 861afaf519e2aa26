"""Column expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it.

    A column that a lambda uses would otherwise be computed again for every element, since the
    optimizer merges adjacent projections.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
