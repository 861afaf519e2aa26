"""Summary statistics: count, mean, deviation, extremes and quartiles, overall or per group.

Quartiles are exact with linear interpolation, also for groups too large for one task (see
:mod:`tidewater.operators.quantiles`). ``approx_quartiles`` needs one pass only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import present
from tidewater.operators.quantiles import quantiles

STAT_COLUMNS = ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _describe(rows: DataFrame, keys: list[str]) -> DataFrame:
    value = F.col("__v")
    grouped = rows.groupBy(*keys).agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
                                      F.min(value).alias("min"), F.max(value).alias("max"))
    found = quantiles(rows, keys, "__v", [0.25, 0.5, 0.75]).drop("n")
    joined = grouped.join(found, keys, "left") if keys else grouped.join(found, how="left")
    return joined.select(
        *keys, F.col("n").cast("long").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("quantiles")[0].alias("p25"), F.col("quantiles")[1].alias("p50"), F.col("quantiles")[2].alias("p75"), "max")


def describe(df: DataFrame, value: str) -> DataFrame:
    """One row of statistics over the present (non-NULL, non-NaN) values of ``value``."""
    return _describe(df.select(present(value).alias("__v")), [])


def describe_by(df: DataFrame, key: str, value: str, key_alias: str | None = None) -> DataFrame:
    """Statistics of ``value`` per non-NULL ``key``; a group with no present value has n = 0."""
    alias = key_alias or key
    return _describe(df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias), present(value).alias("__v")), [alias])


def rank_by_median(summary: DataFrame, key: str, k: int = 10, more_than: int | None = 100) -> DataFrame:
    """The ``k`` cheapest and ``k`` dearest groups by median among those with n > ``more_than``.

    Each direction is a top-k (``TakeOrderedAndProject``), so only 2k rows are ranked.
    """
    qualified = summary.where(F.col("p50").isNotNull())
    if more_than is not None:
        qualified = qualified.where(F.col("n") > more_than)
    parts = []
    for direction, order in (("cheapest", F.col("p50").asc()), ("dearest", F.col("p50").desc())):
        top = qualified.orderBy(order, F.col(key).asc()).limit(k)
        w = Window.orderBy(order, F.col(key).asc())
        parts.append(top.select(F.lit(direction).alias("direction"),
                                F.row_number().over(w).cast("int").alias("rank"), *summary.columns))
    return parts[0].unionByName(parts[1])


def approx_quartiles(df: DataFrame, key: str, value: str, key_alias: str | None = None,
                     accuracy: int = 10000) -> DataFrame:
    """Exact n and sketch quartiles per group; rank error at most n / ``accuracy``."""
    v = present(value)
    alias = key_alias or key
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    grouped = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias)).agg(
        F.count(v).alias("n"), q.alias("__q"))
    return grouped.select(alias, F.col("n").cast("long").alias("n"), F.col("__q")[0].alias("p25"),
                          F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"))


def box_stats(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box-plot figures per group: n, quartiles, and whiskers at 1.5 IQR.

    Quartiles come first; the fences (one row per group, so that join side is small) then pick
    the whiskers among the distinct values of each group.
    """
    base = long.select(*keys, present(value).alias("__v")).where(F.col("__v").isNotNull())
    found = quantiles(base, keys, "__v", [0.25, 0.5, 0.75])
    stats = found.select(*keys, "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = stats.withColumns({"__lo": F.col("q1") - 1.5 * iqr, "__hi": F.col("q3") + 1.5 * iqr})
    whiskers = base.distinct().join(fences, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("lower_whisker"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("upper_whisker"))
    return whiskers.select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker")
