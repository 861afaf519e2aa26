"""Equal-width histograms with empty bins included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def _value_counts(long: DataFrame, key: str, value: str) -> DataFrame:
    """(key, x, cnt) of finite values, stored: the range and the bins both read it, the input is read once."""
    shared_dir(long.sparkSession)
    x = F.col(value).cast("double")
    return (long.select(key, x.alias("x")).where(F.abs("x") < F.lit(float("inf")))
            .groupBy(key, "x").agg(F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True))


def _widened(ranges: DataFrame) -> DataFrame:
    """Equal ends ``lo`` and ``hi`` move outwards by 0.5."""
    move = F.when(F.col("lo") == F.col("hi"), F.lit(0.5)).otherwise(F.lit(0.0))
    return ranges.withColumn("__move", move).withColumns(
        {"lo": F.col("lo") - F.col("__move"), "hi": F.col("hi") + F.col("__move")}).drop("__move")


def _binned(values: DataFrame, ranges: DataFrame, key: str, bin_of) -> DataFrame:
    """One row per key and bin 1..k of ``ranges`` (key, lo, hi, k, ...), empty bins with n = 0."""
    # one row per key: a small build side
    counts = values.join(F.broadcast(ranges), key).groupBy(key, F.least(bin_of, F.col("k")).cast("int").alias("bin")).agg(
        F.sum("cnt").alias("n"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("k"))))
    return grid.join(counts, [key, "bin"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def histogram(long: DataFrame, value: str, bins: int = 50, key: str | None = None) -> DataFrame:
    """Histogram of ``value`` (per ``key`` when given) in ``bins`` equal-width bins.

    lo and hi are the minimum and maximum (widened by 0.5 each side when equal); x falls in
    bin floor((x - lo) / w) + 1, the maximum in the last bin. NULL, NaN and infinite values are
    left out. Output: [key,] bin, lower, upper, n, one row per bin.
    """
    by = key or "__all"
    values = _value_counts(long if key else long.withColumn(by, F.lit(0)), by, value)
    ranges = _widened(values.groupBy(by).agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    ranges = ranges.withColumns({"k": F.lit(bins), "w": (F.col("hi") - F.col("lo")) / F.lit(float(bins))})
    out = _binned(values, ranges, by, F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1)
    return out.select(*([key] if key else []), "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"), "n")


def density_histogram(long: DataFrame, key: str, value: str, most: int = 50) -> DataFrame:
    """Histogram of each key on the scale of a density: bin, lower, upper, n and density.

    The number of bins follows the spread: (hi - lo) cbrt(N) / (2 x interquartile range), rounded
    up, or the square root of N when the quartiles are equal; at most ``most``.
    """
    values = _value_counts(long, key, value)
    ranges = values.groupBy(key).agg(
        F.sum("cnt").alias("total"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.percentile("x", [0.25, 0.75], F.col("cnt")).alias("__q"))
    spread = F.col("__q")[1] - F.col("__q")[0]
    wanted = F.when(spread > 0, F.ceil(F.least((F.col("hi") - F.col("lo")) * F.cbrt("total") / (2 * spread), F.lit(float(most)))))
    k = F.least(F.coalesce(wanted, F.floor(F.sqrt("total"))), F.lit(most)).cast("int")
    ranges = _widened(ranges.withColumn("k", k).drop("__q")).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("k"))
    out = _binned(values, ranges, key, F.floor(F.col("k") * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1)
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("w")
    return out.select(key, "bin", lower.alias("lower"), (lower + F.col("w")).alias("upper"), "n",
                      (F.col("n") / (F.col("total") * F.col("w"))).alias("density"))
