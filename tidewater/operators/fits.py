"""Maximum-likelihood distribution fits per feature: normal (closed form), three-parameter
log-normal and Johnson SU (profile likelihood, searched over a bounded region).

The searches work on the distinct values of each feature with their counts, so a round
costs (distinct values x candidates) rows however many times a value repeats. Each round
evaluates a grid of candidates for every feature in one aggregate, then zooms in around the
best candidate; the small per-feature search state is checkpointed between rounds.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir

_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def fit_normal(mom: DataFrame, key: str = "feature") -> DataFrame:
    """mu = mean, sigma = population deviation, loglik = -n/2 ln(2 pi sigma^2) - n/2."""
    sigma = F.sqrt(F.col("var_pop"))
    ok = (F.col("n") > 0) & (sigma > 0)
    n = F.col("n").cast("double")
    loglik = -n / 2.0 * F.log(F.lit(2 * math.pi) * F.col("var_pop")) - n / 2.0
    return mom.select(key, "n", F.when(ok, F.col("mean")).alias("mu"), F.when(ok, sigma).alias("sigma"),
                      F.when(ok, loglik).alias("loglik"))


def distinct_values(long: DataFrame, key: str = "feature", x: str = "x") -> DataFrame:
    """(key, x, cnt): each distinct value with its number of rows."""
    return long.groupBy(key, x).agg(F.count(F.lit(1)).cast("double").alias("cnt"))


def _keep_best(prev: DataFrame | None, cur: DataFrame, key: str) -> DataFrame:
    if prev is None:
        return cur
    both = prev.unionByName(cur)
    w = Window.partitionBy(key).orderBy(F.col("loglik").desc_nulls_last())
    return both.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def fit_lognormal(long: DataFrame, mom: DataFrame, key: str = "feature", x: str = "x",
                  grid: int = 41, rounds: int = 5) -> DataFrame:
    """Three-parameter log-normal fit: (key, n, loc, shape, scale, loglik).

    For location c < a = min, z = ln(x - c), shape = sd_pop(z), scale = exp(mean z) and
    loglik(c) = -n ln(shape) - sum z - n/2 ln(2 pi) - n/2. The search runs over
    t = ln(a - c) in [ln(0.001 R), ln(10 R)] with R = max - a. NULL when R = 0 or n < 3.
    """
    shared_dir(long.sparkSession)
    vals = distinct_values(long, key, x).persist(StorageLevel.MEMORY_AND_DISK)
    valid = mom.where((F.col("n") >= 3) & (F.col("max") > F.col("min")))
    r = F.col("max") - F.col("min")
    state = valid.select(key, F.col("min").alias("__a"),
                         F.log(F.lit(0.001) * r).alias("__lo0"), F.log(F.lit(10.0) * r).alias("__hi0"))
    state = state.withColumn("__lo", F.col("__lo0")).withColumn("__hi", F.col("__hi0"))
    best = None
    for _ in range(rounds):
        cand = state.select(key, "__a", "__lo0", "__hi0", "__lo", "__hi",
                            F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("__idx"))
        cand = cand.withColumn("__t", F.col("__lo") + F.col("__idx") * (F.col("__hi") - F.col("__lo")) / (grid - 1))
        # one row per feature and candidate: a small, bounded build side
        ev = vals.join(F.broadcast(cand), key)
        zp = F.log1p((F.col(x) - F.col("__a")) / F.exp(F.col("__t")))
        sums = ev.groupBy(key, "__a", "__lo0", "__hi0", "__lo", "__hi", "__t").agg(
            F.sum("cnt").alias("__n"), F.sum(F.col("cnt") * zp).alias("__s1"),
            F.sum(F.col("cnt") * zp * zp).alias("__s2"))
        n = F.col("__n")
        var = F.greatest(F.col("__s2") / n - (F.col("__s1") / n) ** 2, F.lit(0.0))
        shape = F.sqrt(var)
        sum_z = F.col("__s1") + n * F.col("__t")
        loglik = F.when(shape > 0, -n * F.log(shape) - sum_z - n * _HALF_LOG_2PI - n / 2.0)
        scored = sums.select(key, "__a", "__lo0", "__hi0", "__lo", "__hi", "__t", n.alias("n"),
                             shape.alias("shape"), F.exp(sum_z / n).alias("scale"), loglik.alias("loglik"))
        w = Window.partitionBy(key).orderBy(F.col("loglik").desc_nulls_last(), F.col("__t"))
        top = scored.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")
        best = _keep_best(best, top, key).checkpoint(eager=True)
        step = (F.col("__hi") - F.col("__lo")) / (grid - 1)
        state = best.select(key, "__a", "__lo0", "__hi0",
                            F.greatest(F.col("__t") - step, F.col("__lo0")).alias("__lo"),
                            F.least(F.col("__t") + step, F.col("__hi0")).alias("__hi"))
    vals.unpersist()
    found = best.select(key, (F.col("__a") - F.exp("__t")).alias("loc"), "shape", "scale", "loglik")
    return mom.select(key, "n").join(found, key, "left")


def _johnson_su(vals: DataFrame, cand: DataFrame, key: str, x: str) -> DataFrame:
    """``cand`` (location ``xi``, log scale ``ll``) with a, b and loglik on the values of its feature."""
    carried = [c for c in cand.columns if c != key]
    u = (F.col(x) - F.col("xi")) / F.exp("ll")
    z = F.signum(u) * F.asinh(F.abs(u))  # exact far below the location too
    sums = vals.join(F.broadcast(cand), key).groupBy(key, *carried).agg(
        F.sum("cnt").alias("__n"), F.sum(F.col("cnt") * z).alias("__s1"),
        F.sum(F.col("cnt") * z * z).alias("__s2"), F.sum(F.col("cnt") * F.log1p(u * u)).alias("__sl"))
    n = F.col("__n")
    mean_z = F.col("__s1") / n
    sd = F.sqrt(F.greatest(F.col("__s2") / n - mean_z * mean_z, F.lit(0.0)))
    loglik = F.when(sd > 0, -n * (F.col("ll") + F.log(sd)) - 0.5 * F.col("__sl") - n * _HALF_LOG_2PI - n / 2.0)
    return sums.select(key, *carried, F.try_divide(-mean_z, sd).alias("a"), F.try_divide(F.lit(1.0), sd).alias("b"),
                       loglik.alias("loglik"))


def fit_johnson_su(long: DataFrame, mom: DataFrame, key: str = "feature", x: str = "x",
                   starts: int = 24, rounds: int = 9) -> DataFrame:
    """Four-parameter Johnson SU fit: (key, n, a, b, xi, lam, loglik).

    For location xi and scale lam, u = (x - xi) / lam and z = asinh(u); b = 1 / sd_pop(z),
    a = -b mean(z), loglik = -n ln(lam sd(z)) - 1/2 sum ln(1 + u^2) - n/2 ln(2 pi) - n/2.
    The search covers xi in [m - 10 s, m + 10 s] and ln(lam) in [ln(0.001 s), ln(100 s)],
    with m the median and s the sample deviation. NULL when s = 0 or n < 4.

    The likelihood has a peak at every frequent value, as narrow as the scale there. The search
    therefore tries the most frequent values, the deciles and an even grid as locations, each with
    scales over the whole range, and refines the ``starts`` best locations: a 7 x 7 grid around
    each moves while its best point lies on the edge and shrinks once it lies inside. After three
    rounds a quarter of them goes on.
    """
    shared_dir(long.sparkSession)
    vals = distinct_values(long, key, x).persist(StorageLevel.MEMORY_AND_DISK)
    deciles = vals.groupBy(key).agg(F.percentile(x, [i / 10 for i in range(1, 10)], F.col("cnt").cast("long")).alias("__q"))
    by_count = Window.partitionBy(key).orderBy(F.col("cnt").desc(), F.col(x))
    frequent = vals.withColumn("__r", F.row_number().over(by_count)).where(F.col("__r") <= starts).groupBy(key).agg(
        F.collect_list(x).alias("__often"))
    s, m = F.col("sd"), F.col("__q")[4]
    region = mom.where((F.col("n") >= 4) & (s > 0)).join(deciles, key).join(frequent, key).select(
        key, "__q", "__often", (m - 10 * s).alias("__x0"), (m + 10 * s).alias("__x1"),
        F.log(F.lit(0.001) * s).alias("__l0"), F.log(F.lit(100.0) * s).alias("__l1")).checkpoint(eager=True)

    def inside(c, low: str, high: str):
        return F.least(F.greatest(c, F.col(low)), F.col(high))

    even = F.transform(F.sequence(F.lit(0), F.lit(20)), lambda i: F.col("__x0") + i * (F.col("__x1") - F.col("__x0")) / 20)
    bounds = ["__x0", "__x1", "__l0", "__l1"]
    places = region.select(key, *bounds, F.explode(F.array_distinct(F.concat("__often", "__q", even))).alias("xi"))
    first = places.where(F.col("xi").between(F.col("__x0"), F.col("__x1"))).withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(24))))
    first = first.withColumn("ll", F.col("__l0") + F.col("__i") * (F.col("__l1") - F.col("__l0")) / 24).drop("__i")
    by_fit = [F.col("loglik").desc_nulls_last(), F.col("xi"), F.col("ll")]
    tried = _johnson_su(vals, first, key, x).withColumn("__r", F.row_number().over(Window.partitionBy(key, "xi").orderBy(*by_fit)))
    state = tried.where("__r = 1").withColumn("start", F.row_number().over(Window.partitionBy(key).orderBy(*by_fit))).where(
        F.col("start") <= starts).drop("__r")
    state = state.withColumns({"__hx": 3 * F.exp("ll"), "__hl": (F.col("__l1") - F.col("__l0")) / 24}).checkpoint(eager=True)
    for turn in range(rounds):
        if turn == 3:
            order = F.row_number().over(Window.partitionBy(key).orderBy(*by_fit))
            state = state.withColumn("__r", order).where(F.col("__r") <= max(starts // 4, 1)).drop("__r")
        cand = state.drop("a", "b", "loglik").withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(48))))
        cand = cand.withColumns({"__dx": F.col("__i") % 7 - 3, "__dl": F.floor(F.col("__i") / 7) - 3})
        cand = cand.withColumns({"xi": inside(F.col("xi") + F.col("__hx") * F.col("__dx") / 3, "__x0", "__x1"),
                                 "ll": inside(F.col("ll") + F.col("__hl") * F.col("__dl") / 3, "__l0", "__l1")})
        scored = _johnson_su(vals, cand, key, x)
        best = Window.partitionBy(key, "start").orderBy(F.col("loglik").desc_nulls_last(), F.abs("__dx") + F.abs("__dl"), F.col("__i"))
        state = scored.withColumn("__r", F.row_number().over(best)).where("__r = 1").withColumns({
            "__hx": F.col("__hx") * F.when(F.abs("__dx") == 3, 1.0).otherwise(0.4),
            "__hl": F.col("__hl") * F.when(F.abs("__dl") == 3, 1.0).otherwise(0.4)}).drop("__r", "__i", "__dx", "__dl").checkpoint(eager=True)
    vals.unpersist()
    found = state.withColumn("__r", F.row_number().over(Window.partitionBy(key).orderBy(*by_fit))).where("__r = 1")
    return mom.select(key, "n").join(found.select(key, "a", "b", "xi", F.exp("ll").alias("lam"), "loglik"), key, "left")
