"""Statistics over long (key, value) tables: correlations, rank correlation, one-way ANOVA,
normality tests and target-rank encoding.

Every pass over rows is a Spark aggregate; the p-value of each feature is computed from its
one row of sufficient statistics (see :mod:`tidewater.functions.special`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import special as S
from tidewater.operators.ranks import average_ranks, value_positions
from tidewater.session import shared_dir


# ------------------------------------------------------------------ correlation

def _pair_sums(batches: Iterator[pa.RecordBatch], centres: list[float]) -> Iterator[pa.RecordBatch]:
    """One row for each pair of columns: count, sums and extremes over the rows that have both values."""
    k = len(centres)
    sums = {name: np.zeros((k, k)) for name in ("n", "sx", "sxx", "sxy")}
    low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
    for batch in batches:
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - centres
        present = ~np.isnan(values)
        x, m = np.where(present, values, 0.0), present.astype(float)
        for name, part in (("n", m.T @ m), ("sx", x.T @ m), ("sxx", (x * x).T @ m), ("sxy", x.T @ x)):
            sums[name] += part
        for j in range(k):
            rows = values[present[:, j]]
            if len(rows):
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(rows))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(rows))
    i, j = np.triu_indices(k)
    columns = {"i": i.astype(np.int32), "j": j.astype(np.int32), "n": sums["n"][i, j].astype(np.int64), "sa": sums["sx"][i, j], "sb": sums["sx"][j, i],
               "saa": sums["sxx"][i, j], "sbb": sums["sxx"][j, i], "sab": sums["sxy"][i, j],
               "a_low": low[i, j], "a_high": high[i, j], "b_low": low[j, i], "b_high": high[j, i]}
    yield pa.RecordBatch.from_pydict(columns)


def correlation_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson r of every ordered pair (x, y), x = y included, each pair on the rows where
    both are present (NULL and NaN are missing): (x, y, n, r).

    Each task multiplies blocks of rows as matrices and sends one row of sums per pair, so
    the shuffle depends on the number of features only. Values are taken relative to their
    column's mean, which keeps the sums exact enough to subtract. r is NULL when n < 2 or
    either side is constant on those rows, and exactly 1 on the diagonal otherwise.
    """
    base = df.select(*[F.nanvl(F.col(f"`{f}`").cast("double"), F.lit(None).cast("double")).alias(f"__c{i}")
                       for i, f in enumerate(features)])
    centres = [m or 0.0 for m in base.agg(*[F.avg(c) for c in base.columns]).first()]
    schema = "i int, j int, n long, " + ", ".join(f"{c} double" for c in ("sa", "sb", "saa", "sbb", "sab", "a_low", "a_high", "b_low", "b_high"))
    g = base.mapInArrow(lambda batches: _pair_sums(batches, centres), schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        *[F.min(c).alias(c) for c in ("a_low", "b_low")], *[F.max(c).alias(c) for c in ("a_high", "b_high")])
    n = F.when(F.col("n") >= 2, F.col("n"))
    spread = lambda c: F.col(f"s{c}{c}") - F.col(f"s{c}") * F.col(f"s{c}") / n
    ok = (n >= 2) & (F.col("a_low") < F.col("a_high")) & (F.col("b_low") < F.col("b_high"))
    r = F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        ok, (F.col("sab") - F.col("sa") * F.col("sb") / n) / F.sqrt(spread("a") * spread("b")))
    # every pair gets a row, n = 0 when there are no rows at all (the pair list is schema-sized)
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    g = df.sparkSession.createDataFrame(pairs, "i int, j int").join(g.select("i", "j", "n", r.alias("r")), ["i", "j"], "left")
    names = F.array(*[F.lit(f) for f in features])
    per_pair = g.select(F.get(names, F.col("i")).alias("x"), F.get(names, F.col("j")).alias("y"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")
    both_ways = F.when(F.col("x") == F.col("y"), F.array(F.struct("x", "y"))).otherwise(
        F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"))))
    return per_pair.select(F.explode(both_ways).alias("pair"), "n", "r").select("pair.x", "pair.y", "n", "r")


def correlation_edges(matrix: DataFrame, threshold: float = 0.7, drop_perfect: bool = False) -> DataFrame:
    """Pairs with r <= -threshold or r >= threshold, without self-pairs."""
    strong = (F.col("r") <= -threshold) | (F.col("r") >= threshold)
    out = matrix.where((F.col("x") != F.col("y")) & F.col("r").isNotNull() & strong)
    if drop_perfect:
        out = out.where(F.col("r") != 1.0)
    return out.select("x", "y", "r")


def correlation_degree(edges: DataFrame) -> DataFrame:
    """Strongly correlated partners per feature: (feature, degree, partners)."""
    return edges.groupBy(F.col("x").alias("feature")).agg(
        F.count_distinct("y").cast("int").alias("degree"),
        F.sort_array(F.collect_set("y")).alias("partners"))


def spearman(pairs: DataFrame, key: str = "feature", x: str = "x", y: str = "y", count: str | None = None) -> DataFrame:
    """Spearman rho per ``key`` with average ranks, ranks taken within each key's complete
    pairs: (key, n, rho). ``count`` names a column that says how often a row stands.

    Rows are first counted by (key, x, y); ranks and sums come from that table alone.
    """
    shared_dir(pairs.sparkSession)
    table = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(key, x, y).agg(
        (F.sum(count) if count else F.count(F.lit(1))).alias("__n")).checkpoint(eager=True)

    def centred(value: str, name: str) -> DataFrame:  # the mean rank of n rows is (n + 1) / 2
        ranks = average_ranks(table, [key], value, count="__n")
        return ranks.select(key, value, (F.col("avg_rank") - (F.col("total") + 1) / 2).alias(name))

    ranked = table.join(centred(x, "__rx"), [key, x]).join(centred(y, "__ry"), [key, y])
    product = lambda a, b: F.sum(F.col("__n") * F.col(a) * F.col(b))
    g = ranked.groupBy(key).agg(F.sum("__n").cast("long").alias("n"), product("__rx", "__rx").alias("sxx"),
                                product("__ry", "__ry").alias("syy"), product("__rx", "__ry").alias("sxy"))
    rho = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return g.select(key, "n", rho.alias("rho"))


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1..n over a small result (one row per feature); ties broken by the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------------------ ANOVA

def anova(long: DataFrame, key: str = "feature", level: str = "value", value: str = "price") -> DataFrame:
    """One-way ANOVA of ``value`` across ``level`` per ``key``: (key, k, n, f, p, log_p).

    Rows with a NULL level or a missing value are dropped. Level statistics come from one
    grouped aggregate; the between and within sums are a second aggregate over that small
    per-level table.
    """
    v = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    rows = long.select(key, level, v.alias("__v")).where(F.col(level).isNotNull() & F.col("__v").isNotNull())
    levels = rows.groupBy(key, level).agg(F.count(F.lit(1)).alias("__n"), F.avg("__v").alias("__m"),
                                          F.var_pop("__v").alias("__var"))
    w = Window.partitionBy(key)
    levels = levels.withColumn("__grand", F.sum(F.col("__n") * F.col("__m")).over(w) / F.sum("__n").over(w))
    per = levels.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("k"), F.sum("__n").cast("long").alias("n"),
        F.sum(F.col("__n") * (F.col("__m") - F.col("__grand")) ** 2).alias("__between"),
        F.sum(F.col("__n") * F.col("__var")).alias("__within"))
    ok = (F.col("k") >= 2) & (F.col("n") - F.col("k") >= 1) & (F.col("__within") > 0)
    f = F.when(ok, (F.col("__between") / (F.col("k") - 1)) / (F.col("__within") / (F.col("n") - F.col("k"))))
    per = per.select(key, "k", "n", f.alias("f"))
    log_p = S.f_test_log_p(F.col("f"), (F.col("k") - 1).cast("double"), (F.col("n") - F.col("k")).cast("double"))
    per = per.withColumn("log_p", F.when(F.col("f").isNotNull(), log_p))
    return per.withColumn("p", F.exp("log_p"))


# ------------------------------------------------------------- target encoding

def target_rank_levels(long: DataFrame, key: str = "feature", level: str = "value", value: str = "price") -> DataFrame:
    """Rank 1..k of each non-NULL level by ascending mean ``value`` per ``key`` (ties by
    level; levels with no value last): (key, level, mean, level_rank)."""
    v = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    means = long.where(F.col(level).isNotNull()).groupBy(key, level).agg(F.avg(v).alias("mean"))
    w = Window.partitionBy(key).orderBy(F.col("mean").asc_nulls_last(), F.col(level).asc())
    return means.withColumn("level_rank", F.row_number().over(w).cast("int"))


# ----------------------------------------------------------------- normality

def moments(long: DataFrame, key: str = "feature", x: str = "x") -> DataFrame:
    """Per key: n, mean, var_pop, sd (sample), skew (population), kurt (excess), min, max."""
    return long.groupBy(key).agg(
        F.count(x).cast("long").alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var_pop"),
        F.stddev_samp(x).alias("sd"), F.skewness(x).alias("skew"), F.kurtosis(x).alias("kurt"),
        F.min(x).alias("min"), F.max(x).alias("max"))


def _varies() -> Column:
    return F.col("max") > F.col("min")


def jarque_bera(mom: DataFrame, key: str = "feature") -> DataFrame:
    ok = (F.col("n") >= 2) & _varies()
    jb = F.col("n") / 6.0 * (F.col("skew") ** 2 + F.col("kurt") ** 2 / 4.0)
    return mom.select(key, "n", F.when(ok, jb).alias("jb")).withColumn("p", F.exp(-F.col("jb") / 2.0))


def dagostino_k2(mom: DataFrame, key: str = "feature") -> DataFrame:
    """K^2 = Z(skewness)^2 + Z(kurtosis)^2 and p = exp(-K^2 / 2); NULL when n < 8 or constant."""
    n = F.when(F.col("n") >= 8, F.col("n")).cast("double")  # NULL for small samples, whose terms divide by zero
    # D'Agostino (1970) transform of the skewness
    y = F.col("skew") * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    z1 = delta * F.asinh(y / alpha)
    # Anscombe and Glynn (1983) transform of the kurtosis
    b2 = F.col("kurt") + 3.0
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1 + 4.0 / (sqrtbeta1 * sqrtbeta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + xk * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), F.lit(1 / 3.0))
    z2 = (term1 - term2) / F.sqrt(2 / (9.0 * a))
    ok = (F.col("n") >= 8) & _varies() & (denom != 0)
    k2 = F.when(ok, z1 * z1 + z2 * z2)
    return mom.select(key, "n", k2.alias("k2")).withColumn("p", F.exp(-F.col("k2") / 2.0))


def chi_square_uniform(mom: DataFrame, key: str = "feature") -> DataFrame:
    """sum (x - mean)^2 / mean on n - 1 degrees of freedom."""
    ok = (F.col("n") >= 2) & (F.col("mean") != 0)
    stat = F.when(ok, F.col("n") * F.col("var_pop") / F.col("mean"))
    out = mom.select(key, "n", stat.alias("statistic"))
    return out.withColumn("p", F.when(F.col("statistic").isNotNull(),
                                      S.chi2_sf_udf(F.col("statistic"), (F.col("n") - 1).cast("double"))))


def ecdf_distance(long: DataFrame, mom: DataFrame, center: Column, scale: Column, key: str = "feature",
                  x: str = "x") -> DataFrame:
    """KS distance per key between the sample and N(center, scale): largest of F(x) - Phi(z)
    and Phi(z) - F-(x) over the distinct values. ``center``/``scale`` are expressions over
    the columns of ``mom``."""
    pos = value_positions(long, [key], x)
    params = mom.select(key, center.alias("__c"), scale.alias("__s"))
    j = pos.join(F.broadcast(params), key)
    z = (F.col(x) - F.col("__c")) / F.col("__s")
    # the normal CDF is a JVM call, evaluated in a projection before the aggregate
    j = j.withColumn("__phi", S.norm_cdf_col(z))
    total = F.col("total").cast("double")
    upper = (F.col("rows_before") + F.col("cnt")) / total - F.col("__phi")
    lower = F.col("__phi") - F.col("rows_before") / total
    return j.groupBy(key).agg(F.max(F.greatest(upper, lower)).alias("d"))


def lilliefors(long: DataFrame, mom: DataFrame, key: str = "feature", x: str = "x") -> DataFrame:
    """Distance to a normal with the sample's mean and sample deviation; Dallal-Wilkinson p
    when at most 0.1, else NULL with above_0_1 true. NULL when n < 5 or constant."""
    valid = mom.where((F.col("n") >= 5) & _varies())
    d = ecdf_distance(long.join(valid.select(key), key, "left_semi"), valid, F.col("mean"), F.col("sd"), key, x)
    out = mom.select(key, "n").join(d, key, "left")
    p = S.lilliefors_p_udf(F.col("n"), F.col("d"))
    out = out.withColumn("__p", F.when(F.col("d").isNotNull(), p))
    return out.select(key, "n", "d", F.when(F.col("__p") <= 0.1, F.col("__p")).alias("p"),
                      F.when(F.col("d").isNotNull(), F.col("__p") > 0.1).alias("above_0_1"))


def ks_normal(long: DataFrame, mom: DataFrame, mu: float = 0.0, sigma: float = 1.0,
              key: str = "feature", x: str = "x") -> DataFrame:
    """Two-sided KS test of the raw values against N(mu, sigma)."""
    d = ecdf_distance(long, mom, F.lit(float(mu)), F.lit(float(sigma)), key, x)
    out = mom.select(key, "n").join(d, key, "left")
    return out.withColumn("p", F.when(F.col("n") > 0, S.ks_p_udf(F.col("n"), F.col("d"))))


def shapiro_wilk(long: DataFrame, mom: DataFrame, key: str = "feature", x: str = "x",
                 chunk: int = 1_000_000) -> DataFrame:
    """Shapiro-Wilk W on all present values, with Royston's p-value.

    Each sorted position i carries the normal score m_i; W needs sum m_i x_(i), sum m_i^2
    and the two extreme values at each end. Positions are generated from the exact
    cumulative counts of each distinct value, in chunks spread over tasks, so a value held
    by many rows is not expanded inside one task.
    """
    pos = value_positions(long, [key], x)
    n = F.col("total")
    chunks = pos.select(key, x, "rows_before", "cnt", "total",
                        F.explode(F.sequence(F.lit(0), F.floor((F.col("cnt") - 1) / chunk).cast("long"))).alias("__k"))
    chunks = chunks.repartition(key, x, "__k")
    start = F.col("rows_before") + 1 + F.col("__k") * chunk
    end = F.least(start + chunk - 1, F.col("rows_before") + F.col("cnt"))
    positions = chunks.select(key, x, "total", F.explode(F.sequence(start, end)).alias("__i"))
    i = F.col("__i").cast("double")
    nd = n.cast("double")
    lower_half = F.col("__i") * 2 <= n
    middle = F.col("__i") * 2 == n + 1
    p_low = (i - 0.375) / (nd + 0.25)
    p_mirror = (nd + 1 - i - 0.375) / (nd + 0.25)
    m = (F.when(lower_half, S.norm_ppf_col(p_low))
         .when(middle, F.lit(0.0))
         .otherwise(-S.norm_ppf_col(p_mirror)))
    scored = positions.withColumn("__m", m)
    agg = scored.groupBy(key).agg(
        F.sum(F.col("__m") * F.col(x)).alias("s_mx"), F.sum(F.col("__m") * F.col("__m")).alias("summ2"),
        F.max(F.when(F.col("__i") == 1, F.col("__m"))).alias("m1"),
        F.max(F.when(F.col("__i") == 2, F.col("__m"))).alias("m2"),
        F.max(F.when(F.col("__i") == 1, F.col(x))).alias("x1"),
        F.max(F.when(F.col("__i") == 2, F.col(x))).alias("x2"),
        F.max(F.when(F.col("__i") == F.col("total") - 1, F.col(x))).alias("xn1"),
        F.max(F.when(F.col("__i") == F.col("total"), F.col(x))).alias("xn"),
    )
    ss = mom.select(key, "n", (F.col("var_pop") * F.col("n")).alias("ss"), _varies().alias("__varies"))
    j = ss.join(agg, key, "left")
    ok = (F.col("n") >= 3) & F.col("__varies")
    w = S.shapiro_w_udf(F.col("n"), F.col("s_mx"), F.col("summ2"), F.col("m1"), F.col("m2"),
                        F.col("x1"), F.col("x2"), F.col("xn1"), F.col("xn"), F.col("ss"))
    out = j.select(key, "n", F.when(ok, w).alias("w"))
    return out.select(key, "n", "w", F.when(F.col("w").isNotNull(), S.shapiro_p_udf(F.col("n"), F.col("w"))).alias("p"),
                      (F.col("n") > 5000).alias("extrapolated"))
