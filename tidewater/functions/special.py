"""Tail probabilities and related special functions.

The statistics in :mod:`tidewater.operators.stats` reduce every feature to one row of
sufficient statistics with Spark aggregates; the functions here turn such a row into a
p-value. They run as Arrow-batched pandas UDFs over those few rows, never over input rows.

Formulas follow the published definitions: the regularised incomplete beta and gamma
functions by continued fractions (log space, so tiny tails stay finite), the exact
finite-sample Kolmogorov distribution of Marsaglia, Tsang and Wang (2003), the one-sided
Smirnov distribution of Birnbaum and Tingey (1951), the Lilliefors approximation of Dallal
and Wilkinson (1986), and the Shapiro-Wilk normalising transform of Royston (1995).
"""

from __future__ import annotations

import math
from functools import reduce
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300
_EPS = 1e-16
_SQRT2 = math.sqrt(2.0)


def _finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))


# ---------------------------------------------------------------- normal distribution

def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / _SQRT2)


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(x / _SQRT2)


def norm_cdf_col(z: Column) -> Column:
    """Standard normal CDF as a JVM column expression (commons-math3 ``Erf.erfc``)."""
    arg = (-z / F.lit(_SQRT2)).cast("double")
    erfc = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), arg).cast("double")
    return F.lit(0.5) * erfc


# Coefficients of Wichura's rational approximations of the normal quantile (AS 241), lowest power
# first: numerator and denominator for the centre, the shoulders and the far tails.
_CENTRE = ([3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
            4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3],
           [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3])
_SHOULDER = ([1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
              1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4],
             [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
              1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9])
_TAIL = ([6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
          2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7],
         [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
          7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15])


def _ratio_col(coefficients: tuple[list[float], list[float]], x: Column) -> Column:
    top, bottom = (reduce(lambda value, c: value * x + c, reversed(part), F.lit(0.0)) for part in coefficients)
    return top / bottom


def norm_ppf_col(p: Column) -> Column:
    """Standard normal quantile of 0 < p < 1 as a column expression, to about 16 digits."""
    q = p - 0.5
    r = F.sqrt(-F.log(F.least(p, 1 - p)))
    side = F.when(r <= 5, _ratio_col(_SHOULDER, r - 1.6)).otherwise(_ratio_col(_TAIL, r - 5))
    return F.when(F.abs(q) <= 0.425, q * _ratio_col(_CENTRE, 0.180625 - q * q)).otherwise(F.signum(q) * side)


# ------------------------------------------------------- incomplete beta and gamma

def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def log_betainc(a: float, b: float, x: float) -> float:
    """log of the regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return -math.inf
    if x >= 1.0:
        return 0.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return log_front + math.log(_betacf(a, b, x)) - math.log(a)
    upper = math.exp(log_front + math.log(_betacf(b, a, 1.0 - x)) - math.log(b))
    return math.log1p(-upper) if upper < 1.0 else -math.inf


def log_f_sf(f: float, d1: float, d2: float) -> float:
    """log P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0.0:
        return 0.0
    return log_betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def gammaq(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(1000000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 1000000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(log_front) * h


def chi2_sf(x: float, df: float) -> float:
    return gammaq(df / 2.0, x / 2.0)


# ------------------------------------------------------------ Kolmogorov-Smirnov

def _ks_cdf_exact(n: int, d: float) -> float:
    """P(D_n < d), Marsaglia-Tsang-Wang matrix method."""
    k = int(n * d) + 1
    m = 2 * k - 1
    h = k - n * d
    i = np.arange(m)[:, None]
    j = np.arange(m)[None, :]
    diff = i - j + 1
    with np.errstate(over="ignore", invalid="ignore"):
        fact = np.where(diff > 0, np.exp(-np.array([math.lgamma(v + 1.0) if v > 0 else 0.0
                                                     for v in diff.ravel()]).reshape(m, m)), 0.0)
    hm = np.where(diff >= 0, 1.0, 0.0)
    powers = h ** np.arange(1, m + 1)
    hm[:, 0] -= powers
    hm[m - 1, :] -= powers[::-1]
    if 2 * h - 1 > 0:
        hm[m - 1, 0] += (2 * h - 1) ** m
    hm = np.where(diff > 0, hm * fact, hm)
    # matrix power with a decimal exponent kept aside to avoid overflow
    result, res_exp = np.eye(m), 0
    base, base_exp = hm, 0
    e = n
    while e:
        if e & 1:
            result = result @ base
            res_exp += base_exp
            peak = abs(result[k - 1, k - 1])
            if peak > 1e140:
                result /= 1e140
                res_exp += 140
        e >>= 1
        if e:
            base = base @ base
            base_exp *= 2
            peak = abs(base[k - 1, k - 1])
            if peak > 1e140:
                base /= 1e140
                base_exp += 140
    s = result[k - 1, k - 1]
    for step in range(1, n + 1):
        s = s * step / n
        if abs(s) < 1e-140:
            s *= 1e140
            res_exp -= 140
    return float(s * 10.0 ** res_exp)


def smirnov_sf(n: int, d: float) -> float:
    """P(D+_n >= d), the exact one-sided tail (Birnbaum and Tingey)."""
    if d <= 0.0:
        return 1.0
    if d >= 1.0:
        return 0.0
    logs = []
    for j in range(0, int(math.floor(n * (1.0 - d))) + 1):
        a = 1.0 - d - j / n
        b = d + j / n
        if a <= 0.0:
            continue
        logs.append(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                    + (n - j) * math.log(a) + (j - 1) * math.log(b))
    if not logs:
        return 0.0
    top = max(logs)
    return min(1.0, d * math.exp(top) * sum(math.exp(v - top) for v in logs))


def kolmogorov_sf(x: float) -> float:
    """P(K > x) for the limiting Kolmogorov distribution."""
    if x <= 0.0:
        return 1.0
    if x < 1.18:
        y = -math.pi ** 2 / (8.0 * x * x)
        cdf = math.sqrt(2.0 * math.pi) / x * sum(math.exp((2 * k - 1) ** 2 * y) for k in range(1, 20))
        return 1.0 - cdf
    return 2.0 * sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * x * x) for k in range(1, 101))


def ks_two_sided_p(n: int, d: float, exact_limit: int = 10000) -> float:
    """Two-sided p-value of the KS distance ``d`` on ``n`` values."""
    if n <= 0 or not _finite(d):
        return math.nan
    if d <= 0.0:
        return 1.0
    if d >= 1.0:
        return 0.0
    if n > exact_limit:
        return min(1.0, max(0.0, kolmogorov_sf(math.sqrt(n) * d)))
    doubled = min(1.0, 2.0 * smirnov_sf(n, d))
    if int(n * d) + 1 <= 200:
        p = 1.0 - _ks_cdf_exact(n, d)
        if p > 1e-6:
            return min(1.0, max(0.0, p))
    return doubled


# ----------------------------------------------------------------- Lilliefors

def lilliefors_p(n: int, d: float) -> float:
    """Dallal-Wilkinson (1986) approximation, valid for p below 0.1."""
    if n > 100:
        d = d * (n / 100.0) ** 0.49
        n = 100
    return math.exp(-7.01256 * d * d * (n + 2.78019) + 2.99587 * d * math.sqrt(n + 2.78019)
                    - 0.122119 + 0.974598 / math.sqrt(n) + 1.67997 / n)


# ---------------------------------------------------------------- Shapiro-Wilk

# Royston (1995), algorithm AS R94: polynomial coefficients, lowest order first.
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)
SW_G = (-2.273, 0.459)


def _poly(coef: tuple[float, ...], x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coef))


def shapiro_w(n: int, s_mx: float, summ2: float, m1: float, m2: float,
              x1: float, x2: float, xn1: float, xn: float, ss: float) -> float:
    """W from the one-pass sums of the position weights.

    ``s_mx`` is the sum of m_i x_(i) over sorted positions, ``summ2`` the sum of m_i^2,
    ``m1``/``m2`` the two lowest normal scores, ``x1``, ``x2``, ``xn1``, ``xn`` the two
    smallest and two largest values, ``ss`` the sum of squared deviations.
    """
    if n < 3 or not ss > 0.0:
        return math.nan
    if n == 3:
        a1 = math.sqrt(0.5)
        return min(1.0, ((xn - x1) * a1) ** 2 / ss)
    ssumm2 = math.sqrt(summ2)
    rsn = 1.0 / math.sqrt(n)
    a1 = _poly(SW_C1, rsn) - m1 / ssumm2
    if n > 5:
        a2 = -m2 / ssumm2 + _poly(SW_C2, rsn)
        fac = math.sqrt((summ2 - 2.0 * m1 * m1 - 2.0 * m2 * m2) / (1.0 - 2.0 * a1 * a1 - 2.0 * a2 * a2))
        total = (s_mx / fac
                 + (-a1 - m1 / fac) * x1 + (a1 + m1 / fac) * xn
                 + (-a2 - m2 / fac) * x2 + (a2 + m2 / fac) * xn1)
    else:
        fac = math.sqrt((summ2 - 2.0 * m1 * m1) / (1.0 - 2.0 * a1 * a1))
        total = s_mx / fac + (-a1 - m1 / fac) * x1 + (a1 + m1 / fac) * xn
    return min(1.0, total * total / ss)


def shapiro_p(n: int, w: float) -> float:
    if n < 3 or not _finite(w):
        return math.nan
    if n == 3:
        return max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
    w1 = 1.0 - w
    if w1 <= 0.0:
        return 1.0
    y = math.log(w1)
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        m = _poly(SW_C3, n)
        s = math.exp(_poly(SW_C4, n))
    else:
        xx = math.log(n)
        m = _poly(SW_C5, xx)
        s = math.exp(_poly(SW_C6, xx))
    return norm_sf((y - m) / s)


# ------------------------------------------------------------ pandas UDF wrappers

def _vectorise(fn, *series: pd.Series) -> pd.Series:
    out = []
    for args in zip(*series):
        if any(a is None or (isinstance(a, float) and math.isnan(a)) for a in args):
            out.append(None)
            continue
        try:
            v = fn(*args)
        except (ValueError, OverflowError, ZeroDivisionError):
            v = None
        out.append(None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def f_test_log_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """log P(F > f) with (d1, d2) degrees of freedom."""
    return _vectorise(lambda a, b, c: log_f_sf(float(a), float(b), float(c)), f, d1, d2)


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(lambda a, b: chi2_sf(float(a), float(b)), x, df)


@F.pandas_udf(T.DoubleType())
def ks_p_udf(n: pd.Series, d: pd.Series) -> pd.Series:
    return _vectorise(lambda a, b: ks_two_sided_p(int(a), float(b)), n, d)


@F.pandas_udf(T.DoubleType())
def lilliefors_p_udf(n: pd.Series, d: pd.Series) -> pd.Series:
    return _vectorise(lambda a, b: lilliefors_p(int(a), float(b)), n, d)


@F.pandas_udf(T.DoubleType())
def shapiro_w_udf(n: pd.Series, s_mx: pd.Series, summ2: pd.Series, m1: pd.Series, m2: pd.Series,
                  x1: pd.Series, x2: pd.Series, xn1: pd.Series, xn: pd.Series,
                  ss: pd.Series) -> pd.Series:
    out = []
    for row in zip(n, s_mx, summ2, m1, m2, x1, x2, xn1, xn, ss):
        nn = int(row[0])
        vals = [0.0 if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v) for v in row[1:]]
        try:
            w = shapiro_w(nn, *vals)
        except (ValueError, ZeroDivisionError):
            w = math.nan
        out.append(None if math.isnan(w) else w)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def shapiro_p_udf(n: pd.Series, w: pd.Series) -> pd.Series:
    return _vectorise(lambda a, b: shapiro_p(int(a), float(b)), n, w)
