"""Tail probabilities and the Shapiro-Wilk statistic against known values and direct sums."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions import special as S


def test_f_tail():
    assert math.exp(S.log_f_sf(3.0, 2, 6)) == pytest.approx(0.125)
    assert S.log_f_sf(1e6, 3, 1000) < -1000  # stays finite far in the tail


def test_chi2_tail():
    assert S.chi2_sf(10.0, 2) == pytest.approx(math.exp(-5))
    assert S.chi2_sf(3.84145882, 1) == pytest.approx(0.05, rel=1e-6)


def test_kolmogorov_limits():
    assert S.kolmogorov_sf(1.3580986) == pytest.approx(0.05, rel=1e-4)
    # the exact two-sided tail agrees with twice the one-sided tail when small
    assert S.ks_two_sided_p(100, 0.15) == pytest.approx(2 * S.smirnov_sf(100, 0.15), rel=1e-5)
    assert S.ks_two_sided_p(10, 0.5) < S.ks_two_sided_p(10, 0.3) <= 1.0


def test_normal_cdf():
    assert S.norm_cdf(1.959963985) == pytest.approx(0.975, rel=1e-9)


def _swilk_direct(x):
    """Royston's W computed position by position, for comparison."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    from statistics import NormalDist
    nd = NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    summ2 = float(np.sum(m * m))
    w = S.shapiro_w(n, float(np.sum(m * x)), summ2, float(m[0]), float(m[1]), float(x[0]), float(x[1]),
                    float(x[-2]), float(x[-1]), float(np.sum((x - x.mean()) ** 2)))
    # independent form: explicit coefficient vector
    rsn = 1 / math.sqrt(n)
    a = m / math.sqrt(summ2)
    a1 = S._poly(S.SW_C1, rsn) - m[0] / math.sqrt(summ2)
    a2 = -m[1] / math.sqrt(summ2) + S._poly(S.SW_C2, rsn)
    fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
    a = m / fac
    a[0], a[-1], a[1], a[-2] = -a1, a1, -a2, a2
    w_direct = float(np.dot(a, x) ** 2 / np.sum((x - x.mean()) ** 2))
    return w, w_direct


def test_shapiro_w_matches_direct_sum():
    rng = np.random.default_rng(3)
    for n in (12, 50, 400):
        w, direct = _swilk_direct(rng.lognormal(size=n))
        assert w == pytest.approx(direct, rel=1e-12)
        assert 0 < w < 1
    p_normal = S.shapiro_p(400, _swilk_direct(rng.normal(size=400))[0])
    p_skewed = S.shapiro_p(400, _swilk_direct(rng.lognormal(size=400))[0])
    assert p_skewed < 1e-6 < p_normal


def test_published_critical_values():
    # exact two-sided KS: the 5% critical value for n = 10 is 0.40925
    assert S.ks_two_sided_p(10, 0.40925) == pytest.approx(0.05, rel=2e-3)
    # exact two-sided KS: the 1% critical value for n = 20 is 0.35241
    assert S.ks_two_sided_p(20, 0.35241) == pytest.approx(0.01, rel=5e-3)
    # Lilliefors: the 5% critical value for n = 20 is about 0.19 (Dallal-Wilkinson approximation)
    assert S.lilliefors_p(20, 0.190) == pytest.approx(0.05, rel=0.15)
    # Shapiro-Wilk, n = 3: p is exact, zero at the smallest possible W of 0.75
    assert S.shapiro_p(3, 0.75) == 0.0 and S.shapiro_p(3, 1.0) == pytest.approx(1.0)


def test_normal_quantile_column(spark):
    p = [1e-300, 1e-12, 1e-5, 0.01, 0.0749, 0.0751, 0.3, 0.5, 0.7, 0.925, 0.9251, 0.99999]
    rows = spark.createDataFrame([(v,) for v in p], "p double").select("p", S.norm_ppf_col(F.col("p")).alias("z")).collect()
    assert all(math.isclose(r.z, NormalDist().inv_cdf(r.p), rel_tol=1e-13, abs_tol=1e-15) for r in rows)
