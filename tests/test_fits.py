"""The bounded likelihood searches reach the best value of a dense direct search."""

import math

import numpy as np
import pytest

from tidewater.operators import fits as FI
from tidewater.operators import stats as ST


def _lognormal_loglik(x, c):
    z = np.log(x - c)
    return -len(x) * math.log(z.std()) - z.sum() - len(x) / 2 * math.log(2 * math.pi) - len(x) / 2


def _johnson_loglik(x, xi, lam):
    u = (x - xi) / lam
    z = np.arcsinh(u)
    return (-len(x) * math.log(lam * z.std()) - 0.5 * np.log1p(u * u).sum()
            - len(x) / 2 * math.log(2 * math.pi) - len(x) / 2)


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.lognormal(4.0, 0.6, size=300), 1) + 5.0
    df = spark.createDataFrame([("f", float(v)) for v in x], "feature string, x double")
    return x, df


def test_lognormal_search(spark, sample):
    x, df = sample
    r = FI.fit_lognormal(df, ST.moments(df)).first()
    a, rng_ = x.min(), x.max() - x.min()
    grid = a - np.exp(np.linspace(math.log(0.001 * rng_), math.log(10 * rng_), 20001))
    best = max(_lognormal_loglik(x, c) for c in grid)
    assert r["loglik"] >= best - 1e-6 * abs(best)
    assert r["loglik"] == pytest.approx(_lognormal_loglik(x, r["loc"]), rel=1e-9)


def test_johnson_search_finds_the_peak_at_a_frequent_value(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([np.zeros(180), np.round(rng.lognormal(2.0, 1.0, size=120), 1)])
    df = spark.createDataFrame([("f", float(v)) for v in x], "feature string, x double")
    r = FI.fit_johnson_su(df, ST.moments(df)).first()
    s = float(x.std(ddof=1))
    lams = np.exp(np.linspace(math.log(0.001 * s), math.log(100 * s), 121))
    best = max(_johnson_loglik(x, v + step * lam, lam) for v in np.unique(x) for lam in lams for step in (-1, -0.3, 0, 0.3, 1))
    assert r["loglik"] >= best - 1e-4 * abs(best)


def test_johnson_search(spark, sample):
    x, df = sample
    r = FI.fit_johnson_su(df, ST.moments(df)).first()
    m, s = float(np.median(x)), float(x.std(ddof=1))
    best = -math.inf
    for xi in np.linspace(m - 10 * s, m + 10 * s, 161):
        for ll in np.linspace(math.log(0.001 * s), math.log(100 * s), 161):
            best = max(best, _johnson_loglik(x, xi, math.exp(ll)))
    assert r["loglik"] >= best - 1e-4 * abs(best)
    assert r["loglik"] == pytest.approx(_johnson_loglik(x, r["xi"], r["lam"]), rel=1e-6)
