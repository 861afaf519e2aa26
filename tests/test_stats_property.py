"""Correlations and quartiles equal pandas and NumPy on generated data with gaps and ties."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import describe as D
from tidewater.operators import stats as ST

cell = st.one_of(st.none(), st.integers(-20, 20).map(float))
table = st.lists(st.tuples(cell, cell, cell), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=table)
def test_correlation_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["x"], r["y"]): (r["n"], r["r"]) for r in ST.correlation_matrix(df, ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"], dtype=float)
    for x in "abc":
        for y in "abc":
            both = pd.DataFrame({"u": pdf[x], "v": pdf[y]}).dropna()
            n, r = got[(x, y)]
            assert n == len(both)
            sx, sy = both["u"].std(ddof=0), both["v"].std(ddof=0)
            if len(both) < 2 or sx == 0 or sy == 0:
                assert r is None
            elif x == y:
                assert r == 1.0
            else:
                expected = ((both["u"] - both["u"].mean()) * (both["v"] - both["v"].mean())).mean() / (sx * sy)
                assert math.isclose(r, expected, rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(cell, min_size=1, max_size=30))
def test_quartiles_match_numpy(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "price double")
    r = D.describe(df, "price").first()
    present = np.array([v for v in vals if v is not None])
    assert r["n"] == len(present)
    if len(present):
        q = np.percentile(present, [25, 50, 75])  # linear interpolation between order statistics
        assert np.allclose([r["p25"], r["p50"], r["p75"]], q)
        assert (r["std"] is None) == (len(present) < 2)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(st.integers(-50, 50).map(float), min_size=1, max_size=40), bins=st.sampled_from([1, 4, 50]))
def test_histogram_matches_direct_binning(spark, vals, bins):
    from tidewater.operators.histogram import histogram

    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r["bin"]: r["n"] for r in histogram(df, "x", bins).collect()}
    lo, hi = min(vals), max(vals)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    expected = {b: 0 for b in range(1, bins + 1)}
    for v in vals:
        expected[min(math.floor((v - lo) / w) + 1, bins)] += 1
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(st.sampled_from(["a", "b", "c", "", None, "A"]), min_size=1, max_size=30))
def test_value_counts_match_direct_counts(spark, vals):
    from collections import Counter

    from tidewater.operators.profile import value_counts

    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = {r["value"]: (r["n"], r["pct"]) for r in value_counts(df, ["c"]).collect()}
    counts = Counter(v for v in vals if v not in (None, ""))
    assert {k: n for k, (n, _) in got.items()} == dict(counts)
    for k, (n, pct) in got.items():
        assert pct == round(100.0 * n / len(vals), 2) or abs(pct - 100.0 * n / len(vals)) <= 0.005
