"""Exact quantiles of groups that are narrowed over several rounds, on numbers made up for the tests."""

import numpy as np
import pytest

from tidewater.operators.quantiles import quantiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("held", [100, 10_000])
def test_quantiles_do_not_depend_on_how_many_rows_are_held(spark, held):
    rng = np.random.default_rng(4)
    groups = {"wide": rng.normal(size=4000), "one value": np.full(3000, 7.5), "ties": np.round(rng.exponential(3, 3000)), "few": np.array([1.0, 4.0, 9.0]), "single": np.array([-2.0])}
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("few", None), ("empty", None)]
    df = spark.createDataFrame(rows, "name string, x double").repartition(4)
    found = {r["name"]: (r.n, r.quantiles) for r in quantiles(df, ["name"], "x", SHARES, held).collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        assert found[name][0] == len(values) and found[name][1] == pytest.approx(np.quantile(values, SHARES), rel=1e-12)
    whole = quantiles(df, [], "x", SHARES, held).first()
    assert whole.quantiles == pytest.approx(np.quantile(np.concatenate(list(groups.values())), SHARES), rel=1e-12)
