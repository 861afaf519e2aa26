"""Exact bucketed ranks equal pandas average ranks, whatever the ties and bucket count."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.ranks import average_ranks

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values, buckets=st.sampled_from([1, 3, 8]))
def test_average_ranks_match_pandas(spark, a, b, buckets):
    rows = [("a", v) for v in a] + [("b", v) for v in b]
    df = spark.createDataFrame(rows, "feature string, x double")
    got = {(r["feature"], r["x"]): r["avg_rank"] for r in average_ranks(df, ["feature"], "x", buckets).collect()}
    pdf = pd.DataFrame(rows, columns=["feature", "x"]).dropna()
    pdf["r"] = pdf.groupby("feature")["x"].rank(method="average")
    expected = {(f, x): r for f, x, r in pdf.drop_duplicates(["feature", "x"]).itertuples(index=False)}
    assert got == expected
