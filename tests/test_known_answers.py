"""Hand-worked cases: small inputs whose expected values follow from the definitions."""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_money, us_date, days_between
from tidewater.operators import describe as D
from tidewater.operators import profile as P
from tidewater.operators import stats as ST
from tidewater.operators.histogram import histogram
from tidewater.operators.ranks import average_ranks, global_row_number


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "price double")
    r = D.describe(df, "price").first()
    assert r["n"] == 4 and r["mean"] == 4.0
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_describe_by_group_without_prices(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 5.0), (None, 1.0)], "k string, price double")
    rows = {r["k"]: r for r in D.describe_by(df, "k", "price").collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["n"] == 0 and rows["a"]["mean"] is None
    assert rows["b"]["n"] == 1 and rows["b"]["std"] is None


def test_rank_by_median_is_strict(spark):
    rows = [("small", float(i)) for i in range(100)] + [("large", float(i)) for i in range(101)]
    df = spark.createDataFrame(rows, "k string, price double")
    out = D.rank_by_median(D.describe_by(df, "k", "price"), "k", k=10, more_than=100).collect()
    assert {r["k"] for r in out} == {"large"}


def test_box_whiskers(spark):
    df = spark.createDataFrame([("v", "a", float(x)) for x in (1, 2, 3, 4, 100)], "variable string, value string, price double")
    r = D.box_stats(df, ["variable", "value"], "price").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"]) == (1.0, 4.0)


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    rows = sorted(histogram(df, "x", 2).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == [1, 2]
    assert rows[0]["lower"] == 0.0 and rows[1]["upper"] == 10.0


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(df, "x", 50).collect()
    assert len(rows) == 50 and sum(r["n"] for r in rows) == 2
    assert min(r["lower"] for r in rows) == 2.5


def test_value_counts_keep_missing_in_denominator(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    rows = {r["value"]: r for r in P.value_counts(df, ["c"]).collect()}
    assert rows["a"]["n"] == 2 and rows["a"]["pct"] == 50.0 and rows["a"]["rank"] == 1
    assert rows["b"]["pct"] == 25.0


def test_collapse_rare_keeps_top_k(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "c string")
    out = sorted((r["c"] for r in P.collapse_rare(df, "c", 2).collect()))
    assert out == ["Other", "Other", "a", "a", "b"]


def test_missing_counts_include_blank_and_nan(spark):
    df = spark.createDataFrame([("", 1.0), (" ", float("nan")), (None, None), ("x", 2.0)], "s string, d double")
    rows = {r["column"]: r for r in P.missing_counts(df).collect()}
    assert rows["s"]["n_missing"] == 2 and rows["d"]["n_missing"] == 2
    prof = {r["column"]: r for r in P.column_profile(df).collect()}
    assert prof["s"]["n_distinct"] == 2 and prof["s"]["pct_missing"] == 50.0


def test_parse_money_and_blank_dates(spark):
    df = spark.createDataFrame([(" $1,234.50 ", ""), ("abc", "1/31/2014")], "p string, d string")
    rows = df.select(parse_money("p").alias("m"),
                     days_between(us_date("d", "1/1/2014"), "2014-01-31").alias("days")).collect()
    assert float(rows[0]["m"]) == 1234.50 and rows[1]["m"] is None
    assert rows[0]["days"] == 30 and rows[1]["days"] == 0


def test_average_ranks_share_ties(spark):
    df = spark.createDataFrame([("f", float(x)) for x in (10, 20, 20, 30)], "feature string, x double")
    for buckets in (1, 4):
        got = {r["x"]: r["avg_rank"] for r in average_ranks(df, ["feature"], "x", buckets).collect()}
        assert got == {10.0: 1.0, 20.0: 2.5, 30.0: 4.0}


def test_global_row_number_is_a_total_order(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("n"), F.col("id").cast("string").alias("w"))
    out = global_row_number(df, [F.col("n").desc(), F.col("w").asc()], "rank", partitions=7).collect()
    expected = sorted(((r["n"], r["w"]) for r in out), key=lambda t: (-t[0], t[1]))
    got = [(r["n"], r["w"]) for r in sorted(out, key=lambda r: r["rank"])]
    assert got == expected and sorted(r["rank"] for r in out) == list(range(1, 501))


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (None, 9.0, 5.0), (4.0, 4.0, 5.0)],
                               "a double, b double, c double")
    rows = {(r["x"], r["y"]): r for r in ST.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert rows[("a", "b")]["n"] == 3
    assert rows[("a", "b")]["r"] == pytest.approx(13 / 14)
    assert rows[("b", "a")]["r"] == rows[("a", "b")]["r"]
    assert rows[("a", "c")]["r"] is None and rows[("a", "a")]["r"] == 1.0


def test_identical_columns_form_an_edge(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "a double, b double")
    m = ST.correlation_matrix(df, ["a", "b"])
    assert {(r["x"], r["y"]) for r in ST.correlation_edges(m).collect()} == {("a", "b"), ("b", "a")}
    assert ST.correlation_edges(m, drop_perfect=True).count() == 0


def test_anova_known_answer(spark):
    rows = [("f", g, float(v)) for g, vals in (("a", (1, 2, 3)), ("b", (2, 3, 4)), ("c", (3, 4, 5))) for v in vals]
    df = spark.createDataFrame(rows, "feature string, value string, price double")
    r = ST.anova(df).first()
    assert r["k"] == 3 and r["n"] == 9
    assert r["f"] == pytest.approx(3.0) and r["p"] == pytest.approx(0.125)


def test_target_rank_levels(spark):
    df = spark.createDataFrame([("f", "a", 30.0), ("f", "b", 10.0), ("f", "c", 20.0), ("f", None, 5.0),
                                ("f", "d", None)], "feature string, value string, price double")
    got = {r["value"]: r["level_rank"] for r in ST.target_rank_levels(df).collect()}
    assert got == {"a": 3, "b": 1, "c": 2, "d": 4}


def test_moment_tests(spark):
    df = spark.createDataFrame([("f", float(x)) for x in (1, 2, 3, 4, 5)], "feature string, x double")
    mom = ST.moments(df)
    assert ST.jarque_bera(mom).first()["jb"] == pytest.approx(0.352083, abs=1e-6)
    chi = spark.createDataFrame([("f", float(x)) for x in (10, 20, 30)], "feature string, x double")
    r = ST.chi_square_uniform(ST.moments(chi)).first()
    assert r["statistic"] == pytest.approx(10.0) and r["p"] == pytest.approx(math.exp(-5))


def test_ks_distance(spark):
    df = spark.createDataFrame([("f", float(x)) for x in (-1, 0, 1)], "feature string, x double")
    r = ST.ks_normal(df, ST.moments(df)).first()
    assert r["d"] == pytest.approx(0.174678, abs=1e-6)
    assert 0.0 < r["p"] <= 1.0


def test_cardinality_of_empty_column_is_zero(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y"), (None, "x")], "a string, b string")
    got = {r["column"]: r["approx_distinct"] for r in P.approx_cardinality({"t": df}).collect()}
    assert got == {"a": 0, "b": 2}


def test_most_missing_ties_by_name(spark):
    from tidewater.operators.features import most_missing_columns

    df = spark.createDataFrame([(None, None, None, 1), (None, None, 1, 1)], "d int, b int, c int, a int")
    got = [(r["rank"], r["column"], r["n_missing"]) for r in most_missing_columns(df).orderBy("rank").collect()]
    assert got == [(1, "b", 2), (2, "d", 2), (3, "c", 1)]
