"""Laws of the analyses that have no exact reference SQL, checked on the sf0.01 tables."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.plans import calendar, listings, statistics, text
from tidewater.sources.tables import read_table


def test_approx_quartiles_rank_error(spark, sf_mid):
    prices = defaultdict(list)
    for r in read_table(spark, sf_mid, "listings").select("neighbourhood_cleansed", "price").collect():
        if r[0] is not None and r[1] is not None and not math.isnan(r[1]):
            prices[r[0]].append(r[1])
    for r in listings.approx_area_price_quantiles(spark, sf_mid).collect():
        vals = sorted(prices[r["neighbourhood"]])
        n = len(vals)
        assert r["n"] == n
        if n == 0:
            continue
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.001 * n) + 1


def test_density_grid_all_is_the_sum(spark, sf_mid):
    cells = defaultdict(lambda: [0, 0])
    for r in listings.listing_density_grid(spark, sf_mid).collect():
        key = (r["cell_lat"], r["cell_lon"])
        cells[key][0 if r["host_type"] == "all" else 1] += r["n"]
    assert all(a == b for a, b in cells.values())


def test_cardinality_within_five_percent(spark, sf_mid):
    approx = {(r["table"], r["column"]): r["approx_distinct"] for r in listings.approx_column_cardinality(spark, sf_mid).collect()}
    for table in ("reviews", "calendar"):
        df = read_table(spark, sf_mid, table)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
        for c in df.columns:
            assert abs(approx[(table, c)] - exact[c]) <= 0.05 * exact[c]


def test_histogram_and_box_laws(spark, sf_mid):
    n_listings = read_table(spark, sf_mid, "listings").count()
    per_var = defaultdict(list)
    for r in listings.host_tenure_histogram(spark, sf_mid).collect():
        per_var[r["variable"]].append(r["n"])
    assert all(len(v) == 50 and sum(v) == n_listings for v in per_var.values())
    for r in listings.price_box_by_category(spark, sf_mid).collect():
        iqr = r["q3"] - r["q1"]
        assert r["q1"] <= r["median"] <= r["q3"]
        assert r["q1"] - 1.5 * iqr <= r["lower_whisker"] <= r["upper_whisker"] <= r["q3"] + 1.5 * iqr


def test_word_weights_and_sentiment(spark, sf_mid):
    w = sorted(text.review_word_weights(spark, sf_mid).collect(), key=lambda r: r["rank"])
    assert w[0]["weight"] == 1.0 and all(a["weight"] >= b["weight"] for a, b in zip(w, w[1:]))
    hist = text.sentiment_histogram(spark, sf_mid).collect()
    assert len(hist) == 50 and sum(r["n"] for r in hist) == text.review_sentiment(spark, sf_mid).count()


def test_statistics_agree_with_each_other(spark, sf_mid):
    jb = {r["feature"]: r["p"] for r in statistics.jarque_bera(spark, sf_mid).collect()}
    report = {r["feature"]: r for r in statistics.normality_report(spark, sf_mid).collect()}
    assert set(jb) == set(report)
    for f, p in jb.items():
        assert report[f]["jarque_bera"] == (p is not None and p > 0.05)
    anova = {r["feature"]: r["p"] for r in statistics.anova_by_category(spark, sf_mid).collect()}
    for r in statistics.category_disparity(spark, sf_mid).collect():
        p = anova[r["feature"]]
        if p is None:
            assert r["disparity"] is None
        elif p > 1e-300:
            assert r["disparity"] == pytest.approx(-math.log(p), rel=1e-9)
    fits = {r["family"]: r for r in statistics.price_distribution_fit(spark, sf_mid).collect()}
    normal = {r["feature"]: r for r in statistics.fit_normal(spark, sf_mid).collect()}["price"]
    assert fits["normal"]["loglik"] == pytest.approx(normal["loglik"], rel=1e-12)
    for r in statistics.ks_normal(spark, sf_mid).collect():
        assert r["n"] == 0 or (0.0 <= r["d"] <= 1.0 and 0.0 <= r["p"] <= 1.0)
