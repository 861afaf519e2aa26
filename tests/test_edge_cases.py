"""Small samples, label strings with a newline, means just below a whole number, and equal keys at a cut."""

import datetime

from pyspark.sql import functions as F
from tidewater.operators.stats import dagostino_k2
from tidewater.plans.calendar import daily_price


def test_k2_is_null_for_small_samples(spark):
    rows = [(str(n), n, 0.1, 0.2, 0.0, 1.0) for n in (0, 1, 2, 3, 7, 8)]
    found = dagostino_k2(spark.createDataFrame(rows, "feature string, n long, skew double, kurt double, min double, max double")).collect()
    assert {r.n: r.k2 is None for r in found} == {0: True, 1: True, 2: True, 3: True, 7: True, 8: False}


def test_mean_price_is_truncated_not_rounded(spark):
    day = (datetime.date(2022, 12, 20) + datetime.timedelta(30)).isoformat()
    prices = spark.range(3_000_000).select(F.lit(1).cast("long").alias("listing_id"), F.lit(day).alias("date"), F.lit("t").alias("available"),
                                           F.when(F.col("id") == 0, "$99.99").otherwise("$100.00").alias("price"))
    listings = spark.createDataFrame([(1, 2)], "id long, accommodates int")
    assert daily_price(prices, listings).first().avg_price == 99
