"""Phrases, vocabulary drift and free stretches on small made-up rows with known answers."""

import datetime as dt

import pytest

from tidewater.operators.keywords import vocabulary_drift, word_pairs
from tidewater.plans.calendar import free_stretches
from tidewater.plans.listings import portfolios, rental_data_audit


def test_phrase_score(spark):
    pairs = [["sea", "view"]] * 4 + [["sea", "x"]] + [["y", "view"]] * 2 + [["p", "q"]] * 93 + [["alone"], [], None]
    rows = word_pairs(spark.createDataFrame([(w,) for w in pairs], "words array<string>"), "words").collect()
    assert {r.phrase: (r.n, r.score) for r in rows}["sea view"] == (4, 20.988965)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and "sea x" not in {r.phrase for r in rows[:1]}


def test_vocabulary_drift(spark):
    texts = spark.createDataFrame([(1, ["a", "a"]), (1, ["b"]), (2, []), (3, ["z"]), (4, ["a", "b", "b"])], "day int, words array<string>")
    known = spark.createDataFrame([(["a", "b"],), (["b"],)], "words array<string>")
    rows = {r.day: r for r in vocabulary_drift(texts, "day", known).collect()}
    assert (rows[1].n_texts, rows[1].n_words, rows[1].unknown_share) == (2, 3, 0.0)
    assert rows[1].divergence == pytest.approx(0.081704, abs=1e-6)
    assert (rows[2].n_words, rows[2].unknown_share, rows[2].divergence) == (0, None, None)
    assert (rows[3].unknown_share, rows[3].divergence) == (1.0, 1.0) and rows[4].divergence == pytest.approx(0, abs=1e-12)
    assert vocabulary_drift(texts, "day", known.limit(0)).where("divergence is not null").count() == 0


def test_free_stretches(spark):
    row = lambda home, day, free="t", price="$10.00", minimum=1: (home, f"2023-01-{day:02}", free, price, minimum)
    rows = [row(1, 1, minimum=4), row(1, 2, minimum=2), row(1, 3, minimum=2),  # a stay of two nights fits from the second on
            row(1, 5, minimum=2), row(1, 7), row(1, 7, price="$8.00"), row(1, 8, "f"), row(1, 9), row(1, 9, "f"), row(1, 10, price=None), row(9, 1)]
    calendar = spark.createDataFrame(rows * 2, "listing_id long, date string, available string, price string, minimum_nights int")
    found = free_stretches(calendar, spark.createDataFrame([(1,)], "id long")).collect()
    day = lambda d: dt.date(2023, 1, d)
    assert sorted((r.first_night, r.last_night, r.nights, r.total_price) for r in found) == [
        (day(1), day(3), 3, 30), (day(7), day(7), 1, 8), (day(10), day(10), 1, None)]


def test_portfolios(spark):
    homes = [(1, 7, None, "b", 10.0), (2, 7, "Ann", "a", float("nan")), (3, 7, "Bo", "b", 30.0), (4, 7, "Bo", "a", None), (5, 8, None, "c", None)]
    listings = spark.createDataFrame(homes, "id long, host_id long, host_name string, neighbourhood_cleansed string, price double")
    reviews = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (99, 3)], "listing_id long, id long")
    assert sorted(map(tuple, portfolios(listings, reviews).collect())) == [(7, "Ann", 4, 2, "a", 20.0, 2), (8, None, 1, 1, "c", None, 0)]


def test_audit_stores_what_fails(spark, sf_small, tmp_path):
    totals = rental_data_audit(spark, sf_small, f"{tmp_path}/failing").collect()
    stored = {r.check: r.n for r in spark.read.parquet(f"{tmp_path}/failing").groupBy("check").sum("n").toDF("check", "n").collect()}
    assert len(totals) == 9 and {r.check: r.n_failed for r in totals if r.n_failed} == stored
