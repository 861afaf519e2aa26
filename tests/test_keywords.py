"""Words that set texts apart, languages, density histograms and summaries on small made-up rows."""

import pytest

from tidewater.operators import fits as FI
from tidewater.operators import keywords as K
from tidewater.operators import stats as ST
from tidewater.operators.histogram import density_histogram
from tidewater.operators.profile import column_profile


def test_label_words(spark):
    rows = [(["flood", "flood", "a"], [True])] * 3 + [(["a"], [True])] + [(["a"], [False])] * 5 + [([], [None])]
    found = K.label_words(spark.createDataFrame(rows, "words array<string>, flags array<boolean>"), ["water"]).collect()
    assert [(r.rank, r.word, r.n_flagged, r.n_rows) for r in found] == [(1, "flood", 3, 3), (2, "a", 4, 9)]
    assert found[0].score == 6.428571


def test_group_words(spark):
    rows = [("x", "sea", 4), ("x", "the", 6), ("y", "sea", 1), ("y", "the", 89)]
    found = K.group_words(spark.createDataFrame(rows, "area string, word string, n long"), "area").collect()
    assert {(r.area, r.rank, r.word): r.score for r in found}["x", 1, "sea"] == 13.627378
    assert {(r.area, r.word) for r in found} == {("x", "sea"), ("y", "the")}


def test_language(spark):
    stops = {"en": ["the", "was", "no"], "it": ["la", "no"], "fr": []}
    texts = ["The room WAS big", "la casa", "no", "", "12 !"]
    found = K.language_of(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, id int"), "t", stops).collect()
    assert [r.language for r in sorted(found, key=lambda r: r.id)] == ["en", "it", "unknown", "unknown", "unknown"]


def test_density_histogram(spark):
    rows = [("f", 0.0)] * 8 + [("f", 10.0), ("f", None), ("f", float("nan")), ("f", float("inf")), ("one", 3.0), ("none", None)]
    found = density_histogram(spark.createDataFrame(rows, "feature string, x double"), "feature", "x").collect()
    by = {(r.feature, r.bin): r for r in found}
    assert [by["f", b].n for b in (1, 2, 3)] == [8, 0, 1] and len(found) == 4
    assert (by["one", 1].lower, by["one", 1].upper, by["one", 1].density) == (2.5, 3.5, 1.0)
    assert sum(r.density * (r.upper - r.lower) for r in found if r.feature == "f") == pytest.approx(1)


def test_profile_of_an_empty_table(spark):
    found = column_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert sorted(tuple(r) for r in found) == [("a", 1, 0, 0, None, 0), ("b", 2, 0, 0, None, 0)]


def test_area_words_are_not_shuffled_by_listing(spark, tmp_path, monkeypatch, capsys):
    from tidewater.operators import keywords
    from tidewater.plans.text import area_review_terms
    from tidewater.sources.schemas import SCHEMAS

    for name in ("reviews", "listings", "wordlists"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(keywords, "group_words", lambda counts, *args: counts)
    area_review_terms(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(neighbourhood" in plan and "hashpartitioning(listing_id" not in plan
