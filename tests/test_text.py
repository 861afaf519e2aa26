"""Text operators on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import text as T


@pytest.fixture(scope="module")
def wordlists(spark):
    rows = [("stop_en", "we", None), ("stop_en", "the", None), ("stop_en", "in", None),
            ("noun", "tent", None), ("noun", "box", None), ("noun", "man", None),
            ("noun_exception", "geese", "goose"), ("booster", "very", None), ("negator", "not", None)]
    return spark.createDataFrame(rows, "list_name string, word string, base string")


def test_training_tokens(spark, wordlists):
    df = spark.createDataFrame([(1, "We need 20 TENTS! boxes, geese; città"), (2, None), (3, "")],
                               "id bigint, message string")
    got = {r["id"]: r["tokens"] for r in T.training_tokens(df, "message", wordlists).collect()}
    assert got[1] == ["need", "20", "tent", "box", "goose", "citt"]
    assert got[2] == [] and got[3] == []


def test_lemma_prefers_shortest_dictionary_form(spark, wordlists):
    words = spark.createDataFrame([("tents",), ("men",), ("boxes",), ("unknowns",)], "word string")
    got = {r["word"]: r["lemma"] for r in T.lemma_table(words, wordlists).collect()}
    assert got == {"tents": "tent", "men": "man", "boxes": "box", "unknowns": "unknowns"}


def test_clean_comments_order_of_steps(spark):
    df = spark.createDataFrame([(1, 10, "The 2 rooms\r\nin città, the, end!"), (2, 10, None), (3, 11, "")],
                               "id bigint, listing_id bigint, comments string")
    got = {r["id"]: r["clean"] for r in T.clean_comments(df, ["the", "in"]).collect()}
    assert got == {1: "roomsin città the end ", 3: ""}


def test_tfidf_idf_and_unit_length(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["a", "c"]), (4, [])], "id bigint, tokens array<string>")
    rows = T.tfidf_long(df, "id", "tokens").collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["id"], {})[r["term"]] = r["weight"]
    assert 4 not in by_doc
    for weights in by_doc.values():
        assert sum(w * w for w in weights.values()) == pytest.approx(1.0)
    # N = 4: idf(a) = ln(5/4) + 1, idf(b) = ln(5/2) + 1
    import math
    ia, ib = math.log(5 / 4) + 1, math.log(5 / 2) + 1
    assert by_doc[1]["a"] == pytest.approx(ia / math.hypot(ia, ib))


def test_sentiment_rules(spark):
    # made-up lexicon and texts for the test
    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("x", 3.0)], "token string, valence double")
    boosters = spark.createDataFrame([("very",)], "word string")
    negators = spark.createDataFrame([("not",)], "word string")
    docs = spark.createDataFrame([(1, 1, "good room"), (2, 1, ""), (3, 1, "very good"), (4, 1, "not good"),
                                  (5, 1, "good but bad"), (6, 1, "x")], "id bigint, listing_id bigint, clean string")
    got = {r["id"]: r for r in T.sentiment(docs, lex, boosters, negators, ["id", "listing_id"]).collect()}
    assert (got[1]["pos"], got[1]["neu"], got[1]["neg"], got[1]["compound"]) == (0.75, 0.25, 0.0, 0.4588)
    assert (got[2]["pos"], got[2]["neu"], got[2]["neg"], got[2]["compound"]) == (0.0, 0.0, 0.0, 0.0)
    s = 2.293
    assert got[3]["compound"] == round(s / (s * s + 15) ** 0.5, 4)
    s = -1.48
    assert got[4]["compound"] == round(s / (s * s + 15) ** 0.5, 4)
    s = 2 * 0.5 - 2 * 1.5
    assert got[5]["compound"] == round(s / (s * s + 15) ** 0.5, 4)
    assert got[6]["compound"] == 0.0


def test_word_counts_unicode(spark):
    df = spark.createDataFrame([("città a bb città",)], "clean string")
    got = {r["word"]: r["n"] for r in T.word_counts(df).collect()}
    assert got == {"città": 2, "bb": 1}


def test_lemmas_from_the_dictionary_equal_those_of_each_word(spark):
    # a made-up dictionary in which forms clash: "buses" and "buse", "men" and "man", an exception that is also a noun
    nouns = ["bus", "buse", "man", "fly", "box", "a", "as", "church", "ox", "axe", "axis", "ches", "leaf", "s"]
    lists = [("noun", n, None) for n in nouns] + [("noun_exception", "oxen", "ox"), ("noun_exception", "axes", "axis"), ("noun_exception", "leaves", "leaf"), ("noun_exception", "men", "mannequin")]
    wordlists = spark.createDataFrame(lists, "list_name string, word string, base string")
    endings = ["", "s", "es", "ses", "xes", "ches", "en", "ies", "men"]
    words = sorted({n[:cut] + e for n in nouns + ["oxen", "axes", "leaves", "x"] for cut in (len(n), -1, -2) for e in endings} - {""})
    table = T.lemma_table(spark.createDataFrame([(w,) for w in words], "word string"), wordlists)
    expected = {r.word: r.lemma for r in table.collect()}
    docs = spark.createDataFrame([(1, words), (2, []), (3, None), (4, words[:3] * 2)], "id int, t array<string>")
    for limit in (1000, 3):
        found = {r.id: r.out for r in T.lemmatise(docs, "t", wordlists, "out", limit=limit).collect()}
        assert found[1] == [expected[w] for w in words] and found[4] == [expected[w] for w in words[:3]] * 2
        assert found[2] == [] and not found[3]
    assert sum(w != lemma for w, lemma in expected.items()) > 20
