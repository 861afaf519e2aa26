"""Words that set groups of texts apart, and the language of texts by their stop words."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def _exact(a: str | Column, b: str | Column) -> Column:
    """Product of two counts, beyond the range of a long."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")


def _ranked(scored: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` best words of each group by score, ties by word."""
    order = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col("word").asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def label_words(rows: DataFrame, labels: list[str], k: int = 10) -> DataFrame:
    """The ``k`` words most tied to each label by chi-square: label, rank, word, n_flagged, n_rows, score.

    ``rows`` holds an array ``words`` and an array ``flags`` with a boolean per label. All labels are
    counted in one aggregate by word, which combines on the map side. Only words that are more
    frequent with the label than without it count.
    """
    shared_dir(rows.sparkSession)
    flagged = [F.count_if(F.coalesce(F.col("flags")[i], F.lit(False))).alias(f"n{i}") for i in range(len(labels))]
    stack = f"stack({len(labels)}, " + ", ".join(f"'{name}', n{i}" for i, name in enumerate(labels)) + ")"
    rows = rows.select(F.array_distinct("words").alias("words"), "flags").checkpoint(eager=True)
    # one row per label
    totals = rows.agg(F.count(F.lit(1)).alias("total"), *flagged).selectExpr("total", f"{stack} AS (label, m)")
    words = rows.select(F.explode("words").alias("word"), "flags").groupBy("word").agg(F.count(F.lit(1)).alias("n_rows"), *flagged)
    cells = words.selectExpr("word", "n_rows", f"{stack} AS (label, n_flagged)").where("n_flagged > 0").join(F.broadcast(totals), "label")
    excess = _exact("n_flagged", "total") - _exact("n_rows", "m")
    d, m, r = (F.col(c).cast("double") for c in ("n_rows", "m", "total"))
    score = F.bround(r * F.pow(excess.cast("double"), F.lit(2.0)) / (d * m * (r - d) * (r - m)), 6)
    scored = cells.where(excess > 0).withColumn("score", score)
    return _ranked(scored, "label", k).select("label", "rank", "word", "n_flagged", "n_rows", "score")


def group_words(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each group apart from all others by log-likelihood ratio.

    ``counts`` holds group, word and n, the occurrences of the word in the group.
    """
    shared_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    per_word = counts.groupBy("word").agg(F.sum("n").alias("w"))
    per_group = counts.groupBy(group).agg(F.sum("n").alias("size"))
    total = counts.agg(F.sum("n")).scalar()
    cells = counts.join(per_word, "word").join(per_group, group).withColumn("total", total)
    more = _exact("n", "total") > _exact("size", "w")
    a, w = F.col("n").cast("double"), F.col("w").cast("double")
    e, b = F.col("size") * w / F.col("total"), w - a
    rest = F.when(b > 0, b * F.log(b / (w - e))).otherwise(F.lit(0.0))
    scored = cells.where(more).withColumn("score", F.bround(2 * (a * F.log(a / e) + rest), 6))
    return _ranked(scored, group, k).select(group, "rank", "word", "n", "score")


def language_of(texts: DataFrame, text: str, stop_words: dict[str, list[str]]) -> DataFrame:
    """``texts`` with ``language`` in place of ``text``: the language whose stop words occur most often
    in the text, 'unknown' when none occurs or two occur equally often."""
    found = texts.withColumn("__words", F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}+"), 0)).drop(text)
    scores = []
    for language, words in stop_words.items():
        left = f"__{language}"
        found = StopWordsRemover(inputCol="__words", outputCol=left, stopWords=words, caseSensitive=True).transform(found)
        scores.append(F.struct((F.size("__words") - F.size(left)).alias("n"), F.lit(language).alias("language")))
    best = F.sort_array(F.array(*scores), asc=False)
    clear = (best[0]["n"] > 0) & (best[0]["n"] > F.coalesce(best[1]["n"], F.lit(0)))
    return found.withColumn("language", F.when(clear, best[0]["language"]).otherwise(F.lit("unknown"))).drop(
        "__words", *[f"__{language}" for language in stop_words])


def word_pairs(texts: DataFrame, words: str, k: int = 200) -> DataFrame:
    """The ``k`` pairs of successive words that occur most beyond chance: rank, phrase, n, score.

    The score is the log-likelihood ratio of the two-way table of first and second words. Only
    pairs that are more frequent than their words alone would make them count.
    """
    shared_dir(texts.sparkSession)
    following = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(0))),
                           lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    counts = texts.select(F.explode(following).alias("pair")).groupBy("pair.x", "pair.y").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).scalar()
    cells = (counts.join(counts.groupBy("x").agg(F.sum("n").alias("a")), "x").join(counts.groupBy("y").agg(F.sum("n").alias("b")), "y")
             .withColumn("total", total).where(_exact("n", "total") > _exact("a", "b")))
    n, a, b, total = (F.col(c).cast("double") for c in ("n", "a", "b", "total"))

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)

    score = 2 * (part(n, a, b) + part(a - n, a, total - b) + part(b - n, total - a, b) + part(total - a - b + n, total - a, total - b))
    best = [F.col("score").desc(), F.col("phrase").asc()]
    top = cells.select(F.concat_ws(" ", "x", "y").alias("phrase"), "n", F.bround(score, 6).alias("score")).orderBy(*best).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*best)).cast("int").alias("rank"), "phrase", "n", "score")


def vocabulary_drift(texts: DataFrame, group: str, known: DataFrame) -> DataFrame:
    """How far the words of each group of texts depart from ``known`` words.

    ``texts`` holds ``group`` and an array ``words``, ``known`` an array ``words``. Returns per
    group n_texts, n_words, unknown_share (of its words) and divergence, the Jensen-Shannon
    divergence in bits of the word frequencies. Known words that a group lacks add half their
    share, so only words that occur in it are joined.
    """
    shared_dir(texts.sparkSession)
    usual = known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("m")).checkpoint(eager=True)
    sizes = texts.groupBy(group).agg(F.count(F.lit(1)).alias("n_texts"), F.coalesce(F.sum(F.size("words")), F.lit(0)).cast("long").alias("n_words"))
    counts = texts.select(group, F.explode("words").alias("word")).groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))
    p, q = F.col("n") / F.col("n_words"), F.coalesce(F.col("m") / F.col("total"), F.lit(0.0))
    middle = (p + q) / 2
    terms = p * F.log2(p / middle) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0) - q
    per_group = (counts.join(usual, "word", "left").join(F.broadcast(usual.agg(F.sum("m").alias("total")))).join(sizes, group)  # one row of totals
                 .groupBy(group).agg((F.sum(F.when(F.col("m").isNull(), F.col("n")).otherwise(0)) / F.first("n_words")).alias("unknown_share"),
                                     F.when(F.first("total") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.sum(terms) + 1) / 2))).alias("divergence")))
    return sizes.join(per_group, group, "left").select(group, "n_texts", "n_words", "unknown_share", "divergence")
