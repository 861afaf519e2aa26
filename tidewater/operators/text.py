"""Text jobs over document tables: stop words, dictionary lemmatisation, TF-IDF, review
cleaning, word frequencies and lexicon sentiment.

Word lists, the noun dictionary and the sentiment lexicon are input tables. Stop-word lists
are small, size-checked and applied with MLlib's ``StopWordsRemover`` (a JVM hash-set filter
that keeps order and repeats). Lemmas are looked up in a broadcast table of all words that the
dictionary changes. The lexicon is joined as a table: tokens are exploded with their positions,
joined, and regrouped by document.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import text as TX

MAX_LIST_WORDS = 1_000_000


def word_list(wordlists: DataFrame, lists: list[str], limit: int = MAX_LIST_WORDS) -> list[str]:
    """The distinct words of the named lists, checked to hold at most ``limit`` words."""
    words = wordlists.where(F.col("list_name").isin(*lists)).select("word").where(
        F.col("word").isNotNull()).distinct()
    rows = words.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"word lists {lists} hold more than {limit} words")
    return sorted(r["word"] for r in rows)


def remove_stop_words(df: DataFrame, tokens: str, out: str, words: list[str]) -> DataFrame:
    """Drop tokens equal to a stop word (exact, case-sensitive), keeping order and repeats."""
    remover = StopWordsRemover(inputCol=tokens, outputCol=out, stopWords=words, caseSensitive=True)
    return remover.transform(df)


def small_side(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows; otherwise leave the join to
    a shuffle. The check reads at most ``max_rows + 1`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# ----------------------------------------------------------------- lemmatisation

def lemma_table(words: DataFrame, wordlists: DataFrame, word: str = "word") -> DataFrame:
    """(word, lemma) for each distinct word of ``words``.

    Candidates are the word, the base of every ``noun_exception`` entry equal to it, and the
    suffix-rule forms. The dictionary is the ``noun`` list plus all exception bases. The lemma
    is the shortest candidate in the dictionary (ties by smallest string), else the word.
    """
    distinct = words.select(F.col(word).alias("word")).where(F.col("word").isNotNull()).distinct()
    exceptions = wordlists.where(F.col("list_name") == "noun_exception").where(F.col("base").isNotNull())
    dictionary = (wordlists.where(F.col("list_name") == "noun").select(F.col("word").alias("cand"))
                  .unionByName(exceptions.select(F.col("base").alias("cand"))).distinct())
    own = distinct.select("word", F.explode(F.array_compact(
        F.array_union(F.array(F.col("word")), TX.suffix_candidates(F.col("word"))))).alias("cand"))
    from_exc = distinct.join(exceptions.select(F.col("word"), F.col("base").alias("cand")), "word")
    cands = own.unionByName(from_exc)
    found = cands.join(dictionary, "cand").groupBy("word").agg(
        F.min(F.struct(F.length("cand").alias("len"), F.col("cand").alias("cand"))).alias("__best"))
    return distinct.join(found, "word", "left").select(
        "word", F.coalesce(F.col("__best.cand"), F.col("word")).alias("lemma"))


def lemma_changes(wordlists: DataFrame) -> DataFrame:
    """(word, lemma) for every word that :func:`lemma_table` would change, from the dictionary alone.

    Each noun is turned into all words that lead back to it, so the table's size follows the
    dictionary, not the texts.
    """
    exceptions = wordlists.where((F.col("list_name") == "noun_exception") & F.col("base").isNotNull()).select("word", F.col("base").alias("cand"))
    nouns = wordlists.where(F.col("list_name") == "noun").select(F.col("word").alias("cand")).union(exceptions.select("cand")).distinct()
    own = nouns.select(F.explode(F.array_compact(F.array_append(TX.inflected_forms(F.col("cand")), F.col("cand")))).alias("word"), "cand")
    best = own.union(exceptions).groupBy("word").agg(F.min(F.struct(F.length("cand"), "cand")).alias("best"))
    return best.select("word", F.col("best.cand").alias("lemma")).where("word <> lemma")


def lemmatise(df: DataFrame, tokens: str, wordlists: DataFrame, out: str, post: Callable[[Column], Column] | None = None,
              limit: int = MAX_LIST_WORDS) -> DataFrame:
    """``df`` with ``out`` in place of the array column ``tokens``: each token's noun lemma, after which ``post`` applies."""
    return lemmatiser(wordlists, limit)(df, tokens, out, post)


def lemmatiser(wordlists: DataFrame, limit: int = MAX_LIST_WORDS) -> Callable[..., DataFrame]:
    """The function (df, tokens, out, post) behind :func:`lemmatise`, which reads the dictionary once for all its calls.

    Up to ``limit`` changing words are broadcast and looked up where the tokens are, without a
    shuffle. With a larger dictionary, tokens are joined to it.
    """
    changes = lemma_changes(wordlists)
    found = changes.limit(limit + 1).toArrow()
    if len(found) > limit:
        return lambda df, tokens, out, post=None: map_tokens(df, tokens, changes, out, post)
    table = wordlists.sparkSession.sparkContext.broadcast((found.column("word").combine_chunks(), found.column("lemma").combine_chunks()))

    @F.arrow_udf("array<string>")
    def looked_up(lists: pa.Array) -> pa.Array:
        words, lemmas = table.value
        flat = lists.flatten()
        changed = pc.coalesce(pc.take(lemmas, pc.index_in(flat, value_set=words)), flat)
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0))
        return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), changed)

    def apply(df: DataFrame, tokens: str, out: str, post: Callable[[Column], Column] | None = None) -> DataFrame:
        lemmas = looked_up(tokens)
        return df.withColumn(out, lemmas if post is None else F.transform(lemmas, post)).drop(*{tokens} - {out})

    return apply


def map_tokens(df: DataFrame, tokens: str, mapping: DataFrame, out: str,
               post: callable = None) -> DataFrame:
    """Replace each token of the array column ``tokens`` through ``mapping`` (token -> value,
    unmapped tokens unchanged), keeping order; ``post`` then applies to every token.

    Tokens are exploded with their positions, joined to the mapping (only entries that change
    a token are kept), and regrouped by a per-row key.
    """
    changes = mapping.where(F.col("word") != F.col("lemma")).select(
        F.col("word").alias("__tok"), F.col("lemma").alias("__to"))
    keyed = df.withColumn("__row", F.monotonically_increasing_id())
    others = [c for c in keyed.columns if c != tokens]
    exploded = keyed.select(*others, F.posexplode_outer(tokens).alias("__pos", "__tok"))
    joined = exploded.join(changes, "__tok", "left")
    value = F.coalesce(F.col("__to"), F.col("__tok"))
    if post is not None:
        value = post(value)
    item = F.when(F.col("__pos").isNotNull(), F.struct(F.col("__pos").alias("p"), value.alias("v")))
    grouped = joined.groupBy(*others).agg(F.sort_array(F.collect_list(item)).alias("__items"))
    return grouped.select(*[c for c in others if c != "__row"],
                          F.transform("__items", lambda s: s["v"]).alias(out))


# ----------------------------------------------------------------------- TF-IDF

def tfidf_long(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """TF-IDF weights per document row and distinct term: (key, term, weight).

    Every row of ``docs`` is a document (repeated keys are separate documents). raw =
    count x (ln((1 + N) / (1 + df)) + 1); weights are L2-normalised per document.
    """
    keyed = docs.withColumn("__doc", F.monotonically_increasing_id())
    n_docs = keyed.agg(F.count(F.lit(1)).cast("double")).scalar()
    terms = keyed.select("__doc", key, F.explode(tokens).alias("term"))
    tf = terms.groupBy("__doc", key, "term").agg(F.count(F.lit(1)).alias("__tf"))
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("__df"))
    raw = tf.join(dfreq, "term").select(
        "__doc", key, "term",
        (F.col("__tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("__df"))) + 1.0)).alias("__raw"))
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy("__doc")))
    return raw.select(key, "term", (F.col("__raw") / norm).alias("weight"))


def tfidf_with(docs: DataFrame, key: str, text: str, tokenizer) -> DataFrame:
    """TF-IDF of ``text`` tokenized by ``tokenizer``: any function from a text Column to an
    ``array<string>`` Column (a built-in expression or a pandas UDF)."""
    return tfidf_long(docs.select(key, tokenizer(F.col(text)).alias("__tokens")), key, "__tokens")


# ----------------------------------------------------------------------- reviews

def clean_comments(reviews: DataFrame, stop_words: list[str], text: str = "comments") -> DataFrame:
    """Cleaned review text, in this order: digits deleted, lower case, CRLF pairs deleted (so
    the words around them join), stop words dropped on white-space tokens, characters other
    than letters, digits, '_' and white space turned into spaces, white-space runs collapsed.
    There is no final trim. Rows with NULL text are dropped."""
    base = reviews.where(F.col(text).isNotNull())
    step = F.regexp_replace(F.col(text), r"\p{Nd}", "")
    step = F.lower(step)
    step = F.regexp_replace(step, "\r\n", "")
    staged = base.withColumn("__tokens", TX.whitespace_tokens(step))
    staged = remove_stop_words(staged, "__tokens", "__kept", stop_words)
    joined = F.array_join(F.col("__kept"), " ")
    punct = F.regexp_replace(joined, r"(?U)[^\p{L}\p{N}_\s]", " ")
    clean = F.regexp_replace(punct, r"(?U)\s+", " ")
    return staged.withColumn("clean", clean).drop("__tokens", "__kept")


def review_words(docs: DataFrame, text: str = "clean", *carry: str) -> DataFrame:
    """One row per occurrence of a word, with the columns ``carry`` of its document."""
    return docs.select(*carry, F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TX.REVIEW_WORD), 0)).alias("word"))


def word_counts(docs: DataFrame, text: str = "clean") -> DataFrame:
    """Total occurrences per word (runs of 2+ letters, digits or '_', lower-cased): (word, n)."""
    return review_words(docs, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


BOOST = 0.293
NEGATE = -0.74
DAMPING = (1.0, 0.95, 0.9)


def sentiment(docs: DataFrame, lexicon: DataFrame, boosters: DataFrame, negators: DataFrame,
              keys: list[str], text: str = "clean") -> DataFrame:
    """Lexicon sentiment per document: neg, neu, pos shares and compound score.

    Tokens (white-space split) of two or more characters take their lexicon valence. Each
    booster among the previous three tokens moves the valence away from zero by 0.293 x
    (1, 0.95, 0.9) by distance, and each negator there multiplies it by -0.74, nearest
    first. Valences before the first 'but' are halved and those after it scaled by 1.5.
    compound = s / sqrt(s^2 + 15); pos, neg and neu are shares of sum(v + 1) over positive
    tokens, sum(1 - v) over negative tokens and the count of zero tokens.

    Documents are hash-partitioned by a row key before the explode, so the ordered window
    and the regrouping run without a further shuffle of tokens.
    """
    keyed = docs.withColumn("__row", F.monotonically_increasing_id())
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = keyed.repartition(parts, "__row")
    toks = keyed.select(*keys, "__row", F.posexplode_outer(TX.whitespace_tokens(F.col(text))).alias("pos", "token"))
    lex = small_side(lexicon.select(F.col("token"), F.col("valence")))
    flags = (boosters.select(F.col("word").alias("token"), F.lit(True).alias("__boost"), F.lit(False).alias("__neg"))
             .unionByName(negators.select(F.col("word").alias("token"), F.lit(False).alias("__boost"),
                                          F.lit(True).alias("__neg")))
             .groupBy("token").agg(F.max("__boost").alias("__boost"), F.max("__neg").alias("__neg")))
    toks = toks.join(lex, "token", "left").join(small_side(flags), "token", "left")
    v0 = F.when(F.length("token") >= 2, F.coalesce(F.col("valence"), F.lit(0.0))).otherwise(F.lit(0.0))
    w = Window.partitionBy("__row").orderBy("pos")
    v = v0
    for d, damp in enumerate(DAMPING, start=1):
        boost = F.coalesce(F.lag("__boost", d).over(w), F.lit(False))
        neg = F.coalesce(F.lag("__neg", d).over(w), F.lit(False))
        v = F.when(boost, v + F.signum(v) * F.lit(BOOST * damp)).otherwise(v)
        v = F.when(neg, v * F.lit(NEGATE)).otherwise(v)
    v = F.when(v0 != 0, v).otherwise(F.lit(0.0))
    but = F.min(F.when(F.col("token") == "but", F.col("pos"))).over(Window.partitionBy("__row"))
    scored = toks.withColumn("__v", v).withColumn("__but", but)
    factor = (F.when(F.col("__but").isNull(), F.lit(1.0))
              .when(F.col("pos") < F.col("__but"), F.lit(0.5))
              .when(F.col("pos") > F.col("__but"), F.lit(1.5))
              .otherwise(F.lit(1.0)))
    scored = scored.withColumn("__v", F.col("__v") * factor)
    per = scored.groupBy("__row", *keys).agg(
        F.coalesce(F.sum("__v"), F.lit(0.0)).alias("__s"),
        F.coalesce(F.sum(F.when(F.col("__v") > 0, F.col("__v") + 1)), F.lit(0.0)).alias("__p"),
        F.coalesce(F.sum(F.when(F.col("__v") < 0, 1 - F.col("__v"))), F.lit(0.0)).alias("__m"),
        F.count(F.when(F.col("token").isNotNull() & (F.col("__v") == 0), True)).alias("__z"))
    total = F.col("__p") + F.col("__m") + F.col("__z")

    def share(c: Column) -> Column:
        return F.when(total > 0, F.bround(c / total, 3)).otherwise(F.lit(0.0))

    compound = F.bround(F.col("__s") / F.sqrt(F.col("__s") * F.col("__s") + 15.0), 4)
    return per.select(*keys, share(F.col("__m")).alias("neg"), share(F.col("__z").cast("double")).alias("neu"),
                      share(F.col("__p")).alias("pos"), compound.alias("compound"))


# ------------------------------------------------------------- tokenizers

TOKENIZER_LISTS = ["stop_en", "noun", "noun_exception"]


def training_tokens(df: DataFrame, text: str, wordlists: DataFrame, out: str = "tokens") -> DataFrame:
    """``df`` with ``out`` in place of ``text``: lower-cased ASCII words of ``text`` (NULL read
    as ''), English stop words dropped, then noun-lemmatised; order and repeats kept."""
    return training_tokenizer(wordlists)(df, text, out)


def training_tokenizer(wordlists: DataFrame) -> Callable[..., DataFrame]:
    """The function (df, text, out) behind :func:`training_tokens`, which reads the word lists once for all its calls."""
    stop_words, lemmas = word_list(wordlists, ["stop_en"]), lemmatiser(wordlists)

    def apply(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
        words = df.withColumn("__w", TX.ascii_words(F.col(text))).drop(text)
        return lemmas(remove_stop_words(words, "__w", "__words", stop_words).drop("__w"), "__words", out)

    return apply
