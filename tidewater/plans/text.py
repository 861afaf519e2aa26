"""Text analyses: message tokenizers and TF-IDF, review cleaning, word frequencies and
review sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import text as TX
from tidewater.operators import text as T
from tidewater.operators import keywords as K
from tidewater.operators.histogram import histogram
from tidewater.operators.ranks import global_row_number
from tidewater.plans.messages import labelled
from tidewater.sources.tables import read_table

REVIEW_STOP_LISTS = ["stop_en", "stop_it", "stop_fr"]


def _message_words(messages: DataFrame, wordlists: DataFrame) -> DataFrame:
    """(id, words): lower-cased ASCII words of each message with English stop words dropped."""
    words = messages.select("id", TX.ascii_words(F.col("message")).alias("__w"))
    return T.remove_stop_words(words, "__w", "words", T.word_list(wordlists, ["stop_en"])).drop("__w")


def lemmatize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (non-stop) word of the message text with its noun lemma."""
    wordlists = read_table(spark, data_dir, "wordlists")
    words = _message_words(read_table(spark, data_dir, "messages"), wordlists)
    vocab = words.select(F.explode("words").alias("word")).distinct()
    return T.lemma_table(vocab, wordlists)


def tokenize_messages(messages: DataFrame, wordlists: DataFrame) -> DataFrame:
    """Training tokens per message row: (id, tokens), stop words dropped, then lemmatised."""
    return T.training_tokens(messages.select("id", "message"), "message", wordlists)


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tokenizer output for every messages row."""
    return tokenize_messages(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "wordlists"))


def _strip_lower(c):
    return F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", "")


def tokenize_light(requests: DataFrame, wordlists: DataFrame, key: str = "request_id",
                   text: str = "query") -> DataFrame:
    """Serving tokens: words and marks as written, lemmatised, then lower-cased and stripped."""
    pieces = requests.select(key, TX.words_and_marks(F.col(text)).alias("__p"))
    return T.lemmatise(pieces, "__p", wordlists, "tokens", _strip_lower).select(key, "tokens")


def request_tokens_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving tokenizer output for every scoring request."""
    return tokenize_light(read_table(spark, data_dir, "message_requests"), read_table(spark, data_dir, "wordlists"))


def message_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each term of each message row, unit length per row."""
    tokens = message_tokens(spark, data_dir)
    return T.tfidf_long(tokens, "id", "tokens")


def clean_reviews(reviews: DataFrame, wordlists: DataFrame) -> DataFrame:
    stops = T.word_list(wordlists, REVIEW_STOP_LISTS)
    return T.clean_comments(reviews, stops).select("id", "listing_id", "clean")


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned review comments (digits, line breaks, stop words and punctuation removed)."""
    return clean_reviews(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "wordlists"))


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every review word, ranked by count then word."""
    counts = T.word_counts(clean_review_text(spark, data_dir))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("word").asc()], "rank")
    return ranked.select("word", F.col("n").cast("long").alias("n"), F.col("rank").cast("int").alias("rank"))


def review_word_weights(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The 200 most frequent review words weighted by count over the largest count."""
    counts = T.word_counts(clean_review_text(spark, data_dir))
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select("word", F.row_number().over(w).cast("int").alias("rank"), F.col("n").cast("long").alias("n"),
                      (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def score_reviews(clean: DataFrame, lexicon: DataFrame, wordlists: DataFrame) -> DataFrame:
    boosters = wordlists.where(F.col("list_name") == "booster").select("word")
    negators = wordlists.where(F.col("list_name") == "negator").select("word")
    return T.sentiment(clean, lexicon, boosters, negators, ["id", "listing_id"])


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """neg, neu, pos and compound sentiment of every cleaned review."""
    clean = clean_review_text(spark, data_dir)
    return score_reviews(clean, read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "wordlists"))


def sentiment_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50-bin histogram of review compound sentiment."""
    return histogram(review_sentiment(spark, data_dir), "compound", bins)


def listing_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: scored reviews, mean compound sentiment and the share of reviews with a
    positive compound score (above 0.05), from every cleaned review of the listing.

    Scores are aggregated per listing before anything else, so a listing holding a large
    share of all reviews is one partial aggregate per task.
    """
    scores = review_sentiment(spark, data_dir)
    per = scores.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("compound").alias("mean_compound"),
        F.avg((F.col("compound") > 0.05).cast("double")).alias("positive_share"))
    return per.select("listing_id", F.col("n_reviews").cast("long").alias("n_reviews"),
                      "mean_compound", "positive_share")


def label_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten words most strongly tied to each label, to see what a classifier can learn."""
    table, names = labelled(spark, data_dir)
    rows = table.select("message", F.array(*[F.col(n) == 1 for n in names]).alias("flags"))
    return K.label_words(T.training_tokens(rows, "message", read_table(spark, data_dir, "wordlists"), "words"), names, k)


def area_review_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten words that most set the reviews of each area apart from all other reviews.

    Reviews get their area before their words are counted, so tasks hold a count for each area and
    word, not for each listing and word, of which there are as many as reviews are long.
    """
    listings = read_table(spark, data_dir, "listings").select(
        F.col("id").alias("listing_id"), F.col("neighbourhood_cleansed").alias("neighbourhood"))
    reviews = clean_review_text(spark, data_dir).select("listing_id", "clean").join(T.small_side(listings), "listing_id")
    counts = T.review_words(reviews, "clean", "neighbourhood").groupBy("neighbourhood", "word").agg(F.count(F.lit(1)).alias("n"))
    return K.group_words(counts, "neighbourhood", k)


def review_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listing's reviews per language, told by the stop words they use."""
    wordlists = read_table(spark, data_dir, "wordlists")
    stops = {name.removeprefix("stop_"): T.word_list(wordlists, [name]) for name in REVIEW_STOP_LISTS}
    reviews = read_table(spark, data_dir, "reviews").where(F.col("comments").isNotNull()).select("listing_id", "comments")
    counts = K.language_of(reviews, "comments", stops).groupBy("listing_id", "language").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("listing_id")))


def review_phrases(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Two-word phrases that guests use far more often than chance; each review counts once."""
    clean = clean_review_text(spark, data_dir).select("id", "clean").dropDuplicates(["id"])
    return K.word_pairs(clean.select(F.regexp_extract_all(F.lower("clean"), F.lit(TX.REVIEW_WORD), 0).alias("words")), "words", k)


def request_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's requests depart from the training messages in their words.

    A request counts once, however often it is sent again, on the UTC date of its arrival.
    """
    wordlists = read_table(spark, data_dir, "wordlists")
    table, _ = labelled(spark, data_dir)
    known = T.training_tokens(table.select("message"), "message", wordlists, "words")
    requests = read_table(spark, data_dir, "message_requests").dropDuplicates(["request_id"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")
    words = T.training_tokens(requests.select(day, "query"), "query", wordlists, "words")
    return K.vocabulary_drift(words, "day", known).withColumnRenamed("n_texts", "n_requests")
