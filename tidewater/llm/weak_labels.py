"""A quality classifier trained on the agreement of heuristic labellers.

Labellers look for one fault each, overlap, and err. Expectation-maximisation estimates from
their votes over all documents how often each one fires on bad and on good texts, and with that
the probability that a text is bad. These probabilities train a linear scorer on hashed word
beginnings, which also judges texts by words that no labeller knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.counters import counted
from tidewater.llm.measures import text_measures
from tidewater.llm.words import text_slices, word_hashes

LABELLERS = ["symbols", "capitals", "marks", "repeated words", "repeated lines", "offensive words"]
#: Whole words, and beginnings of so many bytes, which also stand for inflected forms.
HEADS = (0, 5)
FEATURES = 1 << 18


@dataclass
class QualityModel:
    """Offensive word beginnings (sorted hashes), what the labellers' votes tell, and scorer weights.

    ``fires`` has a row for good texts and one for each kind of fault: how often each labeller
    fires on them. ``shares`` has the kinds' shares of all texts.
    """

    offensive: np.ndarray
    fires: np.ndarray
    shares: np.ndarray
    weights: np.ndarray
    vote_weights: np.ndarray
    bias: float


def _beginnings(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Distinct hashes of the word beginnings of each text."""
    _, bounds, *heads = word_hashes(data, offsets, heads=HEADS)
    return [np.unique(np.concatenate([h[a:b] for h in heads])) for a, b in zip(bounds[:-1], bounds[1:])]


def _votes(data: np.ndarray, offsets: np.ndarray, beginnings: list[np.ndarray], offensive: np.ndarray) -> np.ndarray:
    """One bit for each labeller that finds its fault."""
    m = text_measures(data, offsets)
    words = np.maximum(m["n_words"], 1)
    found = [m["n_symbols"] > 0.2 * words, 2 * m["n_capitals"] > m["word_chars"], m["n_marks"] > 0.3 * words,
             2 * m["n_repeat_words"] > words, 2 * m["n_dup_lines"] > np.maximum(m["n_lines"], 1),
             np.array([np.isin(h, offensive, assume_unique=True).any() for h in beginnings], bool)]
    return sum(np.asarray(f, np.int64) << i for i, f in enumerate(found))


def offensive_beginnings(labelled: DataFrame, least: int = 6, share: float = 0.01, ratio: float = 60.0) -> np.ndarray:
    """Hashes of word beginnings that mark texts as toxic in ``labelled`` (text, toxic).

    A beginning counts if ``least`` toxic texts and the given ``share`` of them hold it, and if
    it is ``ratio`` times as frequent there as in the other texts. Spark counts them, and only
    those that pass come to the driver.
    """
    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                found = _beginnings(data, offsets)
                marks = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), [len(h) for h in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(marks, pa.bool_())], names=["h", "toxic"])

    in_toxic, in_clean = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    toxic_texts, texts = labelled.agg(in_toxic, in_clean).first()
    least = max(least, int(share * toxic_texts))
    rows = (labelled.mapInArrow(beginnings, "h long, toxic boolean").groupBy("h").agg(in_toxic.alias("t"), in_clean.alias("c"))
            .filter((F.col("t") >= least) & (F.col("t") * texts >= ratio * (F.col("c") + 0.5) * toxic_texts)).select("h").collect())
    return np.sort(np.array([r.h for r in rows], np.int64).view(np.uint64))


def _fired() -> np.ndarray:
    """Row v tells which labellers fired in vote pattern v."""
    return (np.arange(1 << len(LABELLERS))[:, None] >> np.arange(len(LABELLERS))) & 1


def _kinds(fires: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Probability of each kind of text, good ones first, for each vote pattern."""
    log = _fired() @ np.log(fires.T) + (1 - _fired()) @ np.log1p(-fires.T) + np.log(shares)
    odds = np.exp(log - log.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def labeller_rates(votes: np.ndarray, known: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``votes[v]`` counts the unlabelled texts with vote pattern ``v``; ``known[v]`` holds how many
    labelled ones are good and bad. Bad texts come in kinds, one for each labeller to start
    with, because a text with one fault need not have the others. Returns ``fires`` and
    ``shares`` of ``QualityModel``.
    """
    n = len(LABELLERS)
    fires = np.vstack([np.full(n, 0.002), np.full((n, n), 0.05) + 0.85 * np.eye(n)])
    shares = np.append(0.9, np.full(n, 0.1 / n))
    for _ in range(steps):
        kinds = _kinds(fires, shares)
        bad = kinds[:, 1:] / kinds[:, 1:].sum(1, keepdims=True)
        held = votes[:, None] * kinds + np.hstack([known[:, :1], known[:, 1:] * bad])
        sums = held.sum(0)
        fires = np.clip((held.T @ _fired() + 0.01) / (sums[:, None] + 1), 1e-6, 1 - 1e-6)
        shares = (sums + 0.01) / (sums + 0.01).sum()
    return fires, shares


def _train(examples: list[tuple[np.ndarray, int, float]], epochs: int = 6, rate: float = 0.1, shrink: float = 0.02) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression by adaptive gradient steps, one text at a time, in a fixed order."""
    weights, squares = np.zeros(FEATURES + len(LABELLERS) + 1), np.full(FEATURES + len(LABELLERS) + 1, 1e-2)
    for _ in range(epochs):
        for words, votes, bad in examples:
            fired = [FEATURES + i for i in range(len(LABELLERS)) if votes >> i & 1]
            at = np.concatenate([words, [*fired, len(weights) - 1]]).astype(np.int64)
            value = np.ones(len(at))
            value[:len(words)] = 1 / np.sqrt(max(len(words), 1))
            error = 1 / (1 + np.exp(-np.clip(weights[at] @ value, -30, 30))) - bad
            step = error * value
            step[:len(words)] += shrink * weights[words] * value[:len(words)] ** 2
            squares[at] += step**2
            weights[at] -= rate * step / np.sqrt(squares[at])
    return weights[:FEATURES], weights[FEATURES:-1], float(weights[-1])


def _feature_places(beginnings: np.ndarray) -> np.ndarray:
    return np.unique(beginnings & np.uint64(FEATURES - 1)).astype(np.int64)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_training: int = 10_000) -> QualityModel:
    """Fit the model on all of ``docs`` (doc_id, text) and on ``labels`` (doc_id, quality, toxic).

    Votes of all documents enter the labellers' rates. Offensive words are learnt from at most
    ``max_labelled`` labelled documents, and the scorer from at most ``max_training`` documents;
    both samples are chosen by a hash of doc_id. Labels may be missing or NULL.
    """
    texts = docs.select("doc_id", F.col("text"))
    chosen = (labels.filter("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    labelled = (texts.join(F.broadcast(chosen), "doc_id")
                .select("text", (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"), ((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).alias("bad")))
    offensive = offensive_beginnings(labelled.dropDuplicates(["text"]))
    patterns = len(_fired())
    shared = docs.sparkSession.sparkContext.broadcast(offensive)

    def votes_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
        for part, data, offsets in text_slices(batch, "text"):
            beginnings = _beginnings(data, offsets)
            yield part, _votes(data, offsets, beginnings, shared.value), beginnings

    everything = counted(texts, patterns, lambda batch: (votes for _, votes, _ in votes_of(batch)))
    known = counted(labelled, 2 * patterns, lambda batch: (2 * votes + part.column("bad").to_numpy(zero_copy_only=False) for part, votes, _ in votes_of(batch)))
    known = known.reshape(patterns, 2)
    fires, shares = labeller_rates(np.maximum(everything - known.sum(1), 0), known)
    posterior = 1 - _kinds(fires, shares)[:, 0]

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, votes, beginnings in votes_of(batch):
                places = [_feature_places(b).astype(np.int32).tobytes() for b in beginnings]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(votes), pa.array(places, pa.binary())], names=["doc_id", "votes", "places"])

    parts = max(1, int(everything.sum() * 1.1) // max_training)
    sample = texts.filter((F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(parts)) == 0) & F.col("doc_id").isNotNull())
    rows = sample.mapInArrow(examples, "doc_id long, votes long, places binary").toLocalIterator()
    train = sorted(((r.doc_id, r.votes, np.frombuffer(r.places, np.int32)) for r in rows), key=lambda r: (r[0] * 2654435761 % 2**32, r[1]))
    return QualityModel(offensive, fires, shares, *_train([(words, votes, posterior[votes]) for _, votes, words in train]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add badness (0 to 1), votes (labellers that fired) and rejected (badness over 0.5).

    NULL and empty texts hold no fault and get the score of a text without words. Repeated rows
    are judged alike. Columns of ``docs`` with those names are replaced; all others are kept.
    """
    docs = docs.drop("badness", "votes", "rejected")
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), [*docs.columns, "badness", "fired"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        vote_scores = _fired() @ m.vote_weights + m.bias
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                beginnings = _beginnings(data, offsets)
                votes = _votes(data, offsets, beginnings, m.offensive)
                places = [_feature_places(b) for b in beginnings]
                score = vote_scores[votes] + [m.weights[p].sum() / np.sqrt(max(len(p), 1)) for p in places]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-score))), pa.array(votes)], names=columns)

    names = F.array_compact(F.array(*[F.when(F.col("fired").bitwiseAND(1 << i) != 0, F.lit(n)) for i, n in enumerate(LABELLERS)]))
    schema = T.StructType([*docs.schema.fields, T.StructField("badness", T.DoubleType()), T.StructField("fired", T.LongType())])
    return docs.mapInArrow(run, schema).withColumn("votes", names).withColumn("rejected", F.col("badness") > 0.5).drop("fired")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model trained on them rejects."""
    return score_quality(docs, train_quality_model(docs, labels)).filter("not rejected").select(*docs.columns)
