"""Quality rules whose cutoffs adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.measures import NAMES, text_measures
from tidewater.llm.store import stored
from tidewater.llm.words import text_slices

#: Measures of a text that have a cutoff: the two quantiles whose distance is the group's spread, how
#: many spreads above the upper one the cutoff lies, and the least distance, for groups whose texts are
#: all alike. Most texts hold no symbols, so there the least distance decides: one symbol in ten words.
RULES = {"symbols_per_word": (0.25, 0.75, 4.0, 0.1), "duplicate_line_share": (0.5, 0.99, 2.0, 0.2),
         "repeated_word_share": (0.5, 0.95, 8.0, 0.2), "word_length": (0.25, 0.75, 6.0, 1.0)}
#: Texts at which a group's own cutoff weighs as much as that of its language, and a language's as that of all texts.
HALF_WEIGHT = 200


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text"):
            found = text_measures(data, offsets)
            yield pa.RecordBatch.from_arrays([part.column(i) for i in range(3)] + [pa.array(found[n]) for n in NAMES], names=["doc_id", "lang", "source", *NAMES])


def _ratio(a: str, b: str) -> Column:
    return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)


def _cutoff(sketch: str) -> Column:
    low, high, spreads, least = RULES[sketch]
    lower, upper = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (low, high))
    return upper + F.greatest(spreads * (upper - lower), F.lit(least))


def adaptive_cutoffs(measured: DataFrame) -> DataFrame:
    """Cutoffs (column cut, by rule) for each lang and source, from quantile sketches.

    Sketches of all groups are merged into those of their language, and these into one for all
    texts, so each text is read once. A cutoff lies some spreads above an upper quantile, so it
    follows what is usual in the group. A group's cutoff is averaged with that of its language,
    and a language's with that of all texts, by the number of texts: the fewer a group has, the
    more it follows the larger one.
    """
    sketches = stored(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RULES]), "sketches")
    merge = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RULES]]
    cuts = F.struct("n", *[_cutoff(r).alias(r) for r in RULES])
    langs = sketches.groupBy("lang").agg(*merge)
    everything = langs.agg(*merge).select(cuts.alias("all_cut"))
    by_lang = langs.select(F.col("lang").alias("__lang"), cuts.alias("lang_cut"))
    own = sketches.select("lang", "source", cuts.alias("own_cut"))
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("__lang"))).join(F.broadcast(everything))  # one row

    def blended(group: str, wider: str) -> Column:
        n = F.col(f"{group}.n")
        return F.struct(*[((n * F.col(f"{group}.{r}") + HALF_WEIGHT * F.col(f"{wider}.{r}")) / (n + HALF_WEIGHT)).alias(r) for r in RULES])

    by_language = joined.withColumn("wider_cut", blended("lang_cut", "all_cut"))
    return by_language.select("lang", "source", blended("own_cut", "wider_cut").alias("cut"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each document.

    Returns doc_id, lang, source, the counts of ``text_measures``, base_failed (fewer than 50
    words, or more than half of them in repeated three-word windows), failed (the adaptive rules
    that the text breaks) and kept. Cutoffs come from the texts that pass the base rules. NULL texts have no words and fail. A NULL lang or source is
    a group like any other; repeated rows are judged alike; an empty table gives no rows.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in NAMES)
    counted = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        lambda batches: _measured(b.select(["doc_id", "lang", "source", "text"]) for b in batches), schema)
    measured = stored(counted.withColumns({
        "symbols_per_word": _ratio("n_symbols", "n_words"), "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": _ratio("n_repeat_words", "n_words"), "word_length": _ratio("word_chars", "n_words")}), "measures")
    key = lambda: F.struct(*[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(c) for c in ("lang", "source")])
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cuts = adaptive_cutoffs(measured.filter(~base)).select(key().alias("__key"), "cut")
    failed = F.array_compact(F.array(*[F.when(F.col(r) > F.col(f"cut.{r}"), F.lit(r)) for r in RULES]))
    return (measured.withColumn("__key", key()).join(cuts, "__key", "left").withColumn("base_failed", base).withColumn("failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)).drop("__key", "cut", *RULES))
