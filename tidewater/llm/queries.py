"""The corpus jobs as functions of ``(spark, data_dir)``.

Each reads whole tables (``documents``, ``pages``, ``benchmark``, ``labels``) and returns one
row for each document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import find_contamination
from tidewater.llm.html_extract import extract_text
from tidewater.llm.jaccard import duplicate_groups
from tidewater.llm.line_windows import dedup_lines
from tidewater.llm.mixture import mix_sources
from tidewater.llm.quality_rules import judge_quality
from tidewater.llm.repeats import dedup_strings
from tidewater.llm.simhash import simhash_groups
from tidewater.llm.store import table
from tidewater.llm.token_alignment import align_tokenizers
from tidewater.llm.unit_dedup import dedup_units
from tidewater.llm.url_filter import filter_urls, suspicious_hosts
from tidewater.llm.weak_labels import score_quality, train_quality_model

#: Sections of the web to keep or leave out: (host, path, action).
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled: by the longest fitting rule, or else by host."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return filter_urls(pages, rules, suspicious_hosts(pages)).select("page_id", "host", "path", "rule", "verdict")


def repeated_sentence_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the sentences and lines that an earlier one holds, with removed spans."""
    return dedup_units(table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "removed", "text")


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 100 or more that occur earlier."""
    return dedup_strings(table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers, names or units."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of three lines that occur earlier."""
    return dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether fixed and adaptive quality rules keep it."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_text(table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90%."""
    return duplicate_groups(table(spark, data_dir, "documents"), size=3, percent=90)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of sources with weights 1, 2 and 3."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badness of each document by a model trained on the votes of heuristic labellers."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality_model(docs, table(spark, data_dir, "labels"))).drop("text")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in two bits or fewer."""
    return simhash_groups(table(spark, data_dir, "documents"), size=3, radius=2)


def tokenizer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens match between a byte-level and a SentencePiece tokenizer.

    Both files lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
