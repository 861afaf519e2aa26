"""A training corpus from raw documents: five stages, each on all that the one before it kept.

Run it with ``run(spark, data_dir)``, where ``data_dir`` holds documents, labels and benchmark as
Parquet. Every stage's result is stored in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import drop_contaminated
from tidewater.llm.jaccard import drop_near_duplicates
from tidewater.llm.line_windows import dedup_lines
from tidewater.llm.mixture import mix_sources
from tidewater.llm.store import stored, table
from tidewater.llm.weak_labels import drop_low_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of three lines that occur earlier; documents of which nothing is left go."""
    cut = dedup_lines(docs.drop("n_lines", "n_removed"))
    kept = cut.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", size).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id among documents whose five-word shingles agree to 80%."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the final mix with their number of copies; those without a copy go.

    Rows that share a doc_id, or have none, get the highest count among them.
    """
    mixed = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies")).filter("copies > 0")
    return docs.drop("copies").join(mixed, F.col("doc_id").eqNullSafe(F.col("mixed_id"))).drop("mixed_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
