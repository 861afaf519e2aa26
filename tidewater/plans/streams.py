"""Stream analyses: scoring arriving requests and counting flagged labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.messages import DEFAULT_SEED
from tidewater.plans.models import ensure_classifier
from tidewater.session import fresh_path
from tidewater.streaming import scoring as SC


def score_request_stream(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         out_path: str | None = None, checkpoint: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """Score message_requests as a stream into an append-only table; returns that table.

    Rerunning with the same ``out_path`` and ``checkpoint`` resumes where the last run
    stopped.
    """
    base = fresh_path(spark, "request_scoring")
    out_path = out_path or f"{base}/scored"
    checkpoint = checkpoint or f"{base}/checkpoint"
    model = ensure_classifier(spark, data_dir, seed, model_path)
    stream = SC.request_stream(spark, SC.file_glob(f"{data_dir.rstrip('/')}/message_requests.parquet"))
    SC.start_scoring(stream, model, out_path, checkpoint).awaitTermination()
    return SC.read_scored(spark, out_path)


def stream_scored_label_counts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                               model_path: str | None = None) -> DataFrame:
    """Running count of distinct flagged requests per channel and label, from the scoring stream."""
    base = fresh_path(spark, "request_counts")
    scored_path = f"{base}/scored"
    score_request_stream(spark, data_dir, seed, scored_path, f"{base}/scoring_checkpoint", model_path)
    counts_path = f"{base}/counts"
    SC.start_counting(spark, scored_path, counts_path, f"{base}/counting_checkpoint").awaitTermination()
    return spark.read.parquet(counts_path).select(
        "channel", "label", F.col("n_flagged").cast("long").alias("n_flagged"),
        F.col("n_requests").cast("long").alias("n_requests"))
